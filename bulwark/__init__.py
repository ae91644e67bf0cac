"""Security-posture analytics on Spark.

Landed exports from identity, endpoint, vulnerability, training and domain
probing tools become typed tables; every user, host and domain is tested
against a catalogue of controls; results are attributed to business units,
exceptions are applied, daily history is kept, and everything rolls up into
weighted red/amber/green scores by date, unit and framework.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
