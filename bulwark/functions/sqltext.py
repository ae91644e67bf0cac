"""Access to the SQL statements kept beside the jobs they describe.

Several jobs ship a plain-SQL statement of what they return, written over
the landed tables as named views.  They document the job's semantics in a
second language and are used as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The text of ``name``.sql in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
