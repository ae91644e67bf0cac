"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SHARES = 64


def sample_by_label(labelled: DataFrame, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows of each ``label``, chosen by the hash of ``id``.

    The rows of a label are first ranked in SHARES shares, so no task sorts all
    rows of a frequent one, and the last ranking gets at most SHARES *
    ``rows_per_label`` of them.  Rows without id or label are left out.
    """
    ranked = labelled.where("id is not null and label is not null").withColumn(
        "share", F.pmod(F.xxhash64("id", F.lit("share")), F.lit(SHARES)))
    for keys in (("label", "share"), ("label",)):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        ranked = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_label).drop("place")
    return ranked.drop("share")
