"""Controls: each tests every user, host or domain of a day's snapshot.

A control returns rows of ``RESULT_COLUMNS``: one per tested resource and
upload, with compliance in [0, 1] and a short detail naming the outcome.
Ages are calendar days from an event to the row's own upload date; a NULL
age never passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("tenancy", "metric_id", "resource", "upload_timestamp", "compliance", "detail")

RESULT_DDL = ("tenancy STRING, metric_id STRING, resource STRING, "
              "upload_timestamp TIMESTAMP_NTZ, compliance DOUBLE, detail STRING")


def passed(test: Column) -> Column:
    """1.0 when the test holds, 0.0 when it fails or is unknown."""
    return F.when(test, F.lit(1.0)).otherwise(F.lit(0.0))


def result(df: DataFrame, metric_id: str | Column, resource: Column, compliance: Column,
           detail: Column) -> DataFrame:
    mid = F.lit(metric_id) if isinstance(metric_id, str) else metric_id
    return df.select(
        F.col("tenancy"), mid.alias("metric_id"), resource.cast("string").alias("resource"),
        F.col("upload_timestamp"), compliance.cast("double").alias("compliance"),
        detail.cast("string").alias("detail"))
