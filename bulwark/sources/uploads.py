"""Normalised tables that grow by whole uploads, each taken exactly once.

An upload is everything that one run landed for one tenant and source, told apart by
``tenancy`` and ``upload_timestamp``.  A table's store lists the uploads it holds
(its ledger), so a run reads and normalises only what landed since the last one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import COMPLETE, INCREMENT, file_system, path_exists, read_history

UPLOAD = ["tenancy", "upload_timestamp"]
LEDGER_DDL = "tenancy STRING, upload_timestamp TIMESTAMP_NTZ"
PARTITIONS = ("tenancy", "upload_date")


def taken_uploads(spark: SparkSession, store: str) -> DataFrame:
    """The uploads that ``store`` holds, also those without any normalised row."""
    fs, root = file_system(spark, store)
    increments = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    ledgers = [f"{store}-ledger/{name}" for name in increments
               if name.startswith(f"{INCREMENT}=") and path_exists(spark, f"{store}/{name}/{COMPLETE}")]
    if not ledgers:
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(*ledgers)


def take_uploads(spark: SparkSession, store: str, landed: DataFrame,
                 normalise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the uploads of ``landed`` that ``store`` lacks, and return the whole stored table.

    ``normalise`` gets the landed rows of the new uploads only and must treat
    uploads independently of each other.  Its rows are stored partitioned by
    tenant and upload date.  Rows and ledger become visible together, by one marker
    file: a stop at any point leaves the store as it was, and a rerun takes the same
    uploads again.  Without new uploads nothing is written.  Rows that land
    later for an upload already taken are not added.
    """
    known = taken_uploads(spark, store)
    new = landed.select(*UPLOAD).distinct().join(known, _same_upload(landed, known), "left_anti")
    increment = f"{INCREMENT}={os.urandom(8).hex()}"
    ledger = f"{store}-ledger/{increment}"
    new.coalesce(1).write.parquet(ledger)
    new = spark.read.schema(LEDGER_DDL).parquet(ledger)
    schema = normalise(landed.limit(0)).schema
    if not new.isEmpty():
        # A table has one upload per run and tenant, so this side stays small.
        fresh = normalise(landed.join(F.broadcast(new), _same_upload(landed, new), "left_semi"))
        (fresh.withColumn("upload_date", F.to_date("upload_timestamp")).hint("rebalance", *PARTITIONS)
         .write.partitionBy(*PARTITIONS).parquet(f"{store}/{increment}"))
        fs, marker = file_system(spark, f"{store}/{increment}/{COMPLETE}")
        fs.create(marker).close()
    return read_history(spark, store, schema)


def _same_upload(left: DataFrame, right: DataFrame):
    return left["tenancy"].eqNullSafe(right["tenancy"]) & left["upload_timestamp"].eqNullSafe(right["upload_timestamp"])
