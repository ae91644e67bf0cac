"""Stamping freshly collected response pages with their tenant and run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.session import apply_settings
from bulwark.sources.pages import page_records
from bulwark.sources.stores import materialize_by
from bulwark.sources.tables import table_path

COLLECTED_PAGES_DDL = ("page_id BIGINT, source STRING, page_no BIGINT, run_started TIMESTAMP_NTZ, "
                       "configured_tenancy STRING, body STRING")


def collected_pages(spark: SparkSession, root: str) -> DataFrame:
    """The vendor pages under ``root``, stamped and ready for the normalisers.

    Switches the session to the settings the jobs need: without them one
    repeated key in a record loses its whole page.
    """
    apply_settings(spark)
    return stamp_pages(spark.read.schema(COLLECTED_PAGES_DDL).parquet(table_path(root, "vendor_pages")))


def stamp_pages(pages: DataFrame) -> DataFrame:
    """Add ``tenancy`` (``default`` if none was set) and the run's start in whole seconds."""
    return pages.select(
        "page_id", "source", "page_no", F.coalesce("configured_tenancy", F.lit("default")).alias("tenancy"),
        F.date_trunc("second", "run_started").cast("timestamp_ntz").alias("upload_timestamp"), "body")


def stamp_batches(spark: SparkSession, stamped: DataFrame) -> DataFrame:
    """All records of each source, tenant and run, stored as one batch in a folder of its own."""
    records = page_records(stamped).select(
        "page_id", "record_index", "source", "tenancy", "upload_timestamp", F.to_json("rec").alias("record"))
    batch = F.concat_ws("|", "source", "tenancy", F.date_format("upload_timestamp", "yyyyMMddHHmmss"))
    return materialize_by(spark, records, "batches", {"batch": batch})
