"""Unwrapping landed API response pages into records.

A page body is a JSON array of records or an object whose records sit under
one of the usual envelope keys.  Bodies are parsed once into Spark's binary
``VARIANT`` form on the executors; every later field lookup reads that
binary value instead of re-parsing text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.frames import dedupe, drop_copies

# Envelope keys that hold the record array, in order of preference.
ENVELOPE_KEYS = ("value", "data", "resources", "devices", "records")

PAGE_COLUMNS = ("page_id", "source", "tenancy", "upload_timestamp", "page_no")


def _record_array(body: Column) -> Column:
    """The page's own array, or the one under the first envelope key it has."""
    doc = F.try_parse_json(body)
    enveloped = F.coalesce(*[F.try_variant_get(doc, f"$.{key}", "variant") for key in ENVELOPE_KEYS])
    return F.coalesce(F.try_variant_get(doc, "$", "array<variant>"),
                      F.try_variant_get(enveloped, "$", "array<variant>"))


def is_object(value: Column) -> Column:
    """True when a variant value is a JSON object (not null, scalar or array)."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def page_records(pages: DataFrame, sources: Sequence[str] | None = None,
                 distinct_pages: bool = True) -> DataFrame:
    """One row per JSON-object record, with its page columns.

    ``record_index`` is the 0-based position in the page's array, counting
    skipped entries; ``rec`` is the record as a variant.  A page landed twice
    (same ``page_id``) is read once unless ``distinct_pages`` is false: callers
    that drop repeated records of an upload anyway (and streams) skip that step.
    """
    if sources is not None:
        pages = pages.filter(F.col("source").isin(list(sources)))
    if distinct_pages:
        pages = drop_copies(pages, "page_id")
    exploded = pages.select(
        *PAGE_COLUMNS,
        F.posexplode(_record_array(F.col("body"))).alias("record_index", "rec"))
    return (exploded.filter(is_object(F.col("rec")))
                    .withColumn("record_index", F.col("record_index").cast("long")))


def scan_json_pages(pages: DataFrame) -> DataFrame:
    """Records of every landed page, each as JSON text with its provenance."""
    return (page_records(pages)
            .select(*PAGE_COLUMNS, "record_index", F.to_json("rec").alias("record")))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not JSON or holds no record array (quarantine)."""
    return dedupe(pages.filter(_record_array(F.col("body")).isNull()), ["page_id"]).select(*PAGE_COLUMNS, "body")
