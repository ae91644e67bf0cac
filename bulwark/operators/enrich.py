"""Combining control results, attributing ownership and applying exceptions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import iso_date
from bulwark.functions.frames import BROADCAST_ROW_LIMIT, join_bounded
from bulwark.operators.controls import RESULT_COLUMNS

UNDEFINED = "undefined"
EXCEPTED_PREFIX = "Exception approved until "  # starts the detail of every excepted result
OWNERSHIP = ("business_unit", "team", "location", "owner")

COMBINED_COLUMNS = ("tenancy", "metric_id", "resource", "upload_timestamp", "upload_date",
                    "compliance", "detail")

ATTRIBUTED_COLUMNS = ("tenancy", "upload_timestamp", "upload_date", "metric_id", "resource",
                      "compliance", "detail", "title", "slo_limit", "slo_target", "weight",
                      "in_production", "in_executive", "in_management", *OWNERSHIP)

LEGACY_EXCEPTED_COLUMNS = ("tenancy", "upload_timestamp", "upload_date", "metric_id",
                           "resource", "compliance", "detail", *OWNERSHIP)


def combine_results(results: Iterable[DataFrame]) -> DataFrame:
    """Bag union of control results, with the calendar upload date added."""
    frames = [r.select(*RESULT_COLUMNS) for r in results]
    union = reduce(lambda a, b: a.unionByName(b), frames)
    return union.select("tenancy", "metric_id", "resource", "upload_timestamp",
                        F.to_date("upload_timestamp").alias("upload_date"),
                        "compliance", "detail")


def _join_register(results: DataFrame, register: DataFrame) -> DataFrame:
    """Left join on (type, upper resource); NULL resources skip the join.

    A small register is broadcast.  A large one is shuffle-joined, and then
    rows with a NULL resource (which can never match and would all hash to
    one partition) are routed around the join instead.
    """
    keys = ["_rtype", "_reg_resource"]
    register = register.persist(StorageLevel.MEMORY_AND_DISK)
    if register.count() <= BROADCAST_ROW_LIMIT:
        return results.join(F.broadcast(register), keys, "left")
    has_key = F.col("_reg_resource").isNotNull()
    matched = results.filter(has_key).join(register, keys, "left")
    unmatched = results.filter(~has_key)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def attribute_with_register(combined: DataFrame, catalogue: DataFrame,
                            register: DataFrame) -> DataFrame:
    """``attribute_results`` plus ``_registered_resource``: the matched register key."""
    cat = catalogue.select("metric_id", "title", "slo_limit", "slo_target", "weight",
                           "in_production", "in_executive", "in_management",
                           F.lower("resource_type").alias("_rtype"))
    r = (join_bounded(combined, cat, ["metric_id"], "inner")
         .withColumn("_reg_resource", F.upper("resource")))
    reg = register.select(F.col("resource_type").alias("_rtype"),
                          F.col("resource").alias("_reg_resource"), *OWNERSHIP,
                          F.col("resource").alias("_registered_resource"))
    j = _join_register(r, reg)
    return j.select(*[F.coalesce(F.col(c), F.lit(UNDEFINED)).alias(c) if c in OWNERSHIP
                      else F.col(c) for c in ATTRIBUTED_COLUMNS], "_registered_resource")


def attribute_results(combined: DataFrame, catalogue: DataFrame, register: DataFrame) -> DataFrame:
    """Attach catalogue thresholds and register ownership to every result.

    Results of uncatalogued metrics drop; unowned results go to ``undefined``.
    The register is matched on the upper-cased resource and the catalogue's
    lower-cased resource type.
    """
    return attribute_with_register(combined, catalogue, register).drop("_registered_resource")


def _excepted(df: DataFrame, expiry: str) -> DataFrame:
    hit = F.col(expiry).isNotNull() & (F.col(expiry) >= F.col("upload_date"))
    return (df.withColumn("compliance", F.when(hit, F.lit(1.0)).otherwise(F.col("compliance")))
              .withColumn("detail", F.when(hit, F.concat(F.lit(EXCEPTED_PREFIX),
                                                         iso_date(expiry)))
                          .otherwise(F.col("detail"))))


def apply_exceptions(attributed: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Force results with an approved, unexpired exception to pass.

    ``exceptions`` is the exception register (one expiry per metric and
    upper-cased resource); the result's resource is upper-cased to match.
    """
    e = exceptions.select("metric_id", F.col("resource").alias("_exc_resource"),
                          F.col("expiry_date").alias("_expiry"))
    a = attributed.withColumn("_exc_resource", F.upper("resource"))
    j = join_bounded(a, e, ["metric_id", "_exc_resource"], "left")
    return _excepted(j, "_expiry").drop("_exc_resource", "_expiry")


def apply_exceptions_legacy(attributed_with_register: DataFrame,
                            exceptions: DataFrame) -> DataFrame:
    """Exceptions matched the older way, for reconciling historical scores.

    Only results that found a register entry can be excepted, and the
    exception's resource must equal that entry's upper-cased key exactly as
    typed.  Of several qualifying grants the latest expiry applies.
    """
    e = (exceptions.groupBy("metric_id", F.col("resource").alias("_registered_resource"))
         .agg(F.max("expiry_date").alias("_expiry")))
    j = join_bounded(attributed_with_register, e, ["metric_id", "_registered_resource"], "left")
    return _excepted(j, "_expiry").select(*LEGACY_EXCEPTED_COLUMNS)


def exception_expiry_report(exceptions: DataFrame, current: DataFrame, as_of,
                            within_days: int = 90) -> DataFrame:
    """Exceptions still valid on ``as_of`` that end within ``within_days``.

    ``exceptions`` is the exception register; ``current`` the detail mart
    (each resource's current result).  ``excepted_results`` counts the
    current results the exception forces to pass, so owners see what will
    turn red when it lapses.
    """
    day = F.lit(as_of).cast("date")
    ending = exceptions.filter((F.col("expiry_date") >= day)
                               & (F.datediff(F.col("expiry_date"), day) <= within_days))
    hits = (current.filter(F.col("detail").startswith(EXCEPTED_PREFIX))
            .groupBy("metric_id", F.upper("resource").alias("resource"))
            .agg(F.count(F.lit(1)).alias("excepted_results")))
    j = join_bounded(ending, hits, ["metric_id", "resource"], "left")
    return j.select("metric_id", "resource", "expiry_date",
                    F.datediff(F.col("expiry_date"), day).cast("long").alias("days_left"),
                    F.coalesce(F.col("excepted_results"), F.lit(0)).cast("long")
                    .alias("excepted_results"))
