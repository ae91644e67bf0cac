"""The hand-kept registers: ownership, exceptions, control catalogue, frameworks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.frames import join_bounded
from bulwark.sources.schemas import schema_of

REGISTER_KEY = ("resource_type", "resource")


def _register_keyed(register: DataFrame) -> DataFrame:
    return register.select(
        F.lower("resource_type").alias("resource_type"), F.upper("resource").alias("resource"),
        "business_unit", "team", "location", "owner",
        F.when(F.lower("active") == "true", F.lit(True))
        .when(F.lower("active") == "false", F.lit(False))
        .otherwise(F.lit(None).cast("boolean")).alias("active"))


def _key_counts(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy(*REGISTER_KEY).agg(F.count(F.lit(1)).alias("_listed"))


def asset_register_clean(register: DataFrame) -> DataFrame:
    """Ownership register keyed by (lower type, upper resource), keys listed once.

    Every row of a key listed more than once is quarantined (see
    ``asset_register_duplicates``) rather than letting one owner win silently.
    """
    keyed = _register_keyed(register)
    once = _key_counts(keyed).filter(F.col("_listed") == 1).drop("_listed")
    return keyed.join(once, list(REGISTER_KEY), "left_semi")


def asset_register_duplicates(register: DataFrame) -> DataFrame:
    """Register rows whose key is listed more than once, for review."""
    keyed = _register_keyed(register)
    many = _key_counts(keyed).filter(F.col("_listed") > 1)
    return keyed.join(many, list(REGISTER_KEY), "inner")


def exception_register(exceptions: DataFrame) -> DataFrame:
    """One expiry per (metric, upper-cased resource): the latest grant wins."""
    return (exceptions.groupBy("metric_id", F.upper("resource").alias("resource"))
            .agg(F.max("expiry_date").alias("expiry_date")))


def metric_library_stamp(library: DataFrame, as_of: dt.date) -> DataFrame:
    """The catalogue with numeric thresholds, stamped with the run date.

    Columns added to the catalogue follow the known ones.
    """
    return library.select(
        "metric_id", "title", "description",
        *[F.col(c).try_cast("double").alias(c) for c in ("slo_limit", "slo_target", "weight")],
        "in_production", "in_executive", "in_management", "resource_type", "framework",
        F.lit(as_of).cast("date").alias("upload_date"),
        *[c for c in library.columns if c not in schema_of("metric_library").fieldNames()])


def _framework_pieces(library: DataFrame, with_position: bool = False) -> DataFrame:
    split = F.split(F.col("framework"), ";")
    if with_position:
        p = library.select("metric_id", F.posexplode(split).alias("pos", "framework_id"))
    else:
        p = library.select("metric_id", F.explode(split).alias("framework_id"))
    return p.filter(F.col("framework_id") != "")


def framework_mapping(library: DataFrame, controls: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per listed requirement id of each control (repeats and unknown ids kept)."""
    c = controls.select(F.col("id").alias("framework_id"),
                        F.col("_framework_ref").alias("reference"),
                        "framework", "domain", "sub_domain", "control")
    m = join_bounded(_framework_pieces(library), c, ["framework_id"], "left")
    return m.select("metric_id", "framework_id", "reference", "framework", "domain",
                    "sub_domain", "control", F.lit(as_of).cast("date").alias("upload_date"))


def framework_catalogue_audit(library: DataFrame, controls: DataFrame) -> DataFrame:
    """Per control, its resolved requirement ids in list order and the unknown ones."""
    known = controls.select(F.col("id").alias("framework_id"),
                            F.lit(True).alias("_known")).dropDuplicates(["framework_id"])
    p = join_bounded(_framework_pieces(library, True), known, ["framework_id"], "left")
    entry = F.struct("pos", "framework_id")
    g = p.groupBy("metric_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_known").isNotNull(), entry))).alias("_r"),
        F.array_sort(F.collect_list(F.when(F.col("_known").isNull(), entry))).alias("_u"))
    empty = F.array().cast("array<string>")
    out = library.select("metric_id").join(g, ["metric_id"], "left")
    return out.select(
        "metric_id",
        F.coalesce(F.transform("_r", lambda e: e["framework_id"]), empty).alias("resolved"),
        F.coalesce(F.transform("_u", lambda e: e["framework_id"]), empty).alias("unresolved"))
