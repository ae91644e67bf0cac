"""Reporting marts: summary on slice dates, catalogue as of each slice, detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulwark.functions.columns import surrogate_key
from bulwark.functions.frames import join_bounded
from bulwark.operators.history import SUMMARY_COLUMNS

MART_SUMMARY_COLUMNS = ("unique_sk_metric_id_upload_date", *SUMMARY_COLUMNS, "is_latest")

MART_LIBRARY_COLUMNS = ("unique_sk_metric_id_upload_date", "metric_id", "upload_date", "title",
                        "in_production", "in_executive", "in_management", "in_control",
                        "in_individual", "slo_limit", "slo_target", "weight", "description",
                        "is_latest")

MART_DETAIL_COLUMNS = ("tenancy", "upload_timestamp", "upload_date", "metric_id", "owner",
                       "resource", "business_unit", "team", "location", "compliance", "detail",
                       "remediation")

# Detail prefixes and separators that reduce a finding's detail to a remediation hint.
REMEDIATION_FIXED_PREFIX = "Update Apple Mac OS"
REMEDIATION_SEPARATORS = ("to version", "to a version")


def _slice_dates(slices: DataFrame) -> DataFrame:
    """The slice dates, broadcast: at most one row per slice bucket by construction."""
    return F.broadcast(slices.select("upload_date").distinct())


def mart_summary(summary: DataFrame, slices: DataFrame) -> DataFrame:
    """History rows on slice dates, keyed by metric and date, newest rows flagged.

    ``is_latest`` compares with the newest date of the metric and tenant over
    all history, not only slice dates.
    """
    newest = summary.groupBy("metric_id", "tenancy").agg(F.max("upload_date").alias("_newest"))
    on_slices = summary.join(_slice_dates(slices), ["upload_date"], "left_semi")
    j = join_bounded(on_slices, newest, ["metric_id", "tenancy"], "left")
    return j.select(surrogate_key("metric_id", "upload_date")
                    .alias("unique_sk_metric_id_upload_date"),
                    *SUMMARY_COLUMNS,
                    F.coalesce(F.col("upload_date") == F.col("_newest"), F.lit(False))
                    .alias("is_latest"))


def mart_metric_library(history: DataFrame, slices: DataFrame, current: DataFrame) -> DataFrame:
    """Thresholds as of every slice date, with the current title where catalogued."""
    h = history.join(_slice_dates(slices), ["upload_date"], "left_semi")
    titles = current.select("metric_id", F.col("title").alias("_current_title"))
    j = join_bounded(h, titles, ["metric_id"], "left")
    newest = F.max("upload_date").over(Window.partitionBy("metric_id"))
    return j.select(
        "unique_sk_metric_id_upload_date", "metric_id", "upload_date",
        F.coalesce("_current_title", "title").alias("title"),
        "in_production", "in_executive", "in_management",
        F.lit(True).alias("in_control"), F.lit(True).alias("in_individual"),
        "slo_limit", "slo_target", "weight", "description",
        (F.col("upload_date") == newest).alias("is_latest"))


def remediation_hint(detail: str | Column = "detail") -> Column:
    """What to install, cut from a finding's detail before the version it names."""
    d = F.col(detail) if isinstance(detail, str) else detail
    hint = F.when(d.startswith(REMEDIATION_FIXED_PREFIX), F.lit(REMEDIATION_FIXED_PREFIX))
    for sep in REMEDIATION_SEPARATORS:
        hint = hint.when(F.instr(d, sep) > 0, F.substring_index(d, sep, 1))
    return hint.otherwise(d)


def mart_detail(excepted: DataFrame) -> DataFrame:
    """The current run's result of every resource and control, with a remediation hint.

    Current means the newest upload date of the row's tenant and control;
    those marks are a small table broadcast into a semi join.
    """
    newest = (excepted.groupBy("tenancy", "metric_id")
              .agg(F.max("upload_date").alias("upload_date")))
    current = join_bounded(excepted, newest, ["tenancy", "metric_id", "upload_date"], "left_semi")
    return current.select(*[remediation_hint().alias(c) if c == "remediation" else F.col(c)
                            for c in MART_DETAIL_COLUMNS])
