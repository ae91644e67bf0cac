"""Daily history: summary counts, catalogue snapshots, audit events, trend dates.

History only grows.  Each store has a high-water mark (the greatest stored
date or event time per tenant) and an increment is admitted only past it,
so re-running a day adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulwark.functions.columns import surrogate_key
from bulwark.functions.frames import join_bounded

SUMMARY_GROUP = ("tenancy", "metric_id", "upload_timestamp", "business_unit", "team", "location")
SUMMARY_COLUMNS = ("tenancy", "metric_id", "upload_timestamp", "upload_date", "metric_numerator",
                   "metric_denominator", "business_unit", "team", "location")
SUMMARY_DDL = ("tenancy STRING, metric_id STRING, upload_timestamp TIMESTAMP_NTZ, "
               "upload_date DATE, metric_numerator DOUBLE, metric_denominator DOUBLE, "
               "business_unit STRING, team STRING, location STRING")

LIBRARY_HISTORY_COLUMNS = ("unique_sk_metric_id_upload_date", "metric_id", "upload_date",
                           "title", "description", "slo_limit", "slo_target", "weight",
                           "in_production", "in_executive", "in_management", "resource_type",
                           "framework")
LIBRARY_HISTORY_DDL = ("unique_sk_metric_id_upload_date STRING, metric_id STRING, "
                       "upload_date DATE, title STRING, description STRING, slo_limit DOUBLE, "
                       "slo_target DOUBLE, weight DOUBLE, in_production BOOLEAN, "
                       "in_executive BOOLEAN, in_management BOOLEAN, resource_type STRING, "
                       "framework STRING")

AUDIT_COLUMNS = ("tenancy", "upload_timestamp", "id", "activity_display_name",
                 "activity_date_time", "user_principal_name", "initiated_by")
AUDIT_DDL = ("tenancy STRING, upload_timestamp TIMESTAMP_NTZ, id STRING, "
             "activity_display_name STRING, activity_date_time TIMESTAMP_NTZ, "
             "user_principal_name STRING, initiated_by STRING")

SLICE_COUNT = 12
SLICE_HORIZON_DAYS = 366


def summary_history(excepted: DataFrame) -> DataFrame:
    """Pass counts per control, tenant, upload and ownership group.

    The ``undefined`` owner group is typically hot; the partial aggregate
    collapses it map-side before the shuffle.
    """
    g = excepted.groupBy(*SUMMARY_GROUP).agg(
        F.sum("compliance").alias("metric_numerator"),
        F.count("compliance").cast("double").alias("metric_denominator"))
    return g.select(*[F.to_date("upload_timestamp").alias(c) if c == "upload_date" else F.col(c)
                      for c in SUMMARY_COLUMNS])


def rows_past_marks(stored: DataFrame, batch: DataFrame, by: Sequence[str],
                    column: str) -> DataFrame:
    """Rows of ``batch`` strictly past the greatest stored ``column`` of their group.

    A group with nothing stored admits every row.  Ties and late rows at or
    before the mark are dropped: the store is append-only.
    """
    marks = stored.groupBy(*by).agg(F.max(column).alias("_mark"))
    j = join_bounded(batch, marks, list(by), "left")
    return j.filter(F.col("_mark").isNull() | (F.col(column) > F.col("_mark"))).drop("_mark")


def library_snapshot(stamped: DataFrame) -> DataFrame:
    """A stamped catalogue as history rows keyed by metric and date."""
    cols = [c for c in stamped.columns if c not in ("metric_id", "upload_date")]
    return stamped.select(surrogate_key("metric_id", "upload_date")
                          .alias("unique_sk_metric_id_upload_date"),
                          "metric_id", "upload_date", *cols)


def library_snapshots_for_dates(stamped: DataFrame, dates: DataFrame) -> DataFrame:
    """Catalogue snapshots for every ``upload_date`` of ``dates``, as successive daily runs append them.

    The hand-kept catalogue becomes one array value that each date unfolds.
    """
    columns = [c for c in stamped.columns if c != "upload_date"]
    whole = stamped.select(F.collect_list(F.struct(*columns))).scalar()
    dated = dates.select("upload_date").distinct().select("upload_date", F.inline(whole))
    return library_snapshot(dated.select(*stamped.columns))


def audit_events_replayed(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Audit events appended by applying each new upload in order to the store.

    An upload admits its events later than the greatest event time stored
    for its tenant before it.  That mark is the stored maximum combined with
    the running maximum of the per-upload maxima of earlier new uploads,
    computed on the small per-upload table.  Uploads at or before the newest
    stored upload of a tenant were applied already and add nothing.
    """
    if stored is not None:
        done = stored.groupBy("tenancy").agg(F.max("upload_timestamp").alias("_done"),
                                             F.max("activity_date_time").alias("_start"))
        events = join_bounded(events, done, ["tenancy"], "left").filter(
            F.col("_done").isNull() | (F.col("upload_timestamp") > F.col("_done")))
    else:
        events = events.withColumn("_start", F.lit(None).cast("timestamp_ntz"))
    per_upload = (events.groupBy("tenancy", "upload_timestamp")
                  .agg(F.max("activity_date_time").alias("_upload_max"),
                       F.max("_start").alias("_start")))
    earlier = (Window.partitionBy("tenancy").orderBy("upload_timestamp")
               .rowsBetween(Window.unboundedPreceding, -1))
    running = F.max("_upload_max").over(earlier)
    marks = per_upload.select("tenancy", "upload_timestamp",
                              F.greatest(running, F.col("_start")).alias("_mark"))
    j = join_bounded(events.drop("_start", "_done"), marks, ["tenancy", "upload_timestamp"],
                     "inner")
    keep = F.col("activity_date_time").isNotNull() & (
        F.col("_mark").isNull() | (F.col("activity_date_time") > F.col("_mark")))
    return j.filter(keep).select(*AUDIT_COLUMNS)


def date_slices(summary: DataFrame, as_of: dt.date, slices: int = SLICE_COUNT,
                horizon_days: int = SLICE_HORIZON_DAYS) -> DataFrame:
    """At most ``slices`` evenly spread history dates of the last year.

    The distinct dates (at most one per day of the horizon) are cut into
    consecutive equal-count buckets; each bucket's last date is kept.  The
    window runs over that tiny table only.
    """
    dates = (summary.select("upload_date").distinct()
             .filter(F.datediff(F.lit(as_of).cast("date"), F.col("upload_date")) < horizon_days))
    bucket = F.ntile(slices).over(Window.orderBy("upload_date"))
    return (dates.withColumn("_bucket", bucket).groupBy("_bucket")
            .agg(F.max("upload_date").alias("upload_date")).select("upload_date"))
