"""How quickly failures are repaired, and what the controls prove for each requirement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulwark.functions.frames import join_bounded
from bulwark.operators.enrich import EXCEPTED_PREFIX

RESOURCE = ("tenancy", "metric_id", "resource")


def repair_times(attributed: DataFrame) -> DataFrame:
    """Per control and business unit: failures repaired, still open and vanished, and how long they took.

    A resource's state on a day is its worst result of that day, and a failure is an
    unbroken run of failing days.  It is repaired on the next passing day; without one it
    is open if the resource still failed when its tenant last measured the control,
    else it has vanished.  Days without results are skipped.
    """
    days = (attributed.where("resource is not null and compliance is not null").groupBy(*RESOURCE, "upload_date")
            .agg(F.min("compliance").alias("state"), F.max("business_unit").alias("business_unit")))
    last_measured = days.groupBy("tenancy", "metric_id").agg(F.max("upload_date").alias("last_measured"))
    # Newest day first: a running window then knows what came after each day.
    newest_first = Window.partitionBy(*RESOURCE).orderBy(F.desc("upload_date"))
    passed = F.when(F.col("state") >= 1, F.col("upload_date"))
    starts = (days.withColumn("repaired_on", F.last(passed, ignorenulls=True).over(newest_first))
              .withColumn("last_seen", F.first("upload_date").over(newest_first))
              .withColumn("before", F.lead("state").over(newest_first))
              .where("state < 1 and (before is null or before >= 1)"))
    failures = join_bounded(starts, last_measured, ["tenancy", "metric_id"])
    repaired = F.col("repaired_on").isNotNull()
    still = ~repaired & (F.col("last_seen") == F.col("last_measured"))
    return failures.groupBy("metric_id", "business_unit").agg(
        F.count_if(repaired).alias("repaired"), F.count_if(still).alias("open"), F.count_if(~repaired & ~still).alias("vanished"),
        F.median(F.datediff("repaired_on", "upload_date")).alias("median_days"),
        F.max(F.when(still, F.datediff("last_seen", "upload_date"))).cast("long").alias("oldest_open_days"))


def requirement_evidence(requirements: DataFrame, catalogue: DataFrame, mapping: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per framework requirement, with what its controls measured and which miss their limit.

    Only controls in production count, each once per requirement.  ``detail`` holds the
    current results of all controls; it is summed up per control first, so no
    result is read once per requirement.
    """
    results = detail.where("compliance is not null").groupBy("metric_id").agg(
        F.count("*").alias("tested"), F.count_if(F.col("compliance") < 1).alias("failed"),
        F.count_if(F.col("detail").startswith(EXCEPTED_PREFIX)).alias("excepted"), F.avg("compliance").alias("mean"))
    listed = mapping.select(F.col("framework_id").alias("id"), "metric_id").distinct()
    limits = catalogue.where("in_production").select("metric_id", "slo_limit").dropDuplicates(["metric_id"])
    missed = F.when(F.round("mean", 9) < F.round("slo_limit", 9), F.col("metric_id"))
    found = listed.join(limits, "metric_id").join(results, "metric_id", "left").groupBy("id").agg(
        F.count("*").alias("metrics"), F.count("tested").alias("measured"),
        *[F.sum(c).alias(c) for c in ("tested", "failed", "excepted")], F.array_sort(F.collect_set(missed)).alias("missed"))
    counts = ("metrics", "measured", "tested", "failed", "excepted")
    full = requirements.select("id", "framework", "domain", "control").join(found, "id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in counts} | {"missed": F.coalesce("missed", F.array().cast("array<string>"))})
    status = (F.when(F.col("metrics") == 0, "uncovered").when(F.col("measured") == 0, "unmeasured")
              .when(F.size("missed") > 0, "missed").otherwise("met"))
    return full.select("id", "framework", "domain", "control", *counts, "missed", status.alias("status"))
