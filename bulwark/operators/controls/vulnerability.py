"""VM01-VM08: hosts without open findings of an exploit/patch/OS-or-app class.

One plan serves all eight controls per scanner: findings are reduced to one
row per host with a conditional count per class (map-side partial
aggregation absorbs hosts with huge finding counts), that small table is
joined to the hosts in scope, and only then unpivoted to eight rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import day_age
from bulwark.functions.frames import latest_per_day
from bulwark.operators.controls import passed

# (metric, exploitable, patchable, class of software)
VM_CLASSES = (
    ("VM01", True, True, "os"), ("VM02", True, True, "app"),
    ("VM03", True, False, "os"), ("VM04", True, False, "app"),
    ("VM05", False, True, "os"), ("VM06", False, True, "app"),
    ("VM07", False, False, "os"), ("VM08", False, False, "app"),
)

SEEN_DAYS = 7
OPEN_SCANNER_STATES = ("OPEN", "REOPENED")


def _class_test(exploit: bool, patch: bool, legacy_exploit_filter: bool) -> Column:
    """Exploit and patch test of one class.

    ``legacy_exploit_filter`` reproduces an older rule set in which a class
    asking for "not exploitable" tested "not patchable" instead, for
    reconciling historical scores.
    """
    e, p = F.col("has_exploit"), F.col("has_patch")
    if exploit:
        exploit_test = e
    else:
        exploit_test = ~p if legacy_exploit_filter else ~e
    return exploit_test & (p if patch else ~p)


def _rows_per_class(hosts: DataFrame, counts: DataFrame, keys: list, resource: str,
                    with_action: bool) -> DataFrame:
    joined = hosts.join(counts, keys, "left")
    entries = []
    for metric, _, _, _ in VM_CLASSES:
        n = F.coalesce(F.col(metric), F.lit(0)).cast("long")
        action = F.col(f"{metric}_action") if with_action else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(metric).alias("metric_id"), n.alias("n"),
                                action.alias("action")))
    rows = joined.select("tenancy", "upload_timestamp", F.col(resource).alias("resource"),
                         F.inline(F.array(*entries)))
    n = F.col("n")
    count_text = F.concat(n.cast("string"), F.lit(" open findings in this class"))
    detail = (F.when(n == 0, F.lit("No open findings in this class"))
              .when(F.coalesce(F.col("action"), F.lit("")) != "",
                    F.concat(F.col("action"), F.lit(" - "), count_text))
              .otherwise(count_text))
    return rows.select("tenancy", "metric_id", F.col("resource").cast("string"),
                       "upload_timestamp", passed(n == 0).alias("compliance"),
                       detail.alias("detail"))


def vm_host_controls_cs(hosts: DataFrame, findings: DataFrame, legacy_exploit_filter: bool = False,
                        seen_days: int = SEEN_DAYS, published_days: int = 0) -> DataFrame:
    """VM01-VM08 on endpoint-sensor hosts.

    ``findings`` are ``normalise.open_findings_with_actions``.  A finding counts once per
    remediation; the action decides OS versus application, and a finding without
    remediation is in no class.
    ``published_days`` > 0 ignores findings published fewer days ago.
    """
    day = F.to_date("upload_timestamp")
    h = (latest_per_day(hosts)
         .filter(F.col("serial_number").isNotNull() & (day_age("last_seen") < seen_days))
         .withColumn("_day", day)
         .select("tenancy", "_day", "device_id", "serial_number", "upload_timestamp"))
    f = latest_per_day(findings)
    if published_days:
        f = f.filter(day_age("published_on") > published_days)
    aggs = []
    for metric, exploit, patch, kind in VM_CLASSES:
        test = _class_test(exploit, patch, legacy_exploit_filter)
        aggs.append(F.sum(F.when(test, F.col(f"n_{kind}")).otherwise(F.lit(0))).alias(metric))
        aggs.append(F.max(F.when(test & (F.col(f"n_{kind}") > 0), F.col(f"{kind}_action")))
                    .alias(f"{metric}_action"))
    counts = f.groupBy("tenancy", day.alias("_day"), F.col("agent_id").alias("device_id")).agg(*aggs)
    return _rows_per_class(h, counts, ["tenancy", "_day", "device_id"], "serial_number", True)


def vm_host_controls_tenable(assets: DataFrame, vulns: DataFrame, seen_days: int = SEEN_DAYS,
                             published_days: int = 0) -> DataFrame:
    """VM01-VM08 on network-scanner assets; the CPE decides OS versus application."""
    day = F.to_date("upload_timestamp")
    a = (latest_per_day(assets).filter(day_age("last_seen") < seen_days)
         .select("tenancy", day.alias("_day"), F.col("id").alias("asset_uuid"),
                 "hostnames", "upload_timestamp"))
    v = latest_per_day(vulns).filter(F.col("state").isin(list(OPEN_SCANNER_STATES)))
    if published_days:
        v = v.filter(day_age("plugin_published_date") > published_days)
    kinds = {"os": F.instr("plugin_cpe", "cpe:/o:") > 0, "app": F.instr("plugin_cpe", "cpe:/a:") > 0}
    aggs = [F.count_if(_class_test(exploit, patch, False) & kinds[kind]).alias(metric)
            for metric, exploit, patch, kind in VM_CLASSES]
    counts = v.groupBy("tenancy", day.alias("_day"), "asset_uuid").agg(*aggs)
    return _rows_per_class(a, counts, ["tenancy", "_day", "asset_uuid"], "hostnames", False)
