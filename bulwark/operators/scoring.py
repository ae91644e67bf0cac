"""Weighted red/amber/green scores and report queries over the marts.

All scores share one rollup: per group and metric a pass ratio
``sum(numerator) / sum(denominator)``, then per group the weighted mean of
those ratios and of the thresholds.  Inputs are marts (already aggregated),
so these are small jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import rag
from bulwark.functions.frames import join_bounded

SCORE_COLUMNS = ("score", "slo_limit", "slo_target", "rag")
OWNERSHIP_FILTERS = ("business_unit", "team", "location")


def _mapped_metrics(mapping: DataFrame, framework: str | Sequence[str] | None) -> DataFrame:
    """Metrics with at least one mapping row (of the chosen frameworks, if any)."""
    if framework is not None:
        values = [framework] if isinstance(framework, str) else list(framework)
        if values:
            mapping = mapping.filter(F.col("framework").isin(values))
    return mapping.select("metric_id").distinct()


def scoring_rows(summary: DataFrame, library: DataFrame, mapping: DataFrame,
                 audience: str = "in_executive", latest_only: bool = False,
                 filters: Mapping[str, str | Sequence[str]] | None = None) -> DataFrame:
    """Summary mart rows joined to the catalogue mart, filtered for scoring.

    Keeps production controls of the given audience that map to at least one
    framework requirement.  ``filters`` restricts business unit, team,
    location (equality, or membership for a list) and framework before any
    aggregation; an unset filter keeps everything.
    """
    filters = dict(filters or {})
    s = summary.filter(F.col("is_latest")) if latest_only else summary
    for name in OWNERSHIP_FILTERS:
        wanted = filters.get(name)
        if wanted is None:
            continue
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        if values:
            s = s.filter(F.col(name).isin(values))
    lib = library.filter(F.col("in_production").eqNullSafe(True)
                         & F.col(audience).eqNullSafe(True)).select(
        "unique_sk_metric_id_upload_date", "title", "slo_limit", "slo_target", "weight")
    j = join_bounded(s.drop("title"), lib, ["unique_sk_metric_id_upload_date"], "inner")
    metrics = _mapped_metrics(mapping, filters.get("framework"))
    return join_bounded(j, metrics, ["metric_id"], "left_semi")


def _ratio() -> Column:
    den = F.sum("metric_denominator")
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(F.sum("metric_numerator") / den)


def weighted_scores(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Weighted score and thresholds per group, banded red/amber/green.

    Each metric counts once per group, with its newest thresholds and weight.
    A NULL ratio adds its weight but no score; everything is NULL when the
    weights sum to zero, and a NULL score is amber.
    """
    newest = F.max_by(F.struct("slo_limit", "slo_target", "weight"), "upload_date")
    by_metric = list(dict.fromkeys([*group, "metric_id"]))
    per_metric = (rows.groupBy(*by_metric)
                  .agg(_ratio().alias("ratio"), newest.alias("_newest"))
                  .select(*by_metric, "ratio", "_newest.*"))
    w = F.col("weight")
    total = F.sum(w)

    def weighted(c: str) -> Column:
        return F.when(total == 0, F.lit(None).cast("double")).otherwise(F.sum(F.col(c) * w) / total)

    g = per_metric.groupBy(*group).agg(weighted("ratio").alias("score"),
                                        weighted("slo_limit").alias("slo_limit"),
                                        weighted("slo_target").alias("slo_target"))
    return g.select(*group, *SCORE_COLUMNS[:3],
                    rag(F.col("score"), F.col("slo_limit"), F.col("slo_target")).alias("rag"))


def score_overview(summary: DataFrame, library: DataFrame, mapping: DataFrame,
                   filters: Mapping[str, str | Sequence[str]] | None = None,
                   metric_id: str | None = None) -> DataFrame:
    """Executive score per slice date, oldest first (optionally filtered or for one metric)."""
    rows = scoring_rows(summary, library, mapping, "in_executive", False, filters)
    if metric_id is not None:
        rows = rows.filter(F.col("metric_id") == metric_id)
    return weighted_scores(rows, ["upload_date"]).orderBy("upload_date")


def score_by_business_unit(summary: DataFrame, library: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest executive score per business unit."""
    rows = scoring_rows(summary, library, mapping, "in_executive", True)
    return weighted_scores(rows, ["business_unit"])


def score_by_team(summary: DataFrame, library: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest executive score per team (the ownership level below business unit)."""
    rows = scoring_rows(summary, library, mapping, "in_executive", True)
    return weighted_scores(rows, ["team"])


def score_by_framework_domain(summary: DataFrame, library: DataFrame,
                              mapping: DataFrame) -> DataFrame:
    """Latest executive score per framework domain; a metric counts once per domain."""
    rows = scoring_rows(summary, library, mapping, "in_executive", True)
    domains = mapping.select("metric_id", "domain").distinct()
    per_domain = join_bounded(rows, domains, ["metric_id"], "inner")
    return weighted_scores(per_domain, ["domain"])


def metric_scorecard(summary: DataFrame, library: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest unweighted pass ratio of each management control, worst first."""
    rows = scoring_rows(summary, library, mapping, "in_management", True)
    g = (rows.groupBy("upload_date", "metric_id", "title", "slo_limit", "slo_target", "weight")
         .agg(_ratio().alias("score")))
    return g.select(
        "upload_date", "metric_id", "title", "score",
        F.bround(F.col("score") * 100, 1).alias("score_pct"),
        "slo_limit", "slo_target", "weight",
        rag(F.col("score"), F.col("slo_limit"), F.col("slo_target")).alias("rag"),
    ).orderBy(F.asc_nulls_last("score"))


def resource_drilldown(detail: DataFrame, metric_id: str,
                       filters: Mapping[str, str] | None = None) -> DataFrame:
    """Each resource's current result for one control, worst first."""
    d = detail.filter((F.col("metric_id") == metric_id) & F.col("compliance").isNotNull())
    for name in OWNERSHIP_FILTERS:
        if (filters or {}).get(name) is not None:
            d = d.filter(F.col(name) == filters[name])
    c = F.col("compliance")
    row_rag = F.when(c == 0, F.lit("red")).when(c == 1, F.lit("green")).otherwise(F.lit("amber"))
    label = (F.when(c == 0, F.lit("0")).when(c == 1, F.lit("1"))
             .otherwise(F.format_number(c, 1)))
    return (d.select("upload_date", "resource", "owner", "compliance", "detail",
                     row_rag.alias("rag"), label.alias("label"))
            .orderBy(F.asc_nulls_last("compliance"), "resource", "upload_date"))


def filter_options(summary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct filter choices: ownership values with current data, and frameworks."""
    latest = summary.filter(F.col("is_latest"))
    owned = latest.select(*OWNERSHIP_FILTERS).unpivot([], list(OWNERSHIP_FILTERS),
                                                      "dimension", "value")
    frameworks = mapping.select(F.lit("framework").alias("dimension"),
                                F.col("framework").alias("value"))
    both = owned.unionByName(frameworks).filter(F.col("value").isNotNull()).distinct()
    return both.orderBy("dimension", "value")


def metric_metadata(library: DataFrame) -> DataFrame:
    """Current title and description of each catalogued control."""
    latest = library.filter(F.col("is_latest"))
    return latest.select("metric_id", "title", "description").dropDuplicates(["metric_id"])
