"""Judging URLs by pattern rules that are looked up by one literal token each."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import materialize

# (action, rule).  A rule is a host, which also stands for its subdomains, and
# the start of a path; * stands for any characters.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))
SPAM_PATTERNS = (("block", "spam-farm.*/"), ("block", "*/casino/"), ("block", "*/porn/"), ("block", "*/viagra/"))


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_regex(rule: str) -> str:
    """The rule as a regular expression over host and path."""
    return r"(?s)^(?:[^/]*\.)?" + ".*".join(r"\Q" + part + r"\E" if part else "" for part in rule.split("*"))


def literal_tokens(rule: str) -> list[str]:
    """Tokens that every matching URL holds whole; '' if there are none."""
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", rule.lower()) or [""]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES,
               patterns: Sequence[tuple[str, str]] = SPAM_PATTERNS, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every URL by the longest rule that fits, else by the longest pattern, else allow.

    Each rule is filed under the one of its literal tokens that is rarest in
    all URLs.  The tokens of a URL fetch the rules filed under them, and only
    those run their regular expressions.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null if none of
    ``rules`` fits), ``pattern`` (likewise) and ``verdict``.  A null URL or
    one without :// has an empty host and path and is allowed.  Rows equal in
    id and URL give one row; other columns are ignored.
    """
    ranked = sorted({(False, len(r), r, a) for a, r in patterns} | {(True, len(r), r, a) for a, r in rules})
    table = spark.createDataFrame(
        [(rank, rule, action, site, rule_regex(rule)) for rank, (site, _, rule, action) in enumerate(ranked)],
        "rank int, rule string, action string, site boolean, regex string")
    filed = spark.createDataFrame([(rank, token) for rank, (_, _, rule, _) in enumerate(ranked)
                                   for token in literal_tokens(rule)], "rank int, token string")

    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")).withColumn(
        "target", F.concat(url_host(F.col("url")), url_path(F.col("url"))))
    tokens = urls.withColumn("token", F.explode(F.array_distinct(F.concat(
        F.split(F.lower("target"), "[^a-z0-9]+"), F.array(F.lit(""))))))
    counts = tokens.join(F.broadcast(filed.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    index = materialize(spark, filed.join(counts, "token", "left")
             .groupBy("rank").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
             .join(table.select("rank", "regex"), "rank"), "rule-index")
    # One row per rule given by the caller, so the index always fits a broadcast.
    best = (tokens.join(F.broadcast(index), "token", "left")
            .withColumn("fits", F.when(F.regexp("target", F.col("regex")), F.col("rank")))
            .groupBy("id", "url").agg(F.max("fits").alias("rank")))
    return (best.join(table, "rank", "left")
            .select(F.col("id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.when(F.col("site"), F.col("rule")).alias("rule"),
                    F.when(~F.col("site"), F.col("rule")).alias("pattern"),
                    F.coalesce("action", F.lit("allow")).alias("verdict")))
