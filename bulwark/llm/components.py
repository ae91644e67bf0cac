"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.session import new_run_dir
from bulwark.sources.stores import remove_own_folder


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; nulls and self links are
    ignored.  Returns ``node``, ``component`` for all nodes but the smallest
    of each component (which stand for themselves), so an empty link table
    gives an empty result.

    Every round hangs larger neighbours, then smaller ones, onto the smallest
    node seen.  The number of links never grows, rounds grow with the
    logarithm of a component's diameter, and each round is a stored table, so
    lost executors only repeat the current round.
    """
    base = new_run_dir(spark, "components")
    stars = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, mark, turn = None, None, 0
    while True:
        path = f"{base}/{turn}"
        stars.write.parquet(path)
        stored = spark.read.schema("u long, v long").parquet(path)
        if before:
            remove_own_folder(spark, before)
        now = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark or now[0] == 0:
            return stored.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, mark, turn = path, now, turn + 1
        stars = _hang_smaller(_hang_larger(stored))


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = stars.union(stars.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
