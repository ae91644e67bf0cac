"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import materialize


def poisson_chances(mean: Column) -> Column:
    """Cumulated chances of 0, 1, 2, ... of a Poisson distribution, up to where the rest is below 1e-15."""
    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("upto"))
    return F.aggregate(counts, start, lambda done, k: F.struct(
        (done["log"] + F.ln(mean) - F.ln(k)).alias("log"),
        F.array_append(done["upto"], F.element_at(done["upto"], -1) + F.exp(done["log"] + F.ln(mean) - F.ln(k))).alias("upto")),
        lambda done: done["upto"])


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, source_col: str, text_col: str,
                     exponent: float) -> DataFrame:
    """``source`` and ``rate``: how often to repeat its texts on average, all characters together staying as many."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else F.create_map()
        weighed = sizes.withColumn("weight", F.coalesce(F.try_element_at(given.cast("map<string,double>"), F.col("source").cast("string")), F.lit(0.0)))
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") * F.lit(size or 0.0)
    return weighed.select("source", F.coalesce(F.try_divide(share, F.lit(weight or 0.0) * F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7,
                seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat or leave out texts so that sources reach their target shares, in random order.

    ``weights`` gives each source's share of all characters, in any unit;
    sources it lacks are left out.  By default shares follow the sources'
    sizes to the power ``exponent``, which raises small sources.  Each text is
    repeated by a Poisson count seeded with ``seed`` and the hash of its id
    and text; the same input gives the same rows.

    Returns the columns of ``docs`` and ``copy`` (1 for a text's first
    appearance), shuffled over all partitions.  A null source is a source of
    its own under the default weights; empty texts follow their source.
    """
    rates = materialize(spark, repetition_rates(docs, weights, source_col, text_col, exponent).where("rate > 0").select(
        F.col("source").alias("_source"), poisson_chances(F.col("rate")).alias("_chances")), "repetition-rates")
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / F.lit(2.0 ** 53)
    kept = docs.drop("copy")
    rated = kept.join(rates, F.col(source_col).eqNullSafe(F.col("_source"))).withColumn("_uniform", uniform)
    copies = rated.withColumn("_times", F.size(F.filter("_chances", lambda chance: F.col("_uniform") >= chance))).where(
        "_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    order = F.xxhash64(F.lit(seed + 1), F.col("copy"), F.col(id_col), F.col(text_col))
    return (copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .select(*kept.columns, "copy"))
