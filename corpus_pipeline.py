"""The corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, folder of the corpus tables) and returns the
documents it keeps; ``run`` stores every stage's result before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.benchmark_leaks import drop_leaking
from bulwark.llm.source_mix import mix_sources
from bulwark.llm.surrogates import replace_personal_data
from bulwark.llm.text_dedup import keep_one_of_each
from bulwark.llm.toxicity import score_toxicity
from bulwark.sources.stores import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by what the labels teach."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(spark, docs, labels).where("predicted = 0").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = replace_personal_data(spark, docs, key="corpus")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
