"""The text-corpus operators with production parameters over a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.benchmark_leaks import find_leaks
from bulwark.llm.language_id import identify_languages
from bulwark.llm.repeated_passages import remove_repeats
from bulwark.llm.secret_scan import find_secrets, span_digest
from bulwark.llm.source_mix import mix_sources
from bulwark.llm.surrogates import replace_personal_data
from bulwark.llm.text_dedup import link_texts
from bulwark.llm.token_alignment import align_tokens, rate_links
from bulwark.llm.token_counts import count_tokens
from bulwark.llm.toxicity import score_toxicity
from bulwark.llm.url_rules import judge_urls
from bulwark.llm.vector_dedup import link_vectors
from bulwark.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings: links, group and whether the vector stays."""
    return link_vectors(spark, _table(spark, root, "embeddings"))


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: texts that share 85 % of their three-word shingles."""
    return link_texts(spark, _table(spark, root, "documents"), shingle_words=3, percent=85)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of 50,257 tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.  The
    counts are cached in a new folder; pass a lasting one to ``count_tokens``
    to reuse them.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark, _table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                        new_run_dir(spark, "token-counts"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    left = remove_repeats(spark, _table(spark, root, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = rate_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select(F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(spark, _table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return span_digest(find_secrets(spark, _table(spark, root, "documents")))


def fold_of(id_col: str, folds: int):
    """A fixed fold of each row, by the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = fold_of("doc_id", 4) == 2
    return identify_languages(spark, docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out from learning."""
    scored = score_toxicity(spark, _table(spark, root, "documents"), _table(spark, root, "labels"), fold_of("id", 3) != 1)
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_personal_data(spark, _table(spark, root, "documents"), key)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(spark, _table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
