"""Token counts of texts, with a stored cache of counts by content digest."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import materialize, read_store

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
UNEVEN_SPACES = re.compile(r"^ | $| \s|\s ")
MEMO_WORDS = 1_000_000


class JsonTokenizer:
    """Counts the tokens that the ``tokenizers`` library gives for a .json file.

    Special strings inside a text are handled as the library does by default;
    nothing is added, cut or padded.  Byte-level tokenizers never join text
    over a single space, so their counts are kept by word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        made = json.loads(self.library.to_str())
        first = made.get("pre_tokenizer") or {}
        self.by_word = (first.get("type") == "ByteLevel" and first.get("use_regex", True)
                        and not first.get("add_prefix_space") and not made.get("normalizer")
                        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in made["added_tokens"]))
        self.memo: dict[str, int] = {}
        vocabulary = self.library.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def count(self, text: str) -> int:
        if not self.by_word or UNEVEN_SPACES.search(text):
            return len(self._ids(text))
        first, *words = text.split(" ")
        new = [w for w in set(words) if w not in self.memo]
        if new:
            self._learn(new)
        return len(self._ids(first)) + sum(map(self.memo.__getitem__, words))

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Tokens of each word after a space: a token that opens with the space starts the next word."""
        ids = self._ids(" " + " ".join(words))
        starts = np.flatnonzero(self.opens_word[ids])
        self.memo.update(zip(words, np.diff(starts, append=len(ids)).tolist(), strict=True))

    def forget(self) -> None:
        """Keep the memory of the words bounded."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()


class PieceTokenizer:
    """Counts the tokens that the ``sentencepiece`` library gives for a .model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)

    def count(self, text: str) -> int:
        return len(self.library.encode(text, add_bos=False, add_eos=False))

    def forget(self) -> None:
        pass


@lru_cache(maxsize=2)
def tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    return JsonTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, cache: str,
                 id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Count the tokens of every text, encoding only contents that ``cache`` lacks.

    ``cache`` is a folder of shared storage that may not exist yet; it holds
    one count per tokenizer file's digest and content digest and is extended
    with the contents met here for the first time.  Each of those is encoded
    once, however many rows repeat it.  A run that stops while appending has
    at most stored true counts, so it can simply be repeated.

    ``tokenizer_path`` must exist on every machine.  Returns one row per input
    row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: 0 bytes, 0
    tokens.  Other columns are ignored; ids may be null or repeated.
    """
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
             .withColumn("digest", F.unhex(F.sha2("text", 256)))
             .withColumn("row", F.xxhash64("id", "digest")))
    keyed = materialize(spark, texts.select("id", "digest", "row", F.octet_length("text").cast("long").alias("n_bytes")),
                        "content-digests")

    def stored() -> DataFrame:
        found = read_store(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version)
        return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.groupBy("digest").agg(F.min("row").alias("row")).join(stored(), "digest", "left_anti")
    fresh = (texts.select("row", "digest", "text").join(misses.select("row").hint("shuffle_hash"), "row", "left_semi")
             .mapInArrow(lambda batches: _encode(batches, tokenizer_path), "digest binary, n_tokens long"))
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    # Both sides are stored tables, so Spark can split the rows of a very common text over tasks.
    return (keyed.join(materialize(spark, stored(), "content-counts"), "digest")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Count each content once: equal rows meet in one task."""
    counter, done = tokenizer(path), set()
    for batch in batches:
        new = {digest: text for digest, text in zip(batch["digest"].to_pylist(), batch["text"]) if digest not in done}
        done.update(new)
        counts = [counter.count(text.as_py()) for text in new.values()]
        counter.forget()
        yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
