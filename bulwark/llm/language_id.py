"""Language of a text by error-correcting output codes.

Every language has a codeword of random bits.  One binary classifier per bit
reads the text's character n-grams; the language whose codeword loses least
against all classifiers, each weighted by how well it does on texts it was
not fitted on, is chosen.  A second codeword that loses about as little marks
the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.samples import sample_by_label

BUCKETS = 1 << 13
BITS_PER_LANGUAGE, LEAST_BITS = 4, 15
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Numerals such as ½ or ③ and signs are no letters."""
    return next(filter(str.isalpha, text or ""), None) is not None


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte n-grams of length 2 to 4 in the lower-cased text, in buckets."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), 1 << 20):
        part = data[start:start + (1 << 20) + 3].astype(np.uint32)
        rolled = part * np.uint32(0x9E3779B1)
        for size in (1, 2, 3):
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + part[size:] + np.uint32(size)
            if size > 1:
                total += np.bincount((rolled * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - 13), minlength=BUCKETS)
    return total


def features(text: str) -> np.ndarray:
    """Root counts scaled to length one, so neither long texts nor frequent n-grams prevail."""
    found = np.sqrt(gram_counts(text)).astype(np.float32)
    return found / max(float(np.linalg.norm(found)), 1e-9)


@dataclass
class OutputCodes:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # BUCKETS x bits
    offsets: np.ndarray
    trust: np.ndarray  # of each bit

    def losses(self, found: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every language's codeword."""
        margins = found @ self.weights + self.offsets
        return (np.logaddexp(0, -margins[..., None, :] * self.codewords) * self.trust).sum(axis=-1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, its share of certainty, whether another one is about as likely)."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        losses = self.losses(features(text))
        chances = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(1 / chances.sum())
        return self.languages[best], score, score < 0.6


def codewords(count: int, bits: int) -> np.ndarray:
    """Codewords far apart from each other: the best of many random draws."""
    rng = np.random.default_rng(count)
    best, apart = None, -1
    for _ in range(200):
        drawn = rng.choice([-1, 1], (count, bits))
        nearest = min((int((a != b).sum()) for i, a in enumerate(drawn) for b in drawn[:i]), default=bits)
        uneven = count > 1 and (np.abs(drawn.sum(axis=0)) == count).any()
        if nearest > apart and not uneven:
            best, apart = drawn, nearest
    return best if best is not None else drawn


def fit(found: np.ndarray, labels: np.ndarray, rounds: int = 120) -> OutputCodes:
    """Logistic regression for every bit; a fifth of the rows only measures how far to trust each."""
    languages = sorted(set(labels))
    codes = codewords(len(languages), max(LEAST_BITS, BITS_PER_LANGUAGE * len(languages)))
    truth = codes[np.searchsorted(languages, labels)]
    apart = np.arange(len(labels)) % 5 == 4
    x, y = found[~apart], truth[~apart]
    sizes = {name: 1 / (labels[~apart] == name).sum() for name in set(labels[~apart])}
    share = np.array([sizes[name] for name in labels[~apart]])[:, None] / len(sizes)
    weights, offsets = np.zeros((found.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1])
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        pull = share * y / (1 + np.exp(np.clip(y * (x @ weights + offsets), -50, 50)))
        speed = 0.9 * speed + (x.T @ pull.astype(np.float32) - 1e-5 * weights)
        weights += 8 * speed
        offsets += 2 * pull.sum(axis=0)
    right = ((found[apart] @ weights + offsets) * truth[apart] > 0).mean(axis=0) if apart.any() else np.ones(codes.shape[1])
    right = np.clip(right, 0.501, 0.999)
    trust = np.log(right / (1 - right))
    return OutputCodes(languages, codes, weights, offsets, trust / trust.mean())


def learn(docs: DataFrame, learn_from: Column, id_col: str, text_col: str, lang_col: str, rows_per_language: int) -> OutputCodes:
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.when(learn_from, F.col(lang_col)).alias("label"))
    chosen = sample_by_label(given.where(F.col("text").rlike(r"\p{L}")).select("id", "label"), rows_per_language)
    rows = given.join(F.broadcast(chosen), ["id", "label"]).select("id", "label", "text").mapInArrow(
        _training_rows, "id string, label string, at array<int>, n array<int>").toPandas().sort_values("id")
    if rows.empty:
        return OutputCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(0))
    found = np.zeros((len(rows), BUCKETS), np.float32)
    for row, at, n in zip(found, rows["at"], rows["n"]):
        row[at] = np.sqrt(n)
    return fit(found / np.linalg.norm(found, axis=1, keepdims=True), rows["label"].to_numpy())


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [gram_counts(text.as_py()) for text in batch["text"]]
        at = [np.flatnonzero(c) for c in counts]
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([
            batch["id"].cast(pa.string()), batch["label"], pa.array([a.astype(np.int32) for a in at], kind),
            pa.array([c[a].astype(np.int32) for c, a in zip(counts, at)], kind)], ["id", "label", "at", "n"])


def identify_languages(spark: SparkSession, docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 600) -> DataFrame:
    """Predict the language of every text from the text alone.

    The classifiers are fitted on at most ``rows_per_language`` rows of each
    language, among those with ``learn_from`` true (by default all), a
    non-null ``lang_col`` and a letter in their text.  Returns one row per input row: ``id_col``,
    ``lang_pred`` (a learned language; ``und`` if the text is null or has no
    letter, or nothing could be learned), ``score`` (0 to 1) and ``ambiguous``.
    Other columns are ignored; ids may be null or repeated.
    """
    model = learn(docs, F.lit(True) if learn_from is None else learn_from, id_col, text_col, lang_col, rows_per_language)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(
                zip(*found), (pa.string(), pa.float64(), pa.bool_())))], ["id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)
