"""Toxicity of texts by a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters
become plain letters, everything else separates words.  Phrases that labelled
rows hold only where they are clean are learned first.  The lexicon holds
words and beginnings of words, with weights learned from their places outside
those phrases.  An Aho-Corasick automaton finds them all
in one pass; the summed weight, also per length of the text, gives the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.samples import sample_by_label

# Letters of other scripts that look like Latin ones, and digits and signs used for letters.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux"))
DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
LEAST_STEM = 5
ROWS_PER_LABEL = 3000


class Folding(dict):
    """A translation table that fills itself: letters fold, all else becomes a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        if char in DIGIT_LETTERS:
            self[code] = DIGIT_LETTERS[char]
        elif unicodedata.category(char[0]) == "Mn":
            self[code] = ""
        else:
            parts = (c for c in unicodedata.normalize("NFKD", char) if unicodedata.category(c) != "Mn")
            plain = "".join(HOMOGLYPHS.get(c, c) for c in parts)
            self[code] = plain if plain.isalpha() else " "
        return self[code]


FOLDING = Folding()


def fold(text: str) -> str:
    """Folded words with one space between and around them."""
    return f" {' '.join(text.translate(FOLDING).split())} "


def word_patterns(words: list[str]) -> set[str]:
    """Each word whole, and its beginnings, as they stand in a folded text."""
    found = set()
    for word in set(words):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(LEAST_STEM, len(word)))
    return found


@dataclass
class Lexicon:
    """Weights by pattern, harmless phrases, and how weight and length make a score."""

    weights: dict[str, float]
    harmless: set[str]
    slopes: tuple[float, float, float] = (-2.2, 1.0, 1.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for pattern in {*self.weights, *self.harmless}:
                self._automaton.add_word(pattern, (len(pattern), self.weights.get(pattern, 0.0), pattern in self.harmless))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def weigh(self, text: str | None) -> tuple[float, float]:
        """Summed weight of the text's hits, and that per root of its length in words.

        Of the patterns that start at one word the heaviest counts, unless a
        harmless phrase covers the place.
        """
        folded = fold(text or "")
        if not len(self.automaton()):
            return 0.0, 0.0
        hits: dict[int, float] = {}
        covered: list[tuple[int, int]] = []
        for end, (length, weight, harmless) in self.automaton().iter(folded):
            start = end - length + 1
            if harmless:
                covered.append((start, end))
            if weight:
                hits[start] = max(hits.get(start, 0.0), weight)
        total = sum(w for at, w in hits.items() if not any(s <= at < e for s, e in covered))
        return total, total / math.sqrt(max(folded.count(" ") - 1, 1))

    def score(self, text: str | None) -> float:
        base, whole, by_length = self.slopes
        total, thick = self.weigh(text)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, base + whole * total + by_length * thick))))


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, text_col: str, label_col: str,
          rows_per_label: int) -> Lexicon:
    """Learn lexicon, harmless phrases and scale from at most ``rows_per_label`` rows of each label."""
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    chosen = sample_by_label(labelled.where(learn_from), rows_per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, set())
    least = max(3, toxic // 400)
    phrases = _counted(rows, frozenset(), phrases_of).where(
        (F.col("bad") == 0) & (F.col("good") >= 3) & (F.col("good") * toxic >= 3 * clean)).select("pattern").collect()
    clean_only = frozenset(r["pattern"] for r in phrases)
    telling = (_counted(rows, clean_only, word_patterns)
               .where((F.col("bad") >= least) & (F.col("bad") / toxic >= 8 * (F.col("good") + 0.5) / clean))
               .orderBy(F.desc(F.col("bad") - F.col("good")), F.length("pattern"), "pattern").collect())
    weights: dict[str, float] = {}
    for row in telling:
        if not any(row["pattern"][:n] in weights for n in range(LEAST_STEM + 1, len(row["pattern"]))):
            weights[row["pattern"]] = math.log((row["bad"] + 0.5) / toxic * clean / (row["good"] + 0.5))
    harmless = {p for p in clean_only if not weights.keys().isdisjoint(word_patterns(p.split()))}
    lexicon = Lexicon(weights, harmless)
    weighed = rows.select("label", "text").mapInArrow(
        lambda batches: _weigh(batches, lexicon), "label int, total double, thick double").toPandas()
    return Lexicon(weights, harmless, _scale(weighed))


def phrases_of(words: list[str]) -> set[str]:
    """All phrases of two words, as they stand in a folded text."""
    return {f" {a} {b} " for a, b in zip(words, words[1:])}


def _counted(rows: DataFrame, without: frozenset[str], patterns_of: Callable[[list[str]], set[str]]) -> DataFrame:
    """In how many toxic (``bad``) and clean (``good``) rows each pattern stands outside the phrases ``without``."""
    of = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    return rows.select("label", "text").mapInArrow(
        lambda batches: _count_patterns(batches, without, patterns_of), "pattern string, label int, n long").groupBy("pattern").agg(
        of(1).alias("bad"), of(0).alias("good"))


def _count_patterns(batches: Iterator[pa.RecordBatch], without: frozenset[str],
                    patterns_of: Callable[[list[str]], set[str]]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            if label in counts:
                words = fold(text.as_py() or "").split()
                if without:
                    inside = [f" {a} {b} " in without for a, b in zip(words, words[1:])]
                    words = [w for w, before, after in zip(words, [False, *inside], [*inside, False]) if not before and not after]
                counts[label].update(patterns_of(words))
    for label, found in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()),
                                          pa.array(list(found.values()), pa.int64())], ["pattern", "label", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, thick = zip(*(lexicon.weigh(text.as_py()) for text in batch["text"]))
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(total), pa.array(thick)], ["label", "total", "thick"])


def _scale(weighed) -> tuple[float, float, float]:
    """Logistic regression of the label on both weights, both labels counting alike; slopes stay positive."""
    x = np.column_stack([np.ones(len(weighed)), weighed["total"], weighed["thick"]])
    y = weighed["label"].to_numpy()
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    slopes = np.array([-1.0, 0.5, 0.5])
    for _ in range(3000):
        pull = share * (y - 1 / (1 + np.exp(-np.clip(x @ slopes, -50, 50))))
        slopes += 0.5 * (pull @ np.minimum(x, 10) - [0, 1e-4, 1e-4] * slopes)
        slopes[1:] = np.maximum(slopes[1:], 0)
    return tuple(slopes.tolist())


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if it is ``threshold`` or more) to every row of ``docs``.

    The lexicon is learned from at most ``rows_per_label`` rows of each label
    of ``labels``, among those for which ``learn_from``, a condition on
    ``id``, holds.  Scores depend on the text alone; null and empty texts get
    the score of a text without hits.  Columns of ``docs`` named ``score`` or
    ``predicted`` are replaced.
    """
    lexicon = learn(docs, labels, F.lit(True) if learn_from is None else learn_from, id_col, text_col, label_col, rows_per_label)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lexicon.score, na_action=None).astype(float)

    return docs.withColumn("score", score(F.col(text_col).cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
