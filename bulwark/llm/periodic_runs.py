"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word continues.  The root of every run shows as a Lyndon word,
the longest one that starts at some position under one of two orders of the
words.  Each such word is extended to both sides as far as its period holds,
by the suffix trees of the words and of their reversal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.llm.suffix_trees import SuffixTree

RUN = "struct<start: long, length: long, period: long>"
SLICE_ROWS = 256


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find the runs of every text, and the text without their repetitions.

    Words are separated by ASCII white space and compared as they are.  A run
    counts if it has ``min_words`` words or more and ``min_repeats`` (3 or
    more) times its period.  Returns one row per input row: ``id_col``,
    ``n_words``, ``runs`` (start as word number from 0, length and period, by
    start and period) and ``collapsed``: the words, joined by single spaces,
    that no run holds after its first period.  A null, empty or blank text has no
    words, no runs and an empty ``collapsed``.  Other columns are ignored;
    ids may be null or repeated.  Every text is handled whole in one task,
    which needs some hundred bytes for each word of its repetitive stretches.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(
        lambda batches: _search(batches, min_words, min_repeats),
        f"id {id_type}, n_words long, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)


def run_digest(found: DataFrame) -> DataFrame:
    """Sum up what ``find_runs`` returns: the number of runs, the longest one and digests.

    Of equally long runs the first counts, then the one with the smallest
    period.  ``exponent_milli`` is how often the longest run holds its period,
    in thousandths.  ``runs_sha256`` is over one line ``start,length,period``
    for every run, ``collapsed_sha256`` over the text that is left.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select(
        *[c for c in found.columns if c not in ("n_words", "runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _search(batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            some = batch.slice(at, SLICE_ROWS)
            number = defaultdict(count(1).__next__)
            sizes, runs, kept = [], [], []
            for text in some["text"]:
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                found = runs_of(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), min_words, min_repeats)
                stays = np.ones(len(words), bool)
                for start, length, period in found:
                    stays[start + period:start + length] = False
                if found:
                    words = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                sizes.append(len(stays))
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [some["id"], pa.array(sizes, pa.int64()), pa.array(runs, run), pa.array(kept, pa.string())],
                ["id", "n_words", "runs", "collapsed"])


def runs_of(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all long enough runs of a sequence of numbers, sorted by start and period."""
    found = set()
    for start, end in repetitive_stretches(words, min_repeats):
        for s, length, period in _lyndon_runs(words[start:end]):
            # What touches an inner edge is part of a run that its own stretch holds whole.
            cut = (s == 0 and start > 0) or (s + length == end - start and end < len(words))
            if length >= max(min_words, min_repeats * period) and not cut:
                found.add((s + start, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: np.ndarray, min_repeats: int) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie, each with a word more on both sides.

    In a run of period q and k repetitions, every word after the first q was
    last seen at most q words before, and there are (k - 1) * q such words
    one after another.  The same holds for pairs, but for the last word.
    Positions that break this for the stretch around them are left out until
    none does.
    """
    pairs = words[:-1] * (words.max(initial=0) + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    back = np.full(len(pairs), len(words) + 1)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    limit = np.full(len(pairs), len(words) // min_repeats)
    while True:
        edges = np.flatnonzero(np.diff(np.pad((back <= limit).astype(np.int8), 1)))
        starts, ends = edges[::2], edges[1::2]
        longest = (ends - starts + 1) // (min_repeats - 1)
        steps = np.zeros(len(pairs) + 1, np.int64)
        steps[starts] += longest
        steps[ends] -= longest
        before, limit = limit, np.cumsum(steps[:-1])
        if np.array_equal(before, limit):
            break
    return [(max(0, s - q - 1), min(len(words), e + 2))
            for s, e, q in zip(starts.tolist(), ends.tolist(), longest.tolist(), strict=True)]


def _lyndon_runs(words: np.ndarray) -> set[tuple[int, int, int]]:
    """All runs that hold their period twice or more."""
    size = len(words)
    ahead, behind = SuffixTree(words), SuffixTree(words[::-1])
    found: set[tuple[int, int, int]] = set()
    for rank in (ahead.rank, ahead.rank_down):
        start = np.arange(size)
        next_root = _next_smaller(rank.tolist())[:size]
        period = next_root - start
        right, left = np.zeros(size, np.int64), np.zeros(size, np.int64)
        inside = next_root < size
        right[inside] = ahead.common(start[inside], next_root[inside])
        left[1:] = behind.common(size - start[1:], size - next_root[1:])
        runs = right + left >= period
        found.update(zip((start - left)[runs].tolist(), (left + period + right)[runs].tolist(), period[runs].tolist(), strict=True))
    return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every position the next one of lower rank; the last position has the lowest."""
    after = [0] * len(rank)
    open_: list[int] = []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            after[open_.pop()] = i
        open_.append(i)
    return np.array(after)
