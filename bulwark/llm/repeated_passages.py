"""Removing passages that occur more than once anywhere in a corpus.

A passage is repeated if its words, ``window`` in a row, also start anywhere
else.  Comparing all windows would shuffle many times the corpus, so:

1. Every window names its seed, the smallest hash among its phrases of SEED_WORDS
   words.  Equal windows have equal seeds, and neighbours mostly share one, so
   there are few.  Only seeds met more than once can belong to repeated passages.
2. The stretches around those seeds are brought together by seed.  Each task
   confirms which windows recur, compiles them into an Aho-Corasick automaton
   over whole words, and streams its stretches through it.  An automaton holds
   the phrases of one shard of seeds, so its size is bounded.
3. The places found are collected for each text, and their words removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bulwark.llm.buckets import whole_cells
from bulwark.llm.shingles import mix
from bulwark.session import new_run_dir
from bulwark.sources.stores import materialize, remove_own_folder

SEED_WORDS = 12
FACTOR = 0x9E3779B97F4A7C15
SHARE_OF_HOT_SEED = 10_000
SEED_SCHEMA = "row binary, seed long, n int"


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35, seed_stretches: int = 4096) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    Words are separated by ASCII white space and compared as they are.  All
    occurrences go, the first one too; windows are judged on the input, not on
    what is left.  Returns one row per input row: ``id_col``, ``n_words``,
    ``n_removed`` and ``kept`` (the other words, joined by single spaces).
    A null, empty or blank text has no words.  Rows that repeat an id or a
    text are texts of their own, so texts that occur twice vanish if they have a
    window.  Other columns are ignored; ids may be null.

    A seed with more than ``seed_stretches`` stretches is dealt to several tasks;
    windows that are single in one of them are then counted over all.
    """
    if window < SEED_WORDS:
        raise ValueError(f"window must be {SEED_WORDS} or more")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row", _row_key())
    seed_folder = new_run_dir(spark, "passage-seeds")
    given.select("row", "text").mapInArrow(lambda batches: _seeds(batches, window), SEED_SCHEMA).write.parquet(seed_folder)
    seeds = spark.read.schema(SEED_SCHEMA).parquet(seed_folder)
    wanted = _recurring(spark, seeds).groupBy("row").agg(
        F.collect_set(F.struct("seed", F.ceil(F.col("n") / seed_stretches).cast("int").alias("shares"))).alias("seeds"))
    stretches = (given.select("row", "text").join(wanted, "row")
                 .select("row", "text", F.col("seeds.seed").alias("seeds"), F.col("seeds.shares").alias("shares"))
                 .mapInArrow(lambda batches: _stretches(batches, window),
                             "cell long, shared boolean, row binary, start int, text string"))
    found = materialize(spark, stretches.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _located(batches, window),
        "row binary, start int, end int, window long, times int"), "repeated-places")
    remove_own_folder(spark, seed_folder)

    single = found.where("times = 1")
    again = found.where("times is not null").groupBy("window").agg(F.sum("times").alias("all")).where("all > 1").select("window")
    places = found.where("times is null").select("row", "start", "end").unionByName(
        single.join(again, "window").select("row", "start", "end"))
    covered = places.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    id_type = given.schema["id"].dataType.simpleString()
    return (given.join(covered, "row", "left").select("id", "text", "starts", "ends")
            .mapInArrow(_without_places, f"id {id_type}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def _row_key() -> Column:
    """Twelve bytes that tell rows of different ids or texts apart."""
    return F.substring(F.unhex(F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\n"), F.col("text")))), 1, 12)


def _recurring(spark: SparkSession, seeds: DataFrame) -> DataFrame:
    """The rows of seeds that occur more than once, with that number as ``n``.

    Seeds that make up more than a ten-thousandth of all occurrences, at most
    ten thousand of them, are joined by broadcast, so no task gets all rows of one.
    """
    counts = materialize(spark, seeds.groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1"), "recurring-seeds")
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * SHARE_OF_HOT_SEED > total
    rows, common = seeds.select("row", "seed"), F.broadcast(counts.where(hot))
    return rows.join(common, "seed").unionByName(
        rows.join(common.select("seed"), "seed", "left_anti").join(counts.where(~hot), "seed"))


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbouring values."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    power = np.cumprod(np.full(len(hashes), FACTOR, np.uint64))
    back = np.cumprod(np.full(len(hashes), pow(FACTOR, -1, 2 ** 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])
    return mix((sums[size:] - sums[:-size]) * back[:len(hashes) - size + 1])


def _window_seeds(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seed-long phrases, and the seed of every window."""
    phrases = _rolled(_hashed(words), SEED_WORDS)
    span = window - SEED_WORDS + 1
    return phrases, np.lib.stride_tricks.sliding_window_view(phrases, span).min(axis=1)


def _seeds(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The seeds of each text with the number of places where they stand."""
    span = window - SEED_WORDS + 1
    for batch in batches:
        rows, seeds, counts = [], [], []
        for i, text in enumerate(batch["text"]):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            if len(words) < window:
                continue
            phrases, least = _window_seeds(words, window)
            highest = np.lib.stride_tricks.sliding_window_view(np.pad(least, span - 1), span).max(axis=1)
            seed, times = np.unique(phrases[phrases == highest], return_counts=True)
            rows.append(np.full(len(seed), i))
            seeds.append(seed.view(np.int64))
            counts.append(times.astype(np.int32))
        if rows:
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(seeds)),
                                              pa.array(np.concatenate(counts))], ["row", "seed", "n"])


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut out the windows of each wanted seed, neighbours in one piece."""
    names = ["cell", "shared", "row", "start", "text"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            out: list[tuple] = []
            for row, text, seeds, shares in zip(*(batch[c][at:at + 256].to_pylist() for c in ("row", "text", "seeds", "shares"))):
                words = text.encode("utf-8", "surrogatepass").split()
                _, least = _window_seeds(words, window)
                wanted = dict(zip(np.array(seeds, np.int64).view(np.uint64).tolist(), shares))
                edges = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), len(least)]
                for start, end in zip(edges, edges[1:]):
                    parts = wanted.get(int(least[start]))
                    if parts:
                        share = int.from_bytes(row[:8]) % parts
                        cell = (int(least[start]) + share * FACTOR) % 2 ** 64
                        out.append((cell - 2 ** 63, parts > 1, row, start,
                                    b" ".join(words[start:end + window - 1]).decode("utf-8", "surrogatepass")))
            if out:
                types = (pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _located(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Where repeated windows stand in the stretches of each shard of seeds.

    Also lists the windows of shared seeds, with the number 1 and their place
    if they are single here, else with the number 2.
    """
    names = ["row", "start", "end", "window", "times"]
    for table, _ in whole_cells(batches):
        number = defaultdict(count(1).__next__)
        pieces = [[number[w] for w in text.encode("utf-8", "surrogatepass").split()] for text in table["text"].to_pylist()]
        ids = np.array([i for piece in pieces for i in (*piece, 0)])  # 0 ends a stretch and is in no window
        ends = np.cumsum([len(p) + 1 for p in pieces])
        starts = ends - [len(p) + 1 for p in pieces]
        hashes = _rolled(np.concatenate([np.zeros(1, np.uint64), _hashed(list(number))])[ids], window)
        inside = np.flatnonzero(np.arange(len(hashes)) + window < np.repeat(ends, ends - starts)[:len(hashes)])
        _, first, of, times = np.unique(hashes[inside], return_index=True, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(ids), bool)
        repeated[inside[times[of] > 1]] = True

        covered = _matched(ids, _ends_and_steps(repeated, window), window)
        edges = np.flatnonzero(np.diff(np.pad(covered.astype(np.int8), 1)))
        piece = np.searchsorted(ends, edges[::2], side="right")
        begin = table["start"].to_numpy()
        shift = begin[piece] - starts[piece]
        if len(edges):
            none = pa.nulls(len(piece), pa.int64())
            yield pa.RecordBatch.from_arrays([
                table["row"].combine_chunks().take(pa.array(piece)), pa.array((edges[::2] + shift).astype(np.int32)),
                pa.array((edges[1::2] + shift).astype(np.int32)), none, none.cast(pa.int32())], names)

        at = inside[first]
        piece = np.searchsorted(ends, at, side="right")
        shared = table["shared"].to_numpy()[piece]
        if shared.any():
            at, piece, times = at[shared], piece[shared], np.minimum(times[shared], 2)
            place = (at + begin[piece] - starts[piece]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                table["row"].combine_chunks().take(pa.array(piece)), pa.array(place), pa.array(place + np.int32(window)),
                pa.array(hashes[at].view(np.int64)), pa.array(times.astype(np.int32))], names)


def _ends_and_steps(repeated: np.ndarray, window: int) -> Iterator[int]:
    """Of each run of repeated windows the first, the last and enough between them to cover all its words."""
    edges = np.flatnonzero(np.diff(np.pad(repeated.astype(np.int8), 1))).tolist()
    for start, end in zip(edges[::2], edges[1::2]):
        yield from range(start, end, window)
        yield end - 1


def _matched(ids: np.ndarray, phrases: Iterator[int], window: int) -> np.ndarray:
    """Mark all words that an occurrence of one of the phrases covers."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in phrases:
        automaton.add_word(tuple(ids[start:start + window].tolist()))
    steps = np.zeros(len(ids) + 1, np.int64)
    if len(automaton):
        automaton.make_automaton()
        last = np.fromiter((end for end, _ in automaton.iter(tuple(ids.tolist()))), np.int64)
        np.add.at(steps, last - window + 1, 1)
        np.add.at(steps, last + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _without_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, starts, ends in zip(batch["text"], batch["starts"].to_pylist(), batch["ends"].to_pylist()):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            sizes.append(len(words))
            left, at = [], 0
            for start, end in sorted(zip(starts or (), ends or ())):
                left += words[at:start]
                at = max(at, end)
            left += words[at:]
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])
