"""Near-duplicate texts: banded MinHash, Bayesian pruning, exact verification.

1. Every text becomes a set of word shingles and a MinHash signature of one
   byte per hash; equal sets are handled once.
2. Texts that agree in a band of the signature are candidates.  Their
   signatures are compared batch by batch, and a pair is dropped as soon as
   the posterior probability that it is similar enough falls below ``miss``.
3. Survivors are verified on the full shingle sets.  Each text is first
   verified against its most similar smaller neighbour.  Then survivors of groups that are
   still apart are verified where they meet, until their groups are joined or
   none is left.  Links inside a group that is already connected change no
   result and are not spelled out, so a cell of n texts gives n - 1 links at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.buckets import as_matrix, in_cells, sorted_cells, whole_cells
from bulwark.llm.components import connected_components
from bulwark.llm.shingles import mix, shingle_set
from bulwark.sources.stores import materialize

HASHES = 256
BATCH = 32
CELL_SCHEMA = "cell long, side int, id long, label long, band int, signature binary"
SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each of HASHES functions: the top of the smallest hashed shingle's mix."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[None, start:start + 512] * SEEDS[:, None]).min(axis=1), out=least)
    return mix(least).astype(np.uint8).tobytes()


def rows_per_band(threshold: float, miss: float) -> int:
    """The longest bands with which a pair at ``threshold`` meets in none with probability ``miss`` at most."""
    fits = [r for r in range(1, 33) if (1 - threshold ** r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


@lru_cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal hashes with which a pair stays a candidate.

    With a uniform prior on the similarity s and m of n hashes equal,
    P(s >= t) is the chance of at most m successes in n + 1 trials at t.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return tuple(bounds)


def link_texts(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = 5, percent: int = 80, miss: float = 0.0003) -> DataFrame:
    """Name the near-duplicate group of every text.

    Two texts are linked if their sets of ``shingle_words``-word shingles
    share ``percent`` hundredths of their union or more.  Returns one row per
    id: ``id_col``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (it is
    that id).  A text with fewer words is one shingle; a null, empty or blank
    one has none and links with nothing.  Rows that share an id count as one
    text whose set is the largest of them; rows without an id give one row
    with null id and component.  Other columns are ignored.
    """
    threshold = percent / 100
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = materialize(spark, given.mapInArrow(
        lambda batches: _sketch(batches, shingle_words),
        "id long, n long, digest binary, signature binary"), "text-sketches")
    named = sketched.where("id is not null and n > 0")
    distinct = materialize(spark, named.groupBy("digest").agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
                           "distinct-texts")
    rows = rows_per_band(threshold, miss)
    bands = distinct.select("id", F.explode(F.sequence(F.lit(0), F.lit(HASHES // rows - 1))).alias("band"), "signature").select(
        "id", F.xxhash64("band", F.expr(f"substring(signature, band * {rows} + 1, {rows})")).alias("bucket"), "band")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(spark, bands.join(shared, "bucket"), "band-members")
    signed = members.join(distinct.select("id", "signature"), "id")

    nearest = materialize(spark, sorted_cells(in_cells(spark, signed.withColumn("label", F.col("id")))).mapInArrow(
        lambda batches: _nearest(batches, rows, threshold, miss), "a long, b long, alike int"), "nearest-texts")
    first = nearest.where("b is not null").groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b"))
    wanted = nearest.select(F.col("a").alias("id")).distinct()
    sets = materialize(spark, given.join(wanted, "id").mapInArrow(
        lambda batches: _sets(batches, shingle_words), "id long, digest binary, shingles array<long>")
        .join(distinct.select("id", "digest"), ["id", "digest"]).select("id", "shingles").dropDuplicates(["id"]), "candidate-sets")
    links = materialize(spark, _verified(first, sets, percent), "first-links")
    labels = materialize(spark, connected_components(spark, links), "first-groups")

    apart = (signed.join(wanted, "id").join(labels, F.col("id") == F.col("node"), "left")
             .withColumn("label", F.coalesce("component", "id")).drop("node", "component"))
    open_ = materialize(spark, sorted_cells(in_cells(spark, apart)).mapInArrow(
        lambda batches: _still_apart(batches, rows, threshold, miss), CELL_SCHEMA), "texts-apart")
    more = open_.join(sets, "id").repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _joining_links(batches, rows, threshold, miss, percent), "a long, b long")
    labels = connected_components(spark, links.union(more))

    groups = (distinct.join(labels, F.col("id") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "id").alias("component")))
    return (sketched.select("id", "n", "digest").join(groups, "digest", "left").groupBy("id")
            .agg(F.max("n").alias("n_shingles"), F.coalesce(F.min("component"), F.col("id")).alias("component_id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        counts, digests, signatures = [], [], []
        for text in batch["text"]:
            found = shingle_set(text.as_py(), size)
            counts.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            signatures.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays([
            batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n", "digest", "signature"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            some = batch.slice(start, 256)
            found = [shingle_set(text.as_py(), size) for text in some["text"]]
            yield pa.RecordBatch.from_arrays([
                some["id"], pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found], pa.binary()),
                pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["id", "digest", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    return both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def _candidates(table: pa.Table, cells: list[tuple[int, int]], rows: int, threshold: float,
                miss: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of each cell that have different labels and survive every batch of hashes.

    Yields the cell's first row, and of all its pairs the row with the larger
    id, the one with the smaller id (both counted from the first) and the
    number of equal hashes.  A pair is found only in the first band it shares.
    """
    bounds = least_matches(threshold, miss)
    ids, labels, bands, side = (table[c].to_numpy() for c in ("id", "label", "band", "side"))
    signatures = as_matrix(table["signature"], "u1")
    for s, e in cells:
        x, of = signatures[s:e], ids[s:e]
        open_ = (of[:, None] > of[None, :]) & (labels[s:e, None] != labels[None, s:e])
        if side[s:e].any():
            open_ &= side[s:e, None] != side[None, s:e]
        i, j = np.nonzero(open_)
        alike = np.zeros(len(i), np.int32)
        for n, least in enumerate(bounds):
            if not len(i):
                break
            alike += (x[i, n * BATCH:(n + 1) * BATCH] == x[j, n * BATCH:(n + 1) * BATCH]).sum(axis=1, dtype=np.int32)
            i, j, alike = (v[alike >= least] for v in (i, j, alike))
        if len(i):
            new = np.ones(len(i), bool)
            for earlier in range(bands[s]):
                at = slice(earlier * rows, (earlier + 1) * rows)
                new &= (x[i, at] != x[j, at]).any(axis=1)
            i, j, alike = i[new], j[new], alike[new]
        if len(i):
            yield s, i, j, alike


def _nearest(batches: Iterator[pa.RecordBatch], rows: int, threshold: float, miss: float) -> Iterator[pa.RecordBatch]:
    """Each text of a cell with its most similar smaller partner, or null if all its partners are larger."""
    for table, cells in whole_cells(batches):
        out: list[tuple] = []
        ids = table["id"].to_numpy()
        for s, i, j, alike in _candidates(table, cells, rows, threshold, miss):
            of = ids[s:]
            order = np.lexsort((of[j], alike, i))
            last = order[np.append(np.diff(i[order]) != 0, True)]
            alone = np.setdiff1d(j, i)
            out.append((of[i[last]], of[j[last]], alike[last]))
            out.append((of[alone], of[alone], np.zeros(len(alone), np.int32)))
        if out:
            a, b, alike = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=a == b),
                                              pa.array(alike.astype(np.int32))], ["a", "b", "alike"])


def _still_apart(batches: Iterator[pa.RecordBatch], rows: int, threshold: float, miss: float) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that have a candidate of another label."""
    for table, cells in whole_cells(batches):
        found = [s + np.union1d(i, j) for s, i, j, _ in _candidates(table, cells, rows, threshold, miss)]
        if found:
            names = ["cell", "side", "id", "label", "band", "signature"]
            yield from table.select(names).take(pa.array(np.concatenate(found))).combine_chunks().to_batches()


def _joining_links(batches: Iterator[pa.RecordBatch], rows: int, threshold: float, miss: float,
                   percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the labels of each cell, verified on the full sets, the most similar candidates first."""
    for table, cells in whole_cells(batches):
        ids, labels, sets = table["id"].to_numpy(), table["label"].to_numpy(), table["shingles"]
        links = []
        for s, i, j, alike in _candidates(table, cells, rows, threshold, miss):
            group = np.unique(labels[s:s + max(i.max(), j.max()) + 1], return_inverse=True)[1]
            held: dict[int, np.ndarray] = {}
            order = np.argsort(-alike, kind="stable")
            i, j = i[order], j[order]
            while len(i):
                a, b = int(i[0]), int(j[0])
                x, y = (held[k] if k in held else held.setdefault(k, sets[s + k].values.to_numpy()) for k in (a, b))
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    links.append((ids[s + a], ids[s + b]))
                    group[group == group[a]] = group[b]
                    apart = group[i] != group[j]
                    i, j = i[apart], j[apart]
                else:
                    i, j = i[1:], j[1:]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Keep one row of every near-duplicate group, the one with the smallest id, with all its columns.

    Different texts that share an id are told apart: the first by hash goes
    by the id, the others come after all ids.  Of rows equal in id and text
    one stays.  Rows without id are never compared and stay.  ``limits`` are
    those of ``link_texts``.
    """
    node, shared_id, first = ("_" * n + "node" for n in range(max(map(len, docs.columns)), max(map(len, docs.columns)) + 3))
    digest = F.xxhash64(F.col(text_col).cast("string"))
    shared = materialize(spark, docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias(shared_id)).agg(
        F.count("*").alias("n"), F.min(digest).alias(first)).where("n > 1").drop("n"), "shared-ids")
    late = F.lit(2 ** 62) + F.pmod(F.xxhash64(id_col, text_col), F.lit(2 ** 62))
    named = docs.join(shared, F.col(id_col) == F.col(shared_id), "left").withColumn(
        node, F.when(F.col(first) != digest, late).otherwise(F.col(id_col).cast("long")))
    dropped = materialize(spark, link_texts(spark, named.select(node, text_col), node, text_col, **limits)
                          .where("not kept").select(node), "near-copies")
    kept = named.join(dropped, node, "left_anti")
    return kept.where(F.col(shared_id).isNull()).unionByName(
        kept.where(F.col(shared_id).isNotNull()).dropDuplicates([node])).select(*docs.columns)
