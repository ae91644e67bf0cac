"""Near-duplicate embeddings: random hyperplanes, exact cosines, components.

The signs of a vector's products with random hyperplanes make one bucket key
per hash table; vectors that share a bucket in any table are compared by
their exact cosine.  The number of bits per key follows the number of
vectors, so buckets stay small, and the number of tables follows the bits, so
the chance to miss a link at the threshold is the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.llm.buckets import as_matrix, in_cells, sorted_cells, whole_cells
from bulwark.llm.components import connected_components
from bulwark.sources.stores import materialize

SEED = 20240517


def plan_tables(rows: int, threshold: float, miss: float, bucket_rows: int = 256) -> tuple[int, int]:
    """(bits, tables) for ``rows`` vectors.

    Unrelated vectors fill buckets of about ``bucket_rows``; a pair exactly at
    ``threshold`` meets in no table with probability ``miss`` at most.  One
    matrix product compares a whole bucket, so large buckets cost little and
    need fewer tables, each of which ships every vector once.
    """
    bits = min(30, max(4, round(math.log2(max(rows, 1) / bucket_rows + 1))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def hyperplanes(width: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(SEED + width).standard_normal((width, bits * tables))


def table_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket key of every vector (rows) in every table (columns)."""
    signs = vectors @ hyperplanes(vectors.shape[1], bits, tables) >= 0
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def link_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "embedding", threshold: float = 0.9, miss: float = 0.001) -> DataFrame:
    """Count every vector's near copies and name the group it belongs to.

    Two vectors are linked if they are equally long and their cosine, in
    double precision, is ``threshold`` or more.  Returns one row per id:
    ``id_col``, ``n_links`` (other ids linked directly), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (it is
    that id).  Vectors that are null, empty, all zero or hold null or
    non-finite components link with nothing.  Rows that share an id count as
    one vector with several positions; rows without an id return one row with
    null id and component.  Other columns are ignored.

    Equal vectors are compared once and stand for all their ids.
    """
    usable = (F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.exists("vector", lambda x: x != 0))
    given = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .withColumn("vector", F.when(usable, F.col("vector"))))
    digest = F.md5(F.to_json(F.struct("vector")))
    ids = materialize(spark, given.select("id", F.when(F.col("vector").isNotNull(), digest).alias("digest")).distinct(),
                      "vector-ids")
    copies = ids.where("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"))
    distinct = materialize(spark, given.where("id is not null and vector is not null")
                           .withColumn("digest", digest).join(copies, "digest").where("id = rep")
                           .select("id", "copies", "vector", "digest").dropDuplicates(["id", "digest"]), "distinct-vectors")

    bits, tables = plan_tables(distinct.count(), threshold, miss)
    # Single-precision input travels as such; products are always in double precision.
    shipped = "f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "f8"
    spread = distinct.mapInArrow(
        lambda batches: _into_tables(batches, bits, tables, shipped), "id long, copies long, turn int, bucket long, vector binary")
    cells = sorted_cells(in_cells(spark, spread))
    found = materialize(spark, cells.mapInArrow(
        lambda batches: _compare(batches, bits, tables, threshold, shipped), "id long, least long, links long"), "vector-links")

    labels = connected_components(spark, found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_copy = (copies.join(counts, F.col("rep") == F.col("id"), "left").drop("id")
                .join(labels, F.col("rep") == F.col("node"), "left")
                .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "rep").alias("component")))
    return (ids.join(per_copy, "digest", "left").groupBy("id")
            .agg(F.coalesce(F.max("links"), F.lit(0)).cast("long").alias("n_links"),
                 F.coalesce(F.min("component"), F.col("id")).alias("component_id"))
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))


def _into_tables(batches: Iterator[pa.RecordBatch], bits: int, tables: int, shipped: str) -> Iterator[pa.RecordBatch]:
    """A row for every vector and table, with the vector's bucket there."""
    for batch in batches:
        widths = batch["vector"].value_lengths().to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            for start in range(0, part.num_rows, 256):
                some = part.slice(start, 256)
                matrix = some["vector"].flatten().to_numpy().reshape(-1, width)
                keys = table_keys(matrix, bits, tables)
                keys += (np.arange(tables) << bits) + (int(width) << 42)
                n = some.num_rows
                at = np.repeat(np.arange(n), tables)
                yield pa.RecordBatch.from_arrays([
                    some["id"].take(pa.array(at)), some["copies"].take(pa.array(at)),
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), n)), pa.array(keys.ravel().astype(np.int64)),
                    pa.array([row.tobytes() for row in matrix.astype(shipped)], pa.binary()).take(pa.array(at)),
                ], ["id", "copies", "turn", "bucket", "vector"])


def _compare(batches: Iterator[pa.RecordBatch], bits: int, tables: int, threshold: float,
             shipped: str) -> Iterator[pa.RecordBatch]:
    """Per cell and linked vector: the smallest id of its group there, and its links not met in an earlier table."""
    for table, cells in whole_cells(batches):
        out: list[tuple] = []
        ids, copies, turn, side = (table[c].to_numpy() for c in ("id", "copies", "turn", "side"))
        values = table["vector"].to_pylist()
        for s, e in cells:
            x = np.frombuffer(b"".join(values[s:e]), shipped).astype(float).reshape(e - s, -1)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if side[s:e].any():
                linked &= side[s:e, None] != side[None, s:e]
            if not linked.any():
                continue
            some = np.flatnonzero(linked.any(axis=1))
            linked, keys, of = linked[np.ix_(some, some)], table_keys(x[some], bits, tables), ids[s:e][some]
            new = linked.copy()
            for earlier in range(turn[s]):
                new &= keys[:, earlier, None] != keys[None, :, earlier]
            out.append((of, _smallest_reached(linked, of), new @ copies[s:e][some]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                                             ["id", "least", "links"])


def _smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over the links of one cell."""
    least = ids.copy()
    while True:
        step = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (step == least).all():
            return least
        least = step
