"""Comparing the rows of hash buckets in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import materialize

BLOCK_ROWS = 1024


def in_cells(spark: SparkSession, members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows of buckets into cells in which all pairs of a bucket meet once.

    ``members`` has ``bucket`` and ``id``.  A bucket of up to ``block_rows``
    rows is one cell.  A larger one is cut into blocks by the hash of ``id``
    and has a cell for every two blocks, so no task ever holds more than two
    blocks of it.  Adds ``cell`` (the sort key of a cell) and ``side``: in a
    cell of two blocks only rows of different sides are to be compared; in a
    cell of one block all sides are 0.
    """
    large = materialize(spark, members.groupBy("bucket").agg(F.count("*").alias("n"))
                        .where(F.col("n") > block_rows), "large-buckets")
    blocks = F.coalesce(F.ceil(F.col("n") / block_rows), F.lit(1)).cast("int")
    dealt = (members.join(large, "bucket", "left")
             .withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("cell", F.struct("bucket", F.least("own", "other").alias("i"),
                                              F.greatest("own", "other").alias("j")))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("n", "blocks", "own", "other", "bucket"))


def sorted_cells(cells: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, one cell after another; ``cell`` becomes a number."""
    return (cells.withColumn("cell", F.xxhash64("cell.bucket", "cell.i", "cell.j"))
            .repartition("cell").sortWithinPartitions("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Regroup sorted batches into tables that end where a cell ends.

    Yields each table with the (start, end) of its cells of two rows or more.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        edges = _edges(table)
        rest = table.slice(edges[-2])
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), _pairs(edges[:-1])
    if rest is not None:
        yield rest, _pairs([0, rest.num_rows])


def _edges(table: pa.Table) -> list[int]:
    cell = table["cell"].to_numpy()
    return [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]


def _pairs(edges: list[int]) -> list[tuple[int, int]]:
    return [(s, e) for s, e in zip(edges, edges[1:]) if e - s > 1]


def as_matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A binary column of equally long values as a matrix with a row for each."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)
