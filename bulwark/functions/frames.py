"""DataFrame idioms: the snapshot rule, de-duplication and bounded joins."""

from __future__ import annotations

import threading
import weakref
from collections.abc import Sequence
from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast.  Every side
# passed to ``join_bounded`` is counted first; above this it is shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with ``small`` broadcast when its counted size allows it.

    ``small`` is persisted and counted once.  Within ``max_rows`` it is
    broadcast, so ``big`` is never shuffled for the join; beyond that the
    join is left to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


_SNAPSHOTS: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()
_SNAPSHOTS_LOCK = threading.Lock()


def latest_per_day(df: DataFrame, ts: str = "upload_timestamp",
                   by: Sequence[str] = ("tenancy",)) -> DataFrame:
    """Keep rows whose ``ts`` is the latest of their group and calendar date.

    Each daily run may be repeated the same day; only the day's last upload
    counts.  The marks (one row per group and date) are aggregated with a
    map-side partial aggregate and broadcast back as a semi join, so the
    large input is neither shuffled nor windowed by its few, hot keys.

    The snapshot of one DataFrame object is built once and shared by every
    control that reads it.
    """
    key = (ts, tuple(by))
    with _SNAPSHOTS_LOCK:
        memo = _SNAPSHOTS.setdefault(df, {})
        owner = key not in memo
        if owner:
            memo[key] = Future()
        pending = memo[key]
    if owner:
        try:
            marks = (df.groupBy(*by, F.to_date(ts).alias("_day"))
                       .agg(F.max(ts).alias(ts))
                       .select(*by, ts))
            pending.set_result(join_bounded(df, marks, [*by, ts], "left_semi"))
        except BaseException as exc:
            pending.set_exception(exc)
            with _SNAPSHOTS_LOCK:
                memo.pop(key, None)
            raise
    return pending.result()


def dedupe(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows.

    Landed tables guarantee that rows equal on their key columns are exact
    copies, so de-duplicating on the key is the same as on the whole row and
    far cheaper for wide rows.  Copies collapse in the map-side partial
    aggregate before the shuffle, so a heavily repeated row costs no skew.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated rows of a table of wide rows that seldom repeat.

    Repeated values of ``key`` are found on that column alone.  Only rows that have one are
    shuffled whole; all others stay where they are.  Rows without ``key`` are
    no copies of each other.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    single = join_bounded(df, repeated, [key], "left_anti")
    return single.unionByName(join_bounded(df, repeated, [key], "left_semi").dropDuplicates([key])).select(*df.columns)
