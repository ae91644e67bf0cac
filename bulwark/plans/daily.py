"""The scheduled daily run: landed sources and registers to every mart.

``daily_run`` writes each stage to a warehouse folder and reads it back, so
the lineage of every later stage starts at a stored table (a lost executor
costs a stage, not the run) and every stage can be inspected afterwards.
Only uploads that the warehouse lacks are normalised.
History stores only grow, past their high-water marks, so running the same
day twice leaves every stored table as it was and returns the same scores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.operators import catalogue, history, insights, scoring
from bulwark.plans.parallel import run_concurrently
from bulwark.plans.posture import DEFAULT_AS_OF, LANDING_TABLES, Landing, PostureRun, ingest_new_uploads
from bulwark.session import work_dir
from bulwark.sources.pages import unreadable_pages
from bulwark.sources.stores import publish_append, read_history, read_store
from bulwark.sources.tables import Tables

# Normalised tables written by the run: attributes of ``Landing``.
NORMALISED_TABLES = LANDING_TABLES


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment's stored tables."""

    root: str

    def normalised(self, name: str) -> str:
        return f"{self.root}/normalised/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table (typed even when empty).

    A partitioned write is rebalanced on its partition columns first: each
    folder then gets a few files of reasonable size, and adaptive execution
    splits a skewed folder (one tenant's day) over several tasks.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite")
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_store(spark, path, df.schema).select(*df.columns)


def _store_normalised(spark: SparkSession, landing: Landing, wh: Warehouse) -> Landing:
    """Take the uploads that the warehouse lacks into every normalised table."""
    stored = run_concurrently({name: (lambda name=name: ingest_new_uploads(landing.tables, name, wh.normalised(name)))
                               for name in NORMALISED_TABLES})
    return Landing(landing.tables, stored)


def append_summary_history(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Append summary rows past each tenant's stored upload date; return rows added.

    The increment is computed against the store and becomes visible in one
    step, so a stop at any point followed by a rerun adds every row exactly
    once.
    """
    stored = read_history(spark, store, history.SUMMARY_DDL)
    increment = history.rows_past_marks(stored, batch.select(*history.SUMMARY_COLUMNS),
                                        ["tenancy"], "upload_date")
    return publish_append(spark, store, increment, ("upload_date",))


def append_library_history(spark: SparkSession, store: str, snapshots: DataFrame) -> DataFrame:
    """Append catalogue snapshots past the latest stored date; return the whole history."""
    stored = read_history(spark, store, history.LIBRARY_HISTORY_DDL, True)
    mark = stored.select(F.max("upload_date")).scalar()
    publish_append(spark, store, snapshots.filter(mark.isNull() | (F.col("upload_date") > mark)), ("upload_date",))
    return read_history(spark, store, history.LIBRARY_HISTORY_DDL, True)


def append_audit_history(spark: SparkSession, store: str, events: DataFrame) -> DataFrame:
    """Append events past each tenant's stored event time, upload by upload; return the whole history."""
    stored = read_history(spark, store, history.AUDIT_DDL)
    publish_append(spark, store, history.audit_events_replayed(events, stored))
    return read_history(spark, store, history.AUDIT_DDL)


def daily_run(spark: SparkSession, tables: Tables, warehouse: str,
              as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Run every stage for ``as_of`` and return the stored outputs by name."""
    wh = Warehouse(warehouse.rstrip("/"))
    out: dict[str, DataFrame] = {}

    landing = _store_normalised(spark, Landing(tables), wh)
    run = PostureRun(tables, as_of, landing)

    out["ingest_row_counts"] = write_and_read(spark, insights.ingest_row_counts(tables),
                                              wh.table("ingest_row_counts"))
    # Quarantine: page bodies that hold no readable records, and register keys
    # listed more than once (left out of attribution), kept for review.
    out["quarantined_pages"] = write_and_read(
        spark, unreadable_pages(tables["landed_pages"]), wh.table("quarantine/pages"))
    out["register_duplicates"] = write_and_read(
        spark, catalogue.asset_register_duplicates(tables["asset_register"]),
        wh.table("quarantine/asset_register"))
    combined = write_and_read(spark, run.combined_plan(), wh.table("results"), ("upload_date",))
    run.__dict__["combined"] = combined
    out["results"] = combined
    excepted = write_and_read(spark, run.excepted_plan(), wh.table("enriched"), ("upload_date",))
    run.__dict__["excepted"] = excepted
    out["enriched"] = excepted

    # Summary history: append the run's rows past each tenant's stored date.
    summary_store = wh.table("history/summary")
    append_summary_history(spark, summary_store, history.summary_history(excepted))
    run.__dict__["summary"] = read_history(spark, summary_store, history.SUMMARY_DDL)

    # Catalogue history: one snapshot per run date past the stored maximum.
    run.__dict__["library_history"] = append_library_history(
        spark, wh.table("history/metric_library"), history.library_snapshots_for_dates(run.catalogue, combined))

    # Audit history: replay the new uploads past each tenant's stored event time.
    out["audit_history"] = append_audit_history(spark, wh.table("history/audit_logs"), landing.audit_logs)

    out["summary_history"] = run.summary
    out["metric_library_history"] = run.library_history
    out["date_slices"] = write_and_read(spark, run.slices, wh.table("date_slices"))
    run.__dict__["slices"] = out["date_slices"]
    marts_out = {name: getattr(run, name) for name in
                 ("mart_summary", "mart_metric_library", "mart_detail")}
    marts_out["mart_framework"] = run.mapping
    stored_marts = run_concurrently({name: (lambda name=name, df=df: write_and_read(
        spark, df, wh.table(name))) for name, df in marts_out.items()})
    out.update(stored_marts)
    run.__dict__["mapping"] = out["mart_framework"]
    out["score_overview"] = scoring.score_overview(out["mart_summary"],
                                                   out["mart_metric_library"],
                                                   out["mart_framework"])
    return out


def default_warehouse(spark: SparkSession, root: str, kind: str = "warehouse") -> str:
    """A warehouse folder under the shared work folder, fixed per input folder."""
    digest = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{kind}-{digest}"


def daily_posture_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """One scheduled run over the folder ``root``; returns the overview scores."""
    wh = warehouse or default_warehouse(spark, root)
    return daily_run(spark, Tables(spark, root), wh, as_of)["score_overview"]


def blank_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
              warehouse: str | None = None) -> DataFrame:
    """The daily run with every source empty; returns the (empty) detail mart."""
    wh = warehouse or default_warehouse(spark, root, "blank")
    return daily_run(spark, Tables.blank(spark, root), wh, as_of)["mart_detail"]


__all__ = ["daily_run", "daily_posture_run", "blank_run", "Warehouse", "append_summary_history"]
