"""Laws of the history stores, sinks, stream and daily run."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bulwark.operators import history
from bulwark.plans import daily, queries
from bulwark.session import new_run_dir
from bulwark.sources import sinks
from bulwark.sources.stores import publish_append, read_history, read_tenants, replace_tenants
from bulwark.sources.tables import Tables, read_table
from bulwark.streaming.audit_stream import append_new_events
from tests.compare import rows_of_spark


def _summary_rows(spark, rows):
    return spark.createDataFrame(rows, history.SUMMARY_DDL)


def test_summary_append_marks_per_tenant(spark):
    d = dt.date
    ts = dt.datetime
    stored = _summary_rows(spark, [
        ("default", "M1", ts(2024, 3, 1, 2), d(2024, 3, 1), 1.0, 1.0, "u", "t", "l")])
    batch = _summary_rows(spark, [
        ("default", "M1", ts(2024, 3, 1, 9), d(2024, 3, 1), 0.0, 1.0, "u", "t", "l"),   # tie
        ("default", "M1", ts(2024, 2, 1, 2), d(2024, 2, 1), 0.0, 1.0, "u", "t", "l"),   # late
        ("default", "M1", ts(2024, 3, 8, 2), d(2024, 3, 8), 0.5, 1.0, "u", "t", "l"),   # new
        ("emea", "M1", ts(2024, 1, 1, 2), d(2024, 1, 1), 1.0, 1.0, "u", "t", "l"),      # new tenant
    ])
    store = new_run_dir(spark, "test-summary")
    publish_append(spark, store, stored, ("upload_date",))
    added = daily.append_summary_history(spark, store, batch)
    assert added == 2
    assert daily.append_summary_history(spark, store, batch) == 0
    dates = sorted((r["tenancy"], r["upload_date"]) for r in
                   read_history(spark, store, history.SUMMARY_DDL).collect())
    assert dates == [("default", d(2024, 3, 1)), ("default", d(2024, 3, 8)), ("emea", d(2024, 1, 1))]


def test_staged_increment_is_not_visible_until_published(spark):
    store = new_run_dir(spark, "test-staging")
    rows = _summary_rows(spark, [("default", "M1", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1),
                                  1.0, 1.0, "u", "t", "l")])
    rows.write.parquet(f"{store}/_staging/abandoned")  # a stop after staging, before publishing
    assert read_history(spark, store, history.SUMMARY_DDL).count() == 0
    assert daily.append_summary_history(spark, store, rows) == 1
    assert read_history(spark, store, history.SUMMARY_DDL).count() == 1


def test_audit_replay_matches_sequential_application(spark, sf001):
    events = queries.ingest_audit_logs(spark, sf001)
    got = sorted(map(tuple, rows_of_spark(history.audit_events_replayed(events))))
    rows = events.collect()
    store, marks = [], {}
    for upload in sorted({(r["tenancy"], r["upload_timestamp"]) for r in rows},
                         key=lambda k: k[1]):
        batch = [r for r in rows if (r["tenancy"], r["upload_timestamp"]) == upload]
        mark = marks.get(upload[0])
        admitted = [r for r in batch if r["activity_date_time"] is not None
                    and (mark is None or r["activity_date_time"] > mark)]
        store += admitted
        times = [r["activity_date_time"] for r in batch if r["activity_date_time"] is not None]
        if times:
            marks[upload[0]] = max([t for t in [mark] if t is not None] + times)
    want = sorted(tuple(r[c] for c in history.AUDIT_COLUMNS) for r in store)
    assert got == want and len(want) > 0


def test_tenant_snapshot_laws(spark, sf0001):
    users = read_table(spark, sf0001, "okta_users")
    store = new_run_dir(spark, "test-snapshot")
    sinks.replace_tenant_snapshots(spark, store, users)
    final = read_tenants(spark, store, users.schema)
    newest = users.groupBy("tenancy").agg(F.max("upload_timestamp").alias("m"))
    want = (users.join(newest, "tenancy").filter(F.col("upload_timestamp") == F.col("m"))
            .select(*users.columns))
    assert sorted(map(repr, rows_of_spark(final.select(*users.columns)))) == \
        sorted(map(repr, rows_of_spark(want)))
    total = final.count()
    others = final.filter("tenancy <> 'emea'").count()
    # Reapplying the last batches changes nothing.
    sinks.replace_tenant_snapshots(spark, store, users)
    assert read_tenants(spark, store, users.schema).count() == total
    # An empty batch empties its tenant and leaves the others.
    sinks.replace_tenant_snapshots(spark, store, users.filter("tenancy <> 'emea'"), ["emea"])
    after = read_tenants(spark, store, users.schema)
    assert after.filter("tenancy = 'emea'").count() == 0
    assert after.filter("tenancy <> 'emea'").count() == others


@pytest.mark.parametrize("fmt,table_name", [("parquet", "cs_hosts"), ("jsonl", "domain_probes")])
def test_archive_round_trip(spark, sf0001, fmt, table_name):
    df = read_table(spark, sf0001, table_name)
    root = new_run_dir(spark, "test-archive")
    summary = sinks.archive_batches(df, root, table_name, fmt).collect()
    batches = df.groupBy("tenancy", "upload_timestamp").count().collect()
    assert len(summary) == len(batches)
    for row in summary:
        upload = row["upload_timestamp"]
        assert row["path"].endswith(f"/{table_name}/{upload:%Y/%m/%d}/{row['tenancy']}")
        if fmt == "parquet":
            back = spark.read.parquet(row["path"])
        else:
            back = spark.read.schema(df.schema).option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(row["path"])
        back = back.filter(F.col("upload_timestamp") == F.lit(upload))
        want = df.filter((F.col("tenancy") == row["tenancy"]) & (F.col("upload_timestamp") == upload))
        assert back.count() == row["row_count"] == want.count()
        assert sorted(map(repr, rows_of_spark(back.select(*df.columns)))) == \
            sorted(map(repr, rows_of_spark(want)))
    if fmt == "jsonl":
        line = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(root)
                         for f in fs if f.endswith(".jsonl"))).readline()
        assert isinstance(json.loads(line), dict)


def test_stream_restart_adds_nothing(spark, sf0001):
    base = new_run_dir(spark, "test-stream")
    first = queries.audit_log_history_stream(spark, sf0001, base)
    n = first.count()
    second = queries.audit_log_history_stream(spark, sf0001, base)
    assert second.count() == n > 0
    assert second.select("tenancy", "id").distinct().count() == n
    events = queries.ingest_audit_logs(spark, sf0001)
    on_time = events.filter(F.col("upload_timestamp") <= F.col("activity_date_time")
                            + F.expr("INTERVAL 30 DAYS")).select("tenancy", "id").distinct()
    assert on_time.join(second, ["tenancy", "id"], "left_anti").count() == 0
    assert second.join(events, ["tenancy", "id"], "left_anti").count() == 0


def test_daily_run_is_idempotent_and_blank_run_is_typed(spark, sf0001):
    wh = new_run_dir(spark, "test-daily")
    first = daily.daily_run(spark, Tables(spark, sf0001), wh)
    scores = sorted(map(repr, rows_of_spark(first["score_overview"])))
    counts = {k: first[k].count() for k in ("summary_history", "metric_library_history",
                                            "audit_history")}
    duplicates = first["register_duplicates"]
    assert duplicates.groupBy("resource_type", "resource").count().filter("count < 2").count() == 0
    assert first["quarantined_pages"].columns[-1] == "body"
    second = daily.daily_run(spark, Tables(spark, sf0001), wh)
    assert sorted(map(repr, rows_of_spark(second["score_overview"]))) == scores and scores
    assert {k: second[k].count() for k in counts} == counts
    blank = daily.daily_run(spark, Tables.blank(spark, sf0001), new_run_dir(spark, "test-blank"))
    for name in ("results", "enriched", "summary_history", "mart_detail", "score_overview"):
        assert blank[name].count() == 0, name
    assert blank["mart_detail"].columns[-1] == "remediation"


def test_archive_path_template(spark, sf0001):
    df = read_table(spark, sf0001, "cs_hosts")
    root = new_run_dir(spark, "test-archive-template")
    out = sinks.archive_batches(df, root, "cs_hosts", "parquet",
                                template="$TENANCY/$TAG-$YYYY$MM$DD/$UUID").collect()
    run_ids = {r["path"].rsplit("/", 1)[1] for r in out}
    assert len(run_ids) == 1
    for r in out:
        assert r["path"].startswith(
            f"{root}/{r['tenancy']}/cs_hosts-{r['upload_timestamp']:%Y%m%d}/")
    assert sum(r["row_count"] for r in out) == df.count()


def test_a_stopped_archive_is_completed_without_repeats(spark, sf0001, monkeypatch):
    df = read_table(spark, sf0001, "cs_hosts")
    root = new_run_dir(spark, "test-archive-stop")
    move, moved = sinks._move_files, []

    def stop_after_five(*args):
        if len(moved) >= 5:
            raise OSError("stopped")
        moved.append(args)
        move(*args)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_move_files", stop_after_five)
        with pytest.raises(OSError):
            sinks.archive_batches(df, root, "cs_hosts", run="20240517")
    for _ in range(2):  # a third run finds nothing left to do
        batches = sinks.archive_batches(df, root, "cs_hosts", run="20240517").collect()
        back = spark.read.schema(df.schema).parquet(*{b["path"] for b in batches})
        assert back.count() == df.count() == sum(b["row_count"] for b in batches)
        assert back.exceptAll(df).count() == 0


def test_readers_see_the_old_or_the_new_snapshot(spark):
    def batch(*rows):
        return spark.createDataFrame(list(rows), "tenancy string, n int")

    def numbers(df):
        return sorted(r["n"] for r in df.collect())

    store, schema = new_run_dir(spark, "test-versions"), batch(("a", 1)).schema
    replace_tenants(spark, store, batch(("a", 1), ("a", 2), ("b", 3)))
    before = read_tenants(spark, store, schema)
    batch(("a", 9)).write.partitionBy("tenancy").parquet(f"{store}/increment=000000000002-stopped")
    assert numbers(read_tenants(spark, store, schema)) == [1, 2, 3]
    replace_tenants(spark, store, batch(("a", 4)))
    assert numbers(before) == [1, 2, 3]
    assert numbers(read_tenants(spark, store, schema)) == [3, 4]
    replace_tenants(spark, store, batch(("b", 5)), ["a"])
    assert numbers(read_tenants(spark, store, schema)) == [5]


def test_stream_and_batch_share_the_audit_history(spark, sf0001):
    base = new_run_dir(spark, "test-shared-history")
    stored = queries.audit_log_history(spark, sf0001, f"{base}/history").count()
    streamed = queries.audit_log_history_stream(spark, f"file:{sf0001}", base)
    assert streamed.count() > stored > 0  # the stream adds late events that the batch run leaves out
    assert streamed.select("tenancy", "id").distinct().count() == streamed.count()
    append_new_events(f"{base}/history", streamed)  # a repeated micro-batch
    assert queries.audit_log_history(spark, sf0001, f"{base}/history").count() == streamed.count()


@pytest.mark.parametrize("name", ["summary_history", "metric_library_history"])
def test_history_queries_store_each_row_once(spark, sf0001, name):
    store = new_run_dir(spark, "test-history-query")
    first = sorted(map(repr, rows_of_spark(getattr(queries, name)(spark, sf0001, store))))
    assert sorted(map(repr, rows_of_spark(getattr(queries, name)(spark, sf0001, store)))) == first != []
