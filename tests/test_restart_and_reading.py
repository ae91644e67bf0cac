"""History that survives a stopped write, and input that must not be lost on the way in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bulwark.functions.columns import parse_utc
from bulwark.operators import catalogue, history, scoring
from bulwark.plans import daily
from bulwark.plans.posture import PostureRun
from bulwark.session import new_run_dir
from bulwark.sources import sinks
from bulwark.sources.pages import scan_json_pages
from bulwark.sources.schemas import schema_of
from bulwark.sources.stores import file_system, read_history, read_tenants, replace_tenants
from bulwark.sources.tables import Tables, read_table
from bulwark.streaming.audit_stream import run_audit_history_stream


def _page(page_id, body, upload=dt.datetime(2024, 5, 1), source="entra_audit_logs"):
    values = {"page_id": page_id, "source": source, "tenancy": "default", "upload_timestamp": upload,
              "page_no": 1, "body": body}
    return tuple(values.get(f.name) for f in schema_of("landed_pages").fields)


def _records(spark, body):
    pages = spark.createDataFrame([_page(1, body)], schema_of("landed_pages"))
    return [r["record"] for r in scan_json_pages(pages).orderBy("record_index").collect()]


def test_rows_of_a_stopped_append_come_back(spark):
    store = new_run_dir(spark, "test-stopped")
    day = dt.datetime(2024, 3, 1)
    batch = spark.createDataFrame([("default", f"M{i}", day, day.date(), 1.0, 1.0, "u", "t", "l") for i in range(4)],
                                  history.SUMMARY_DDL)
    # A write that stopped after one of its files: data without the final marker.
    batch.limit(1).write.partitionBy("upload_date").parquet(f"{store}/increment=stopped")
    assert read_history(spark, store, history.SUMMARY_DDL).count() == 0
    assert daily.append_summary_history(spark, store, batch) == 4
    assert daily.append_summary_history(spark, store, batch) == 0
    assert sorted(r["metric_id"] for r in read_history(spark, store, history.SUMMARY_DDL).collect()) == ["M0", "M1", "M2", "M3"]


def test_a_repeated_key_spoils_no_page(spark):
    Tables(spark, None)  # switches the session to the settings jobs need
    assert _records(spark, '[{"id":"a","id":"b"},{"id":"c"}]') == ['{"id":"b"}', '{"id":"c"}']


def test_only_the_first_envelope_key_counts(spark):
    assert _records(spark, '{"value":null,"data":[{"id":1}]}') == []
    assert _records(spark, '{"data":[{"id":1}],"records":[{"id":2}]}') == ['{"id":1}']
    assert _records(spark, '[{"id":3}]') == ['{"id":3}']


def test_times_are_utc_in_any_session_and_need_a_date(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    Tables(spark, None)
    rows = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("10:15",), ("",), ("x",)], "t string").select(parse_utc("t"))
    assert [r[0] for r in rows.collect()] == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None]


def test_tables_are_looked_up_on_the_file_system_of_the_session(spark, sf0001):
    assert read_table(spark, f"file:{sf0001}", "okta_users").count() == read_table(spark, sf0001, "okta_users").count() > 0
    assert read_table(spark, "file:///nowhere", "okta_users").count() == 0


def test_added_catalogue_columns_reach_its_history(spark, sf0001):
    library = read_table(spark, sf0001, "metric_library").withColumn("steward", F.lit("ops"))
    dates = spark.sql("SELECT explode(array(DATE'2024-01-01', DATE'2024-01-02', DATE'2024-01-02')) AS upload_date")
    snapshots = history.library_snapshots_for_dates(catalogue.metric_library_stamp(library, dt.date(2024, 1, 2)), dates)
    assert snapshots.where("steward = 'ops'").count() == 2 * library.count()
    assert snapshots.select("unique_sk_metric_id_upload_date").distinct().count() == 2 * library.select("metric_id").distinct().count()


def test_a_metric_counts_once_when_its_threshold_changed(spark):
    day = dt.date
    rows = spark.createDataFrame(
        [("u", "A", day(2024, 1, 1), 0.5, 0.9, 1.0, 1.0, 1.0), ("u", "A", day(2024, 1, 2), 0.6, 0.9, 1.0, 1.0, 1.0),
         ("u", "B", day(2024, 1, 2), 0.6, 0.9, 1.0, 0.0, 1.0)],
        "business_unit string, metric_id string, upload_date date, slo_limit double, slo_target double, "
        "weight double, metric_numerator double, metric_denominator double")
    score = scoring.weighted_scores(rows, ["business_unit"]).first()
    assert (score["score"], round(score["slo_limit"], 9)) == (0.5, 0.6)


def test_tenants_with_special_characters_can_be_emptied(spark):
    batch = spark.createDataFrame([("a:b", dt.datetime(2024, 1, 1), 1), ("c", dt.datetime(2024, 1, 1), 2)],
                                  "tenancy string, upload_timestamp timestamp_ntz, n int")
    store = new_run_dir(spark, "test-tenants")
    sinks.replace_tenant_snapshots(spark, store, batch)
    replace_tenants(spark, store, batch.limit(0), ["a:b"])
    assert [r["n"] for r in read_tenants(spark, store, batch.schema).collect()] == [2]


def test_archives_work_under_a_file_url(spark, sf0001):
    hosts = read_table(spark, sf0001, "cs_hosts")
    root = "file:" + new_run_dir(spark, "test-archive-url").removeprefix("file:")
    batches = sinks.archive_batches(hosts, root, "cs_hosts").collect()
    back = spark.read.parquet(*{b["path"] for b in batches})
    assert back.count() == hosts.count() == sum(b["row_count"] for b in batches)
    fs, folder = file_system(spark, root)
    assert [s.getPath().getName() for s in fs.listStatus(folder)] == ["cs_hosts"]


def test_a_future_event_hides_no_later_ones(spark):
    base = new_run_dir(spark, "test-future")

    def land(page_id, event, when, upload):
        # Audit events made up for this test.
        body = f'{{"value":[{{"id":"{event}","activityDisplayName":"x","activityDateTime":"{when}"}}]}}'
        spark.createDataFrame([_page(page_id, body, upload)], schema_of("landed_pages")).write.mode("append").parquet(f"{base}/pages")
        return run_audit_history_stream(spark, f"{base}/pages", f"{base}/history", f"{base}/checkpoint")

    land(1, "far", "2099-01-01T00:00:00Z", dt.datetime(2024, 5, 1))
    land(2, "next", "2024-05-02T00:00:00Z", dt.datetime(2024, 5, 2))
    found = land(3, "last", "2024-05-03T00:00:00Z", dt.datetime(2024, 5, 3))
    assert {r["id"] for r in found.collect()} == {"far", "next", "last"}


def test_accounts_keep_their_login_as_stored(spark, sf0001):
    accounts = read_table(spark, sf0001, "okta_users").withColumn("profile_login", F.lit("")).withColumn("status", F.lit("ACTIVE"))
    run = PostureRun(Tables(spark, sf0001, {"okta_users": accounts}))
    for name in ("im01_okta_active", "im02_okta_password_age", "us01_training_recent"):
        found = run.control(name)
        assert found.where("resource = ''").count() == found.count() > 0, name
