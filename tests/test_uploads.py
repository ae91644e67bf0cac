"""Ingest by whole uploads: each is taken once, and a stopped run loses and repeats nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from bulwark.plans import queries
from bulwark.plans.posture import LANDING_TABLES, Landing, ingest_new_uploads
from bulwark.session import new_run_dir
from bulwark.sources.stores import remove_own_folder
from bulwark.sources.tables import Tables
from bulwark.sources.uploads import taken_uploads
from tests.compare import rows_of_spark


def written(store):
    return sorted(glob.glob(f"{store}/**/*", recursive=True))


@pytest.mark.parametrize("name", LANDING_TABLES)
def test_stored_tables_equal_the_normalised_ones(spark, odd, name):
    store = new_run_dir(spark, f"test-{name}")
    got = getattr(queries, f"ingest_{name}")(spark, odd, store)
    want = getattr(Landing(Tables(spark, odd)), name)
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, rows_of_spark(got))) == sorted(map(repr, rows_of_spark(want)))
    folders = {os.path.relpath(f, store).split("/")[1].split("=")[0] for f in glob.glob(f"{store}/*/*=*")}
    assert folders <= {"tenancy"} and (folders or not want.count())
    before = written(store)
    assert getattr(queries, f"ingest_{name}")(spark, odd, store).count() == want.count()
    assert written(store) == before


def test_only_new_uploads_are_read(spark, sf0001):
    store, tables = new_run_dir(spark, "test-growing"), Tables(spark, sf0001)
    hosts = tables["cs_hosts"]
    days = [r[0] for r in hosts.select("upload_timestamp").distinct().orderBy("upload_timestamp").collect()]
    past = hosts.where(F.col("upload_timestamp") <= F.lit(days[3]))
    ingest_new_uploads(Tables(spark, None, {"cs_hosts": past}), "cs_hosts", store)
    # Rows of uploads already taken are made unreadable for the test: nothing may look at them again.
    trap = F.when(F.col("upload_timestamp") <= F.lit(days[3]), F.raise_error(F.lit("read again"))).otherwise(F.col("device_id"))
    grown = ingest_new_uploads(Tables(spark, None, {"cs_hosts": hosts.withColumn("device_id", trap.cast("string"))}), "cs_hosts", store)
    assert grown.count() == Landing(tables).cs_hosts.count()
    assert taken_uploads(spark, store).count() == hosts.select("tenancy", "upload_timestamp").distinct().count()


def test_a_stopped_run_takes_its_uploads_again(spark, sf0001):
    store, tables = new_run_dir(spark, "test-stopped-ingest"), Tables(spark, sf0001)
    want = ingest_new_uploads(tables, "okta_users", store).count()
    marker, = glob.glob(f"{store}/*/_complete")
    remove_own_folder(spark, marker)  # as if the run had stopped before its last step
    assert taken_uploads(spark, store).count() == 0
    assert ingest_new_uploads(tables, "okta_users", store).count() == want
