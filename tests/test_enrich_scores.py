"""Registers, attribution, exceptions, slices and scores on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bulwark.operators import catalogue, enrich, history, scoring
from bulwark.operators.controls import RESULT_DDL
from tests.rows import UPLOAD, table


def test_register_quarantines_repeated_keys(spark):
    reg = table(spark, "asset_register", [
        {"resource_type": "User", "resource": "a@x", "owner": "o1", "active": "True"},
        {"resource_type": "user", "resource": "A@X", "owner": "o2", "active": "true"},
        {"resource_type": "system", "resource": "s1", "owner": "o3", "active": ""},
        {"resource_type": "system", "resource": " s1", "owner": "o4", "active": "FALSE"},
    ])
    clean = {(r["resource_type"], r["resource"]): r for r in
             catalogue.asset_register_clean(reg).collect()}
    assert set(clean) == {("system", "S1"), ("system", " S1")}
    assert clean[("system", "S1")]["active"] is None and clean[("system", " S1")]["active"] is False
    assert catalogue.asset_register_duplicates(reg).count() == 2


def _results(spark, rows):
    df = spark.createDataFrame(rows, RESULT_DDL)
    return enrich.combine_results([df])


def test_attribution_and_exceptions(spark):
    lib = table(spark, "metric_library", [
        {"metric_id": "M1", "title": "t", "description": "d", "slo_limit": "0.9",
         "slo_target": "0.95", "weight": "0.5", "in_production": True, "in_executive": True,
         "in_management": True, "resource_type": "User", "framework": "F-1"}])
    reg = table(spark, "asset_register", [
        {"resource_type": "user", "resource": "A@X", "business_unit": "Retail"}])
    results = _results(spark, [
        ("default", "M1", "a@x", UPLOAD, 0.0, "failed"),
        ("default", "M1", "b@x", UPLOAD, 0.0, "failed"),
        ("default", "M1", None, UPLOAD, 0.0, "failed"),
        ("default", "M2", "a@x", UPLOAD, 0.0, "uncatalogued"),
    ])
    attributed = enrich.attribute_results(results, catalogue.metric_library_stamp(lib, UPLOAD.date()),
                                          catalogue.asset_register_clean(reg))
    rows = {r["resource"]: r for r in attributed.collect()}
    assert set(rows) == {"a@x", "b@x", None}
    assert rows["a@x"]["business_unit"] == "Retail" and rows["a@x"]["team"] == "undefined"
    assert rows["b@x"]["business_unit"] == "undefined" and rows["a@x"]["weight"] == 0.5
    exc = table(spark, "control_exceptions", [
        {"metric_id": "M1", "resource": "a@x", "expiry_date": UPLOAD.date() - dt.timedelta(days=1)},
        {"metric_id": "M1", "resource": "A@x", "expiry_date": UPLOAD.date()},
        {"metric_id": "M1", "resource": "b@x", "expiry_date": dt.date(2030, 1, 1)},
    ])
    out = {r["resource"]: r for r in
           enrich.apply_exceptions(attributed, catalogue.exception_register(exc)).collect()}
    assert out["a@x"]["compliance"] == 1.0
    assert out["a@x"]["detail"] == f"Exception approved until {UPLOAD.date():%Y-%m-%d}"
    assert out["b@x"]["compliance"] == 1.0 and out[None]["compliance"] == 0.0
    with_reg = enrich.attribute_with_register(
        results, catalogue.metric_library_stamp(lib, UPLOAD.date()),
        catalogue.asset_register_clean(reg))
    legacy = {r["resource"]: r for r in enrich.apply_exceptions_legacy(with_reg, exc).collect()}
    assert legacy["b@x"]["compliance"] == 0.0  # not registered
    assert legacy["a@x"]["compliance"] == 0.0  # typed in lower case


def test_date_slices_example(spark):
    as_of = dt.date(2024, 1, 30)
    days = [(dt.date(2024, 1, d),) for d in range(1, 31)]
    summary = spark.createDataFrame(days, "upload_date date")
    got = sorted(r["upload_date"].day for r in history.date_slices(summary, as_of).collect())
    assert got == [3, 6, 9, 12, 15, 18, 20, 22, 24, 26, 28, 30]
    few = spark.createDataFrame(days[:5], "upload_date date")
    assert history.date_slices(few, as_of).count() == 5
    old = spark.createDataFrame([(dt.date(2023, 1, 29),), (dt.date(2023, 1, 30),)], "upload_date date")
    assert [r["upload_date"] for r in history.date_slices(old, as_of).collect()] == [dt.date(2023, 1, 30)]


def _marts(spark):
    day = dt.date(2024, 5, 17)
    summary = spark.createDataFrame([
        ("k1", "default", "M1", UPLOAD, day, 9.0, 10.0, "Retail", "t", "l", True),
        ("k2", "default", "M2", UPLOAD, day, 1.0, 2.0, "Retail", "t", "l", True),
        ("k3", "default", "M3", UPLOAD, day, 0.0, 0.0, "Retail", "t", "l", True),
    ], "unique_sk_metric_id_upload_date string, tenancy string, metric_id string, "
       "upload_timestamp timestamp_ntz, upload_date date, metric_numerator double, "
       "metric_denominator double, business_unit string, team string, location string, "
       "is_latest boolean")
    library = spark.createDataFrame([
        ("k1", "M1", day, "m1", True, True, True, True, True, 0.90, 0.95, 0.8, "d", True),
        ("k2", "M2", day, "m2", True, True, True, True, True, 0.95, 0.99, 0.2, "d", True),
        ("k3", "M3", day, "m3", True, True, True, True, True, 0.9, 0.95, 0.0, "d", True),
    ], "unique_sk_metric_id_upload_date string, metric_id string, upload_date date, title string, "
       "in_production boolean, in_executive boolean, in_management boolean, in_control boolean, "
       "in_individual boolean, slo_limit double, slo_target double, weight double, "
       "description string, is_latest boolean")
    mapping = spark.createDataFrame([("M1", "Baseline", "Identity"), ("M1", "Baseline", "Identity"),
                                     ("M2", "Other", "People"), ("M3", "Other", None)],
                                    "metric_id string, framework string, domain string")
    return summary, library, mapping


def test_weighted_score_example(spark):
    summary, library, mapping = _marts(spark)
    (row,) = scoring.score_overview(summary, library, mapping).collect()
    assert abs(row["score"] - 0.82) < 1e-12 and abs(row["slo_limit"] - 0.91) < 1e-12
    assert abs(row["slo_target"] - 0.958) < 1e-12 and row["rag"] == "red"
    domains = {r["domain"]: r for r in
               scoring.score_by_framework_domain(summary, library, mapping).collect()}
    assert abs(domains["Identity"]["score"] - 0.9) < 1e-12 and domains["Identity"]["rag"] == "amber"
    assert domains[None]["score"] is None and domains[None]["rag"] == "amber"
    (only,) = scoring.score_overview(summary, library, mapping,
                                     filters={"framework": "Baseline"}).collect()
    assert abs(only["score"] - 0.9) < 1e-12
    card = scoring.metric_scorecard(summary, library, mapping).collect()
    assert [r["metric_id"] for r in card] == ["M2", "M1", "M3"]
    assert card[1]["score_pct"] == 90.0 and card[2]["score"] is None


def test_drilldown_labels(spark):
    rows = [("US03", c, f"r{i}", "o", "d") for i, c in enumerate([0.0, 1.0, 0.75, 0.25, 0.35])]
    detail = (spark.createDataFrame(rows, "metric_id string, compliance double, resource string, "
                                          "owner string, detail string")
              .withColumn("upload_date", F.lit(dt.date(2024, 5, 17)))
              .withColumn("business_unit", F.lit("u")).withColumn("team", F.lit("t"))
              .withColumn("location", F.lit("l")))
    out = scoring.resource_drilldown(detail, "US03").collect()
    assert [r["compliance"] for r in out] == [0.0, 0.25, 0.35, 0.75, 1.0]
    assert [r["label"] for r in out] == ["0", "0.2", "0.3", "0.8", "1"]
    assert [r["rag"] for r in out] == ["red", "amber", "amber", "amber", "green"]


def test_framework_audit_order_and_empties(spark):
    lib = table(spark, "metric_library", [
        {"metric_id": "M1", "framework": "B;ZZ;A;B;;"}, {"metric_id": "M2", "framework": None},
        {"metric_id": "M3", "framework": ""}])
    fw = table(spark, "framework_controls", [{"id": "A"}, {"id": "B"}])
    out = {r["metric_id"]: r for r in catalogue.framework_catalogue_audit(lib, fw).collect()}
    assert out["M1"]["resolved"] == ["B", "A", "B"] and out["M1"]["unresolved"] == ["ZZ"]
    assert out["M2"]["resolved"] == [] and out["M3"]["unresolved"] == []
    mapping = catalogue.framework_mapping(lib, fw, dt.date(2024, 5, 17)).collect()
    assert sorted(r["framework_id"] for r in mapping) == ["A", "B", "B", "ZZ"]
