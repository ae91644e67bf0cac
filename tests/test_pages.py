"""Landed JSON pages: envelopes, odd entries, repeated pages and typed fields."""

from __future__ import annotations

import datetime as dt
import json

from bulwark.operators import landed
from bulwark.plans import queries
from bulwark.session import new_run_dir
from bulwark.sources.pages import scan_json_pages, unreadable_pages
from tests.rows import UPLOAD, table


def pages(spark, bodies, source="entra_users"):
    return table(spark, "landed_pages", [
        {"page_id": i, "source": source, "page_no": 1, "body": b} for i, b in bodies])


def test_scan_unwraps_envelopes_and_skips_non_objects(spark):
    p = pages(spark, [
        (1, '[{"a": 1}, null, "text", 5, [1], {"b": {"c": true}}]'),
        (2, '{"value": [{"x": "y"}], "@odata.nextLink": "next"}'),
        (3, '{"resources": [{"r": 1}]}'),
        (4, "not json"),
        (5, '{"other": [{"z": 1}]}'),
        (2, '{"value": [{"x": "y"}], "@odata.nextLink": "next"}'),
    ])
    got = sorted((r["page_id"], r["record_index"], json.loads(r["record"]))
                 for r in scan_json_pages(p).collect())
    assert got == [(1, 0, {"a": 1}), (1, 5, {"b": {"c": True}}), (2, 0, {"x": "y"}),
                   (3, 0, {"r": 1})]
    assert sorted(r["page_id"] for r in unreadable_pages(p).collect()) == [4, 5]


def canonical(value) -> str:
    """JSON text with sorted keys and every number as a float (3 and 3.0 are one value)."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


def test_scan_matches_python_reading(spark, sf001):
    from bulwark.sources.tables import read_table

    landed_pages = read_table(spark, sf001, "landed_pages")
    want = set()
    for row in landed_pages.dropDuplicates(["page_id"]).collect():
        try:
            doc = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            doc = next((doc[k] for k in ("value", "data", "resources", "devices", "records")
                        if isinstance(doc.get(k), list)), None)
        if not isinstance(doc, list):
            continue
        for i, rec in enumerate(doc):
            if isinstance(rec, dict):
                want.add((row["page_id"], i, canonical(rec)))
    got = {(r["page_id"], r["record_index"], canonical(json.loads(r["record"])))
           for r in scan_json_pages(landed_pages).collect()}
    assert got == want and len(got) > 0


def test_entra_users_fields(spark):
    users = [
        {"id": "1", "userPrincipalName": "A@x", "accountEnabled": True,
         "createdDateTime": "2024-01-02T03:04:05.1234567Z", "businessPhones": ["1"]},
        {"id": "2", "userPrincipalName": "b@x", "accountEnabled": "true",
         "createdDateTime": "2024-01-02T03:04:05+02:00"},
        {"id": "3", "createdDateTime": "", "lastPasswordChangeDateTime": "garbage"},
    ]
    body = json.dumps({"value": users + [users[0], None, "x"]})
    out = {r["id"]: r for r in landed.ingest_entra_users(pages(spark, [(1, body)])).collect()}
    assert len(out) == 3
    assert out["1"]["account_enabled"] is True and out["1"]["user_principal_name"] == "A@x"
    assert out["1"]["created_date_time"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out["1"]["business_phones"] == '["1"]'
    assert out["2"]["account_enabled"] is False
    assert out["2"]["created_date_time"] == dt.datetime(2024, 1, 2, 1, 4, 5)
    assert out["3"]["account_enabled"] is False and out["3"]["created_date_time"] is None
    assert out["3"]["last_password_change_date_time"] is None and out["3"]["business_phones"] is None


def test_signin_window(spark):
    recs = [{"userPrincipalName": "a", "createdDateTime": t} for t in
            ["2023-11-19T02:00:00Z", "2023-11-19T01:59:59Z", None, "bad"]]
    recs.append(recs[0])
    p = pages(spark, [(1, json.dumps({"value": recs}))], "entra_signins")
    out = landed.ingest_entra_signins(p).collect()
    assert [r["created_date_time"] for r in out] == [dt.datetime(2023, 11, 19, 2, 0)] * 2
    assert UPLOAD - dt.timedelta(days=180) == dt.datetime(2023, 11, 19, 2, 0)


def test_audit_initiator_and_repeats(spark):
    recs = [
        {"id": "e1", "activityDateTime": "2024-05-01T10:00:00.9999999Z",
         "targetResources": [{"userPrincipalName": "t@x"}],
         "initiatedBy": {"user": {"userPrincipalName": "u@x"}, "app": {"displayName": "App"}}},
        {"id": "e2", "activityDateTime": "2024-05-01T10:00:00Z", "targetResources": [],
         "initiatedBy": {"user": None, "app": {"displayName": "App"}}},
        {"id": "e1", "activityDateTime": "2024-05-01T10:00:00.9999999Z"},
        {"id": None, "activityDateTime": "2024-05-01T10:00:00Z"},
    ]
    p = pages(spark, [(1, json.dumps({"value": recs}))], "entra_audit_logs")
    out = {r["id"]: r for r in landed.ingest_audit_logs(p).collect()}
    assert set(out) == {"e1", "e2"}
    assert out["e2"]["initiated_by"] == "App" and out["e2"]["user_principal_name"] is None
    assert out["e1"]["activity_date_time"] == dt.datetime(2024, 5, 1, 10, 0, 0)


def test_tenable_first_elements_and_defaults(spark):
    assets = [{"id": "a1", "has_agent": "true", "hostnames": [], "ipv4s": ["10.0.0.1", "x"],
               "sources": [{"name": "AGENT", "last_seen": "2024-05-01T00:00:00.5Z"}],
               "acr_score": None},
              {"id": "a2", "has_agent": True, "hostnames": ["h2", "h2b"], "exposure_score": 7}]
    p = pages(spark, [(1, json.dumps(assets))], "tenable_assets")
    out = {r["id"]: r for r in landed.ingest_tenable_assets(p).collect()}
    assert out["a1"]["has_agent"] is False and out["a1"]["hostnames"] is None
    assert out["a1"]["ipv4s"] == "10.0.0.1" and out["a1"]["acr_score"] == 0.0
    assert out["a1"]["source_last_seen"] == dt.datetime(2024, 5, 1)
    assert out["a2"]["hostnames"] == "h2" and out["a2"]["exposure_score"] == 7.0
    vulns = [{"asset": {"uuid": "a1"}, "plugin": {"id": 5, "cpe": ["cpe:/o:x"]}, "state": "OPEN"},
             {"asset": {"uuid": "a1"}, "plugin": {"id": 6, "has_patch": True,
                                                  "exploit_available": True}, "state": "FIXED"}]
    p = pages(spark, [(2, json.dumps(vulns))], "tenable_vulns")
    out = {r["plugin_id"]: r for r in landed.ingest_tenable_vulns(p).collect()}
    assert out[5]["plugin_cpe"] == '["cpe:/o:x"]' and out[5]["has_patch"] is False
    assert out[6]["plugin_cpe"] == "[]" and out[6]["has_exploit"] is True


def test_queries_keep_what_they_reject(spark, sf0001):
    root = new_run_dir(spark, "test-quarantine")
    landed_pages = pages(spark, [(1, '{"value":[{"id":"a"}]}'), (2, "no JSON"), (3, '{"error":"x"}')])
    landed_pages.write.parquet(f"{root}/landed_pages.parquet")
    assert queries.scan_json_pages(spark, root, f"{root}/pages").count() == 1
    assert sorted(r["page_id"] for r in spark.read.parquet(f"{root}/pages").collect()) == [2, 3]
    kept = queries.asset_register_clean(spark, sf0001, f"{root}/owners").count()
    rejected = spark.read.parquet(f"{root}/owners").count()
    assert rejected > 0 and kept + rejected == spark.read.parquet(f"{sf0001}/asset_register.parquet").count()
