"""Stamped vendor pages, planning tables and sign-in factors against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from bulwark.plans import queries
from bulwark.session import new_run_dir
from tests.conftest import data_root


def records(root):
    """(page_id, position, source, tenancy, second of the run, record), read page by page."""
    pages = {p["page_id"]: p for p in pq.read_table(f"{root}/vendor_pages.parquet").to_pylist()}
    for p in pages.values():
        body = json.loads(p["body"])
        if isinstance(body, dict):
            body = next(body[k] for k in ("value", "data", "resources", "devices", "records") if k in body)
        tenancy = "default" if p["configured_tenancy"] is None else p["configured_tenancy"]
        for i, record in enumerate(body):
            if isinstance(record, dict):
                yield p["page_id"], i, p["source"], tenancy, p["run_started"].replace(microsecond=0), record


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stamped_records_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    want = {r[:2]: r[2:] for r in records(root)}
    rows = queries.stamp_batches(spark, root).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        source, tenancy, second, record = want[r["page_id"], r["record_index"]]
        assert (r["source"], r["tenancy"], r["upload_timestamp"]) == (source, tenancy, second)
        assert json.loads(r["record"]) == record


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_planning_assets_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    once = {(t, s, json.dumps(r, sort_keys=True)) for _, _, source, t, s, r in records(root) if source == "planning_assets"}
    fields = ("Id", "Project_Resource__c", "Status__c", "Type__c", "Serial_Number__c", "Model__c")
    want = sorted((t, s, *[json.loads(r).get(f) or "" for f in fields]) for t, s, r in once)
    assert sorted(map(tuple, queries.ingest_planning_assets(spark, root).collect())) == want


def once(root, source):
    """The distinct records of each upload of one source."""
    found = {(t, s, json.dumps(r, sort_keys=True)) for _, _, src, t, s, r in records(root) if src == source}
    return [(t, s, json.loads(r)) for t, s, r in found]


def moment(text):
    """A time as UTC in whole seconds, or None."""
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0) if text else None
    except ValueError:
        return None


def number(value, kind):
    return None if value is None or value == "" else kind(value)


def text(value):
    return None if value is None else str(value)


def same_rows(table, want):
    got = sorted(map(repr, (tuple(r) for r in table.collect())))
    assert got == sorted(map(repr, want)) and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factors_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    want = []
    for tenancy, second, r in once(root, "okta_factors"):
        for f in r.get("factors") or []:
            if isinstance(f, dict):
                profile = f.get("profile") or {}
                want.append((tenancy, second, r.get("userId"), *[f.get(k) for k in ("id", "factorType", "provider", "vendorName", "status")],
                             *[profile.get(k) for k in ("email", "authenticatorName", "phoneNumber", "credentialId")],
                             moment(f.get("lastUpdated")), text(f.get("verify"))))
    same_rows(queries.ingest_okta_factors(spark, root, new_run_dir(spark, "test-factors")), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phishing_tests_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    got = queries.ingest_phish_tests(spark, root, new_run_dir(spark, "test-phishing"))
    as_json = lambda value: json.dumps(value) if value else None
    want = [(t, s, number(r.get("campaign_id"), int), number(r.get("pst_id"), int), r.get("status"), r.get("name"), as_json(r.get("groups")),
             number(r.get("phish_prone_percentage"), float), moment(r.get("started_at")), number(r.get("duration"), int),
             as_json(r.get("categories")), *[number(r.get(c), int) for c in got.columns[11:]]) for t, s, r in once(root, "phish_tests")]
    rows = [tuple(as_json(json.loads(v)) if k in ("groups", "categories") and v else v for k, v in r.asDict().items()) for r in got.collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, want)) and rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_computers_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    got = queries.ingest_mdm_computers(spark, root, new_run_dir(spark, "test-computers"))
    keys = {"uuid": "Uuid", "enrollment_user_email": "enrollment_user_email_address"}
    want = []
    for tenancy, second, r in once(root, "mdm_computers"):
        i = r.get("Id")
        networks = [n.get("ip_address") or n.get("IpAddress") for n in r.get("device_network_info") or [] if isinstance(n, dict)]
        known = {"tenancy": tenancy, "upload_timestamp": second, "device_id": text(i.get("Value") if isinstance(i, dict) else i),
                 "ip_address": next((n for n in networks if n), None),
                 **{c: r.get(c) if isinstance(r.get(c), bool) else None for c in ("compromised_status", "is_supervised")}}
        want.append(tuple(known[c] if c in known else text(r.get(keys.get(c, c))) for c in got.columns))
    same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    day = lambda value: moment(value).date() if value and moment(value) else None
    want = [(t, s, *[r.get(k) or "" for k in ("Id", "Name", "User_Email__c")], day(r.get("Employment_End_Date__c")),
             *[r.get(k) or "" for k in ("Legal_Name__c", "Domain__c")], day(r.get("Employment_Start_Date__c")), r.get("Krow__Team__c") or "",
             bool(r.get("Krow__Active__c")), r.get("Krow__Location__c") or "") for t, s, r in once(root, "planning_people")]
    same_rows(queries.ingest_planning_people(spark, root, new_run_dir(spark, "test-people")), want)


def test_accounts_pass_with_an_active_factor(spark, sf0001):
    active = {}
    for _, _, source, tenancy, second, r in records(sf0001):
        if source == "okta_factors":
            ids = {f["id"] for f in r.get("factors") or [] if isinstance(f, dict) and f.get("status") == "ACTIVE"}
            active.setdefault((tenancy, second.date()), {}).setdefault(second, {}).setdefault(r.get("userId"), set()).update(ids)
    latest = {day: uploads[max(uploads)] for day, uploads in active.items()}
    users = {(u["tenancy"], u["upload_timestamp"], u["id"]): u for u in pq.read_table(f"{sf0001}/okta_users.parquet").to_pylist()}
    last = {}
    for tenancy, second, _ in users:
        last[tenancy, second.date()] = max(second, last.get((tenancy, second.date()), second))
    want = sorted((t, u["profile_login"], s, float(bool(latest[t, s.date()].get(i)))) for (t, s, i), u in users.items()
                  if s == last[t, s.date()] and (t, s.date()) in latest and u["status"] == "ACTIVE" and u["profile_login"] is not None)
    got = sorted((r["tenancy"], r["resource"], r["upload_timestamp"], r["compliance"]) for r in queries.im03_mfa_enrolled(spark, sf0001).collect())
    assert got == want and {w[3] for w in want} == {0.0, 1.0}
