"""Reports over several sources, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from statistics import median

import pyarrow.parquet as pq
import pytest

from bulwark.operators import inventory, okta_logs, remediation
from bulwark.plans import queries
from bulwark.session import new_run_dir
from tests.conftest import data_root
from tests.test_people import PAGE_DDL, latest
from tests.test_vendor_batches import moment, once


def newest(root, table):
    """The rows of one landed table in each tenant's latest upload."""
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    last = {t: max(r["upload_timestamp"] for r in rows if r["tenancy"] == t) for t in {r["tenancy"] for r in rows}}
    return [r for r in rows if r["upload_timestamp"] == last[r["tenancy"]]]


def same(table, want):
    assert sorted(map(repr, map(tuple, table.collect()))) == sorted(map(repr, want)) and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_matches_the_sources(spark, folder):
    root = os.path.join(data_root(), folder)
    emails = {}
    for t, r in latest(root, "planning_people"):
        if r.get("Id") and r.get("User_Email__c"):
            emails.setdefault((t, r["Id"]), set()).add(r["User_Email__c"].lower())
    seen = [(r["serial_number"], 0, r["last_seen"], set(), None) for r in newest(root, "cs_hosts")]
    seen += [(r.get("serial_number"), 1, moment(r.get("last_seen")), set(), None) for _, r in latest(root, "mdm_computers")]
    seen += [((r["profile"] or {}).get("serial_number"), 2, None, set(), None) for r in newest(root, "okta_devices")]
    seen += [(r.get("Serial_Number__c"), 3, None, emails.get((t, r.get("Project_Resource__c")), set()), None)
             for t, r in latest(root, "planning_assets")]
    seen += [(r["resource"], 4, None, set(), r["owner"]) for r in queries.asset_register_clean(spark, root).collect()
             if r["resource_type"] == "system"]
    want = []
    for serial in {s[0].upper() for s in seen if s[0]}:
        own = [s for s in seen if s[0] and s[0].upper() == serial]
        times = [s[2].replace(microsecond=0) for s in own if s[2]]
        want.append((serial, *[any(s[1] == i for s in own) for i in range(5)], sorted(set().union(*(s[3] for s in own))),
                     max(times, default=None), next((s[4] for s in own if s[4]), None)))
    same(queries.device_inventory(spark, root), want)


def merged(records):
    """Groups of addresses that records join, one record after another."""
    groups = []
    for addresses in records:
        touched = [g for g in groups if g & addresses]
        groups = [g for g in groups if not g & addresses] + [set(addresses).union(*touched)]
    return groups


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_and_their_failures_match_the_sources(spark, folder):
    root = os.path.join(data_root(), folder)
    run = queries._run(spark, root)
    entra = [r.asDict() for r in run.landing.entra_users.collect()]
    last = {t: max(r["upload_timestamp"] for r in entra if r["tenancy"] == t) for t in {r["tenancy"] for r in entra}}
    named = [("okta", r["tenancy"], (r["profile_login"], r["profile_email"])) for r in newest(root, "okta_users")]
    named += [("entra", r["tenancy"], (r["user_principal_name"], r["mail"])) for r in entra if r["upload_timestamp"] == last[r["tenancy"]]]
    named += [("planning", t, (r.get("User_Email__c"),)) for t, r in latest(root, "planning_people")]
    named += [(s, r["tenancy"], (r["user_email"],)) for s, table in (("training", "training_enrollments"), ("phishing", "phish_recipients"))
              for r in newest(root, table)]
    named = [(s, t, {a.lower() for a in addresses if a}) for s, t, addresses in named]
    detail = [(r["tenancy"], (r["resource"] or "").lower(), r["metric_id"]) for r in run.mart_detail.collect()
              if r["compliance"] is not None and r["compliance"] < 1]
    want = []
    for tenancy in {n[1] for n in named}:
        for group in merged([a for _, t, a in named if t == tenancy and a]):
            want.append((tenancy, min(group), sorted(group), sorted({s for s, t, a in named if t == tenancy and a & group}),
                         sorted({m for t, resource, m in detail if t == tenancy and resource in group})))
    same(queries.person_risk_report(spark, root), want)


def test_addresses_join_over_long_chains(spark):
    # Addresses made up for the test: a chain of 40, a star, and the first link again in another tenant.
    links = [("t", f"c{i:02}", f"c{i + 1:02}") for i in range(40)] + [("t", "hub", f"s{i}") for i in range(5)] + [("u", "c00", "c01")]
    found = {(r["tenancy"], r["address"]): r["person"] for r in
             inventory.least_linked(spark, spark.createDataFrame(links, "tenancy string, a string, b string")).collect()}
    assert found == ({("t", f"c{i:02}"): "c00" for i in range(41)} | {("t", a): "hub" for a in ("hub", "s0", "s1", "s2", "s3", "s4")}
                     | {("u", "c00"): "c00", ("u", "c01"): "c00"})


def repairs(rows):
    """Failures of every resource, followed day by day."""
    days, units = {}, {}
    for r in rows:
        if r["resource"] is not None and r["compliance"] is not None:
            key = (r["tenancy"], r["metric_id"], r["resource"])
            state = days.setdefault(key, {})
            state[r["upload_date"]] = min(r["compliance"], state.get(r["upload_date"], 1.0))
            units[key] = r["business_unit"]
    last = {}
    for (t, m, _), state in days.items():
        last[t, m] = max(max(state), last.get((t, m), max(state)))
    found = {}
    for key, state in days.items():
        since = None
        kinds = found.setdefault((key[1], units[key]), ([], [], []))
        for day in sorted(state):
            if state[day] < 1:
                since = since or day
            elif since:
                kinds[0].append((day - since).days)
                since = None
        if since:
            kinds[1 if max(state) == last[key[:2]] else 2].append((max(state) - since).days)
    return [(m, unit, len(a), len(b), len(c), float(median(a)) if a else None, max(b, default=None))
            for (m, unit), (a, b, c) in found.items() if a or b or c]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_match_following_every_resource(spark, folder):
    attributed = queries.attribute_results(spark, os.path.join(data_root(), folder))
    same(remediation.repair_times(attributed), repairs(attributed.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evidence_matches_the_results(spark, folder):
    root = os.path.join(data_root(), folder)
    run = queries._run(spark, root)
    detail = [r for r in run.mart_detail.collect() if r["compliance"] is not None]
    library = {r["metric_id"]: r for r in pq.read_table(f"{root}/metric_library.parquet").to_pylist() if r["in_production"]}
    want = []
    for c in pq.read_table(f"{root}/framework_controls.parquet").to_pylist():
        metrics = [m for m, r in library.items() if c["id"] in (r["framework"] or "").split(";")]
        results = {m: [d for d in detail if d["metric_id"] == m] for m in metrics}
        every = [d for m in metrics for d in results[m]]
        missed = sorted(m for m in metrics if results[m] and round(sum(d["compliance"] for d in results[m]) / len(results[m]), 9)
                        < round(float(library[m]["slo_limit"]), 9))
        measured = sum(map(bool, results.values()))
        want.append((c["id"], c["framework"], c["domain"], c["control"], len(metrics), measured, len(every),
                     sum(d["compliance"] < 1 for d in every), sum((d["detail"] or "").startswith("Exception approved until ") for d in every),
                     missed, "uncovered" if not metrics else "unmeasured" if not measured else "missed" if missed else "met"))
    same(remediation.requirement_evidence(run.tables["framework_controls"], run.catalogue, run.mapping, run.mart_detail), want)


def test_log_events_are_those_of_the_last_hours(spark, sf001):
    got = queries.ingest_okta_logs(spark, sf001, new_run_dir(spark, "test-logs"))
    events = [(t, s, r) for t, s, r in once(sf001, "okta_logs") if r.get("uuid")]
    recent = [(t, s, r["uuid"]) for t, s, r in events if not r.get("published") or moment(r["published"]) >= s - dt.timedelta(hours=26)]
    assert len(recent) < len(events)
    same(got.where("uuid is not null").select("tenancy", "upload_timestamp", "uuid"), recent)


def test_log_columns_tell_keys_apart_and_hide_secrets(spark):
    # An event made up for the test; its credential-like values must be blanked.
    debug = {"appName": "Dashboard", "appname": "dashboard", "authCode": "made-up-code", "clientSecret": "made-up-secret",
             "operationRateLimitSecondsToReset": "30"}
    event = {"uuid": "e", "transaction": {"detail": {"status": "x"}}, "debugContext": {"debugData": debug}}
    pages = spark.createDataFrame([(1, "okta_logs", 1, "t", dt.datetime(2024, 5, 2), json.dumps([event, event, None, "x", 7]))], PAGE_DDL)
    out = okta_logs.ingest_okta_logs(pages)
    assert out.columns == ["tenancy", "upload_timestamp", *okta_logs.log_columns()] and len(okta_logs.log_columns()) == 166
    [row] = out.collect()
    assert (row["debugcontext_debugdata_appname"], row["debugcontext_debugdata_appname2"]) == ("Dashboard", "dashboard")
    assert row["debugcontext_debugdata_operationratelimitsecondsreset"] == "30" and json.loads(row["transaction_detail"]) == {"status": "x"}
    assert row["debugcontext_debugdata_authcode"] is None and row["debugcontext_debugdata_clientsecret"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_host_groups_and_assessments_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    groups = queries.ingest_cs_host_groups(spark, root, new_run_dir(spark, "test-groups"))
    same(groups.select("tenancy", "upload_timestamp", "id", "name", "assignment_rule", "modified_timestamp"),
         [(t, s, r.get("id"), r.get("name"), r.get("assignment_rule") or "", moment(r.get("modified_timestamp")))
          for t, s, r in once(root, "cs_host_groups")])
    hosts = once(root, "cs_zero_trust")
    score = lambda r: (r.get("assessment") or {}).get("overall") or 0
    same(queries.ingest_zero_trust_assessment(spark, root, new_run_dir(spark, "test-hosts")).select("tenancy", "upload_timestamp", "aid", "assessment_overall"),
         [(t, s, r.get("aid"), score(r)) for t, s, r in hosts])
    same(queries.ingest_zero_trust_items(spark, root, new_run_dir(spark, "test-signals")).select("upload_timestamp", "aid", "type", "signal_id", "meets_criteria"),
         [(s, r.get("aid"), kind, i.get("signal_id") or "", i.get("meets_criteria") or "") for t, s, r in hosts
          for kind in ("os_signals", "sensor_signals") for i in (r.get("assessment_items") or {}).get(kind) or [] if isinstance(i, dict)])


def test_travel_is_judged_by_the_preceding_event(spark):
    # Accounts and places made up for the test: London, Paris and Sydney.
    places = {"L": (51.5, -0.12), "P": (48.86, 2.35), "S": (-33.87, 151.2), "?": (None, 1.0)}
    events = [("a1", "ann", 0, "L", "SUCCESS"), ("a2", "ann", 1, "P", "SUCCESS"), ("a3", "ann", 3, "S", "SUCCESS"), ("a4", "ann", 4, "L", "FAILURE"),
              ("a5", "ann", 5, "?", "SUCCESS"), ("a6", "ann", 30, "L", "SUCCESS"), ("b1", "bo", 2, "L", "SUCCESS"), ("b2", "bo", 2, "L", "SUCCESS"),
              ("b3", "bo", 2, "P", "SUCCESS")]
    rows = [("t", dt.datetime(2024, 5, upload), u, who, who.upper(), dt.datetime(2024, 5, 1) + dt.timedelta(hours=h), *places[p], r)
            for u, who, h, p, r in events for upload in (2, 3)]
    logs = spark.createDataFrame(rows, "tenancy string, upload_timestamp timestamp_ntz, uuid string, actor_id string, actor_alternateid string, "
                                 "published timestamp_ntz, client_geographicalcontext_geolocation_lat double, "
                                 "client_geographicalcontext_geolocation_lon double, outcome_result string")
    found = {r["uuid"]: r for r in okta_logs.impossible_travel(logs).collect()}
    assert set(found) == {"a3", "b3"} and found["a3"]["previous_uuid"] == "a2" and found["a3"]["hours"] == 2.0
    a, b = ([math.radians(x) for x in places[p]] for p in "PS")
    angle = math.acos(math.sin(a[0]) * math.sin(b[0]) + math.cos(a[0]) * math.cos(b[0]) * math.cos(a[1] - b[1]))
    assert abs(found["a3"]["distance_km"] - 6371 * angle) < 1e-6
    assert {r["uuid"] for r in okta_logs.impossible_travel(logs, 1e5).collect()} == {"b3"}
