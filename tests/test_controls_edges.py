"""Thresholds and branches of the controls on hand-built rows."""

from __future__ import annotations

import datetime as dt

from bulwark.operators import normalise
from bulwark.operators.controls import identity, network, operations, training, vulnerability
from tests.rows import UPLOAD, days_before, table


def by_resource(df):
    return {r["resource"]: r for r in df.collect()}


def test_im01_login_age_boundaries(spark):
    old = days_before(400)
    users = table(spark, "okta_users", [
        {"id": "1", "status": "ACTIVE", "created": old, "last_login": days_before(89),
         "profile_login": "a"},
        {"id": "2", "status": "ACTIVE", "created": old, "last_login": days_before(90),
         "profile_login": "b"},
        {"id": "3", "status": "ACTIVE", "created": old, "last_login": None, "profile_login": "c"},
        {"id": "4", "status": "ACTIVE", "created": days_before(10), "profile_login": "d"},
        {"id": "5", "status": "SUSPENDED", "created": old, "profile_login": "e"},
        {"id": "6", "status": "ACTIVE", "created": old, "last_login": days_before(1),
         "profile_login": None},
    ])
    out = identity.im01_okta_active(normalise.ingest_okta_users(users))
    r = by_resource(out)
    assert r["a"]["compliance"] == 1.0 and r["b"]["compliance"] == 0.0
    assert r["c"]["compliance"] == 0.0 and r["c"]["detail"] is None
    assert r["d"]["compliance"] == 1.0 and r["d"]["detail"].startswith("New account")
    assert "e" not in r
    assert r[None]["compliance"] == 1.0


def test_im02_password_age_boundaries(spark):
    old = days_before(800)
    users = table(spark, "okta_users", [
        {"id": "1", "status": "ACTIVE", "created": old, "password_changed": days_before(364),
         "profile_login": "a"},
        {"id": "2", "status": "ACTIVE", "created": old, "password_changed": days_before(365),
         "profile_login": "b"},
        {"id": "3", "status": "ACTIVE", "created": old, "profile_login": None},
    ])
    r = by_resource(identity.im02_okta_password_age(normalise.ingest_okta_users(users)))
    assert r["a"]["compliance"] == 1.0 and r["b"]["compliance"] == 0.0 and None not in r


def test_calendar_days_not_elapsed_hours(spark):
    # 23:00 the day before the upload at 02:00 is one calendar day.
    hosts = table(spark, "cs_hosts", [
        {"device_id": "h1", "serial_number": "S1",
         "last_seen": dt.datetime(2024, 4, 16, 23, 0, 0)},
        {"device_id": "h2", "serial_number": "S2",
         "last_seen": dt.datetime(2024, 4, 17, 0, 30, 0)},
        {"device_id": "h3", "serial_number": None, "last_seen": UPLOAD},
        {"device_id": "h4", "serial_number": "S4", "last_seen": None},
    ])
    r = by_resource(operations.sensor_hosts_seen(normalise.ingest_cs_hosts(hosts)))
    assert r["S2"]["compliance"] == 1.0  # 30 days
    assert r["S1"]["compliance"] == 0.0  # 31 days
    assert r["S4"]["compliance"] == 0.0 and r["S4"]["detail"] is None
    assert len(r) == 3


def test_snapshot_keeps_latest_upload_of_each_day(spark):
    early, late = dt.datetime(2024, 5, 17, 2, 0), dt.datetime(2024, 5, 17, 15, 0)
    hosts = table(spark, "cs_hosts", [
        {"device_id": "h1", "serial_number": "S1", "last_seen": early, "upload_timestamp": early},
        {"device_id": "h2", "serial_number": "S2", "last_seen": early, "upload_timestamp": late},
        {"device_id": "h2", "serial_number": "S2", "last_seen": early, "upload_timestamp": late},
        {"device_id": "h3", "serial_number": "S3", "last_seen": early, "upload_timestamp": early,
         "tenancy": "emea"},
    ])
    out = operations.sensor_hosts_seen(normalise.ingest_cs_hosts(hosts)).collect()
    assert sorted((r["tenancy"], r["resource"]) for r in out) == [("default", "S2"), ("emea", "S3")]


def test_us03_window_and_ratio(spark):
    rows = []
    for i, (days, clicked) in enumerate([(0, True), (10, False), (20, False), (30, False),
                                         (31, True)]):
        rows.append({"recipient_id": i, "pst_id": 1, "user_email": "x@corp.example",
                     "delivered_at": days_before(days),
                     "clicked_at": days_before(days) if clicked else None})
    rows.append({"recipient_id": 9, "pst_id": 1, "user_email": None, "delivered_at": UPLOAD})
    rows.append({"recipient_id": 10, "pst_id": 1, "user_email": "y@corp.example",
                 "delivered_at": None})
    out = training.us03_phishing_resilience(table(spark, "phish_recipients", rows)).collect()
    assert len(out) == 1
    assert out[0]["compliance"] == 0.75
    assert "1 of 4" in out[0]["detail"] and "last click" in out[0]["detail"]


def test_training_is_pooled_and_case_sensitive(spark):
    users = table(spark, "okta_users", [
        {"id": "1", "status": "ACTIVE", "created": days_before(900), "profile_login": "a@x"},
        {"id": "2", "status": "ACTIVE", "created": days_before(900), "profile_login": "B@x"},
        {"id": "3", "status": "ACTIVE", "created": days_before(900), "profile_login": "c@x"},
    ])
    enr = table(spark, "training_enrollments", [
        {"enrollment_id": 1, "user_email": "a@x", "status": "Passed",
         "completion_date": days_before(364), "tenancy": "emea"},
        {"enrollment_id": 2, "user_email": "b@x", "status": "Passed",
         "completion_date": days_before(3)},
        {"enrollment_id": 3, "user_email": "c@x", "status": "Passed",
         "completion_date": days_before(365)},
        {"enrollment_id": 4, "user_email": "c@x", "status": "Failed",
         "completion_date": days_before(1)},
    ])
    u = normalise.ingest_okta_users(users)
    e = normalise.ingest_training_enrollments(enr)
    recent = by_resource(training.us01_training_recent(u, e))
    ever = by_resource(training.us02_training_ever(u, e))
    assert recent["a@x"]["compliance"] == 1.0
    assert recent["B@x"]["compliance"] == 0.0 and recent["B@x"]["detail"] == "Training never passed"
    assert recent["c@x"]["compliance"] == 0.0 and ever["c@x"]["compliance"] == 1.0


def test_ns01_and_ns02_cases(spark):
    probes = table(spark, "domain_probes", [
        {"domain": "redirect.example", "http_status": 200, "https_status": 200,
         "first_hop_status": 301, "first_hop_location": "https://redirect.example/",
         "verified_https_status": 200, "probed_at": UPLOAD},
        {"domain": "plain.example", "http_status": 200, "https_status": 200,
         "first_hop_status": 301, "first_hop_location": "http://plain.example/",
         "verified_https_status": None, "probed_at": UPLOAD},
        {"domain": "closed.example", "http_status": None, "https_status": None,
         "probed_at": UPLOAD},
        {"domain": "CLOSED.example", "http_status": 404, "https_status": 200,
         "verified_https_status": 200, "probed_at": UPLOAD},
    ])
    scans = normalise.ingest_domain_scan_results(probes)
    ns01 = by_resource(network.ns01_insecure_ports(scans))
    ns02 = by_resource(network.ns02_valid_tls(scans))
    assert ns01["redirect.example"]["compliance"] == 1.0
    assert ns01["plain.example"]["compliance"] == 0.0
    assert ns01["closed.example"]["compliance"] == 1.0
    assert len(ns01) == 4
    assert ns02["plain.example"]["compliance"] == 0.0
    assert ns02["CLOSED.example"]["compliance"] == 1.0
    assert "closed.example" not in ns02


def _finding(fid, aid, exploit_status, level, action):
    return {"id": fid, "aid": aid, "status": "open",
            "cve": {"id": "CVE-1", "description": None, "base_score": None,
                    "exploitability_score": None, "impact_score": None, "severity": None,
                    "exploit_status": exploit_status, "remediation_level": level,
                    "published_date": None, "spotlight_published_date": None,
                    "exprt_rating": None, "cisa_info": None},
            "remediation": None if action is None else {"entities": [
                {"id": "r", "action": action, "link": None, "reference": None, "title": None,
                 "vendor_url": None}]}}


def test_vm_classes_and_legacy_filter(spark):
    hosts = table(spark, "cs_hosts", [
        {"device_id": "h1", "serial_number": "S1", "last_seen": days_before(1)},
        {"device_id": "h2", "serial_number": "S2", "last_seen": days_before(1)},
        {"device_id": "h3", "serial_number": "S3", "last_seen": days_before(7)},
    ])
    findings = table(spark, "cs_findings", [
        # h1: unexploitable, patchable, OS.
        _finding("f1", "h1", 0, "O", "Update Apple Mac OS to version 14.2"),
        # h2: exploitable, unpatchable, OS; plus a finding without remediation.
        _finding("f2", "h2", 90, "U", "Install patch for Microsoft Windows KB1"),
        _finding("f3", "h2", 90, "O", None),
    ])
    h = normalise.ingest_cs_hosts(hosts)
    v = normalise.open_findings_with_actions(findings)

    def results(legacy):
        out = vulnerability.vm_host_controls_cs(h, v, legacy_exploit_filter=legacy)
        return {(r["resource"], r["metric_id"]): r for r in out.collect()}

    fixed, legacy = results(False), results(True)
    assert len(fixed) == 16  # two hosts in scope, eight controls each
    assert fixed[("S1", "VM05")]["compliance"] == 0.0
    assert legacy[("S1", "VM05")]["compliance"] == 1.0
    assert fixed[("S2", "VM07")]["compliance"] == 1.0
    assert legacy[("S2", "VM07")]["compliance"] == 0.0
    assert fixed[("S2", "VM03")]["compliance"] == 0.0
    assert "1 open findings" in fixed[("S2", "VM03")]["detail"]
    assert fixed[("S2", "VM01")]["compliance"] == 1.0  # f3 has no remediation: no class
    passing = [k for k, r in fixed.items() if r["compliance"] == 1.0]
    assert len(passing) == 14


def test_devices_managed_joins_within_day_and_tenant(spark):
    devices = table(spark, "okta_devices", [
        {"id": "d1", "status": "ACTIVE", "created": days_before(100), "lastupdated": days_before(30),
         "profile": {"display_name": None, "platform": "MACOS", "manufacturer": "Apple",
                     "model": None, "serial_number": "S", "os_version": None, "registered": None},
         "embedded_users": [
             {"created": None, "management_status": "MANAGED", "screen_lock_type": None,
              "user": {"id": "u1", "status": None, "profile": None}},
             {"created": None, "management_status": None, "screen_lock_type": None,
              "user": {"id": "u2", "status": None, "profile": None}},
             {"created": None, "management_status": "MANAGED", "screen_lock_type": None,
              "user": {"id": "u-unknown", "status": None, "profile": None}}]},
        {"id": "d2", "status": "ACTIVE", "created": days_before(100), "lastupdated": days_before(31),
         "profile": None, "embedded_users": [
             {"created": None, "management_status": "MANAGED", "screen_lock_type": None,
              "user": {"id": "u1", "status": None, "profile": None}}]},
    ])
    users = table(spark, "okta_users", [
        {"id": "u1", "status": "ACTIVE", "created": days_before(100), "profile_login": "one",
         "profile_email": "one@x"},
        {"id": "u2", "status": "ACTIVE", "created": days_before(100), "profile_login": "two"},
    ])
    out = operations.devices_managed(normalise.ingest_okta_devices(devices),
                                     normalise.ingest_okta_device_users(devices),
                                     normalise.ingest_okta_users(users))
    r = by_resource(out)
    assert set(r) == {"one@x", "two"}
    assert r["one@x"]["compliance"] == 1.0 and r["one@x"]["detail"] == "MACOS Apple"
    assert r["two"]["compliance"] == 0.0 and r["two"]["detail"].startswith("unknown")


def test_vm_publication_grace_on_both_scanners(spark):
    import json

    from bulwark.operators import landed

    hosts = table(spark, "cs_hosts", [{"device_id": "h1", "serial_number": "S1",
                                       "last_seen": days_before(1)}])
    fresh = _finding("f1", "h1", 90, "O", "Update Apple Mac OS to version 14.2")
    fresh["cve"]["published_date"] = days_before(5).strftime("%Y-%m-%dT%H:%M:%SZ")
    findings = table(spark, "cs_findings", [fresh])
    h = normalise.ingest_cs_hosts(hosts)
    v = normalise.open_findings_with_actions(findings)

    def vm01(**kw):
        out = vulnerability.vm_host_controls_cs(h, v, **kw).filter("metric_id = 'VM01'")
        return out.first()["compliance"]

    assert vm01() == 0.0
    assert vm01(published_days=10) == 1.0
    assert vm01(published_days=3) == 0.0

    asset = [{"id": "a1", "hostnames": ["h1"], "last_seen": days_before(1).isoformat() + "Z"}]
    vuln = [{"asset": {"uuid": "a1"}, "state": "OPEN",
             "plugin": {"id": 1, "cpe": ["cpe:/o:x"], "has_patch": True, "exploit_available": True,
                        "published_date": days_before(5).isoformat() + "Z"}}]
    pages = table(spark, "landed_pages", [
        {"page_id": 1, "source": "tenable_assets", "page_no": 1, "body": json.dumps(asset)},
        {"page_id": 2, "source": "tenable_vulns", "page_no": 1, "body": json.dumps(vuln)}])
    assets, vulns = landed.ingest_tenable_assets(pages), landed.ingest_tenable_vulns(pages)

    def tenable_vm01(**kw):
        out = vulnerability.vm_host_controls_tenable(assets, vulns, **kw).filter("metric_id = 'VM01'")
        return out.first()["compliance"]

    assert tenable_vm01() == 0.0 and tenable_vm01(published_days=10) == 1.0
