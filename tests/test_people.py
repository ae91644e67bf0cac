"""Ownership and leavers from the resource-planning pages, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from bulwark.operators import people
from bulwark.operators.catalogue import asset_register_clean
from bulwark.plans import queries
from tests.compare import rows_of_spark
from tests.conftest import data_root
from tests.rows import UPLOAD, table
from tests.test_vendor_batches import once

AS_OF = dt.date(2024, 5, 17)
PAGE_DDL = ("page_id long, source string, page_no long, tenancy string, upload_timestamp timestamp_ntz, body string")


def latest(root, source):
    """(tenancy, record) of one source in each tenant's latest upload."""
    rows = once(root, source)
    newest = {t: max(s for u, s, _ in rows if u == t) for t, _, _ in rows}
    return [(t, r) for t, s, r in rows if s == newest[t]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ownership_matches_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    names = {(s, t, r["Id"]): r.get("Name") or None for s in ("planning_domains", "planning_teams", "planning_locations")
             for t, r in latest(root, s) if r.get("Id")}
    persons = latest(root, "planning_people")
    by_id = {(t, r["Id"]): r for t, r in persons if r.get("Id")}
    held = [("user", r["User_Email__c"], t, r) for t, r in persons if r.get("User_Email__c")]
    held += [("system", r["Serial_Number__c"], t, by_id.get((t, r.get("Project_Resource__c"))))
             for t, r in latest(root, "planning_assets") if r.get("Serial_Number__c")]
    best = {}
    for kind, resource, t, r in held:
        rank = ((r or {}).get("Employment_Start_Date__c") or "", t, (r or {}).get("Id") or "")
        row = (None,) * 5 if r is None else (
            names.get(("planning_domains", t, r.get("Domain__c"))), names.get(("planning_teams", t, r.get("Krow__Team__c"))),
            names.get(("planning_locations", t, r.get("Krow__Location__c"))), r.get("User_Email__c") or None,
            r.get("Krow__Active__c") is True)
        key = (kind, resource.upper())
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    want = sorted(((*key, *row) for key, (_, row) in best.items()), key=repr)
    got = queries.ownership_from_planning(spark, root)
    assert sorted(rows_of_spark(got), key=repr) == want and len(want) > 10
    assert {r[0] for r in want} == {"user", "system"}
    assert asset_register_clean(got).count() == len(want)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_leavers_match_the_pages(spark, folder):
    root = os.path.join(data_root(), folder)
    ends = {}
    for t, r in latest(root, "planning_people"):
        if r.get("User_Email__c"):
            end = r.get("Employment_End_Date__c")
            ends.setdefault((t, r["User_Email__c"].lower()), []).append(dt.date.fromisoformat(end) if end else dt.date.max)
    okta = [(r["tenancy"], r["upload_timestamp"], "okta", r["id"], r["profile_login"], r["last_login"], r["status"] == "ACTIVE")
            for r in {r["id"] + str(r["upload_timestamp"]) + r["tenancy"]: r for r in
                      queries.Tables(spark, root)["okta_users"].collect()}.values()]
    entra = [(r["tenancy"], r["upload_timestamp"], "entra", r["id"], r["user_principal_name"], r["last_login_date_time"],
              r["account_enabled"]) for r in queries.entra_last_login(spark, root).collect()]
    want = []
    for accounts in (okta, entra):
        newest = {t: max(a[1] for a in accounts if a[0] == t) for t in {a[0] for a in accounts}}
        for t, upload, source, account, login, used, active in accounts:
            end = max(ends.get((t, (login or "").lower()), [dt.date.max]))
            if active and upload == newest[t] and end < AS_OF:
                want.append((t, source, account, login, dt.datetime(end.year, end.month, end.day), used,
                             used is not None and used.date() > end))
    got = rows_of_spark(queries.leavers_with_access(spark, root, AS_OF))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert want or folder == "odd"  # the small tables have no such account


def test_people_who_returned_are_no_leavers(spark):
    # People and accounts made up for the test.
    persons = [{"Id": "1", "User_Email__c": "Ann@x.org", "Employment_End_Date__c": "2024-01-31"},
               {"Id": "2", "User_Email__c": "bo@x.org", "Employment_End_Date__c": "2023-01-31"},
               {"Id": "3", "User_Email__c": "BO@x.org", "Employment_End_Date__c": None},
               {"Id": "4", "User_Email__c": "", "Employment_End_Date__c": "2023-01-31"},
               {"Id": "5", "User_Email__c": "cy@x.org", "Employment_End_Date__c": "2024-05-17"}]
    pages = spark.createDataFrame([(1, "planning_people", 1, "default", UPLOAD, json.dumps({"records": persons}))], PAGE_DDL)
    users = table(spark, "okta_users", [
        {"id": i, "status": "ACTIVE", "profile_login": login, "last_login": dt.datetime(2024, 1, 31, 23)}
        for i, login in enumerate(["ann@X.org", "bo@x.org", "", None, "cy@x.org"])])
    root = os.path.join(data_root(), "odd")
    none = queries.Tables.blank(spark, root)
    landing = queries.Landing(none)
    got = people.leavers_with_access(users, landing.entra_users, landing.entra_signins, pages, AS_OF).collect()
    assert [(r["login"], r["end_date"], r["used_after_end"]) for r in got] == [("ann@X.org", dt.date(2024, 1, 31), False)]
