"""Queries over one folder of landed tables, each a function of (spark, root).

Every function reads the tables under ``root`` and returns a DataFrame; it
is the same code the daily run uses, exposed one stage at a time so each
stage can be run, inspected and tested on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bulwark.functions.frames import dedupe
from bulwark.operators import (
    catalogue,
    enrich,
    history,
    inventory,
    okta_logs,
    patching,
    people,
    remediation,
    scoring,
    vendors,
)
from bulwark.operators.controls import identity, vulnerability
from bulwark.plans import daily
from bulwark.plans.posture import DEFAULT_AS_OF, Landing, PostureRun, ingest_new_uploads
from bulwark.session import new_run_dir, work_dir
from bulwark.sources import pages as page_io
from bulwark.sources import batches, seeds, sinks
from bulwark.sources.schemas import COPY_KEYS
from bulwark.sources.stores import materialize_by, read_history, read_tenants
from bulwark.sources.tables import Tables, table_path
from bulwark.sources.uploads import take_uploads
from bulwark.streaming.audit_stream import run_audit_history_stream


def _run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> PostureRun:
    return PostureRun(Tables(spark, root), as_of)


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(Tables(spark, root))


# Normalised source tables ---------------------------------------------------

def _ingested(spark, root, name, store):
    """Store new uploads of a normalised table, by tenant and upload date, and return the whole table.

    Without ``store`` the table lies in the shared work folder, one for each ``root``.
    """
    tables = Tables(spark, root)
    return ingest_new_uploads(tables, name, store or f"{daily.default_warehouse(spark, root, 'ingested')}/{name}")


def scan_json_pages(spark, root, quarantine=None):
    """The records of all pages; pages without readable records are stored in ``quarantine``."""
    pages = Tables(spark, root)["landed_pages"]
    page_io.unreadable_pages(pages).write.parquet(quarantine or new_run_dir(spark, "quarantined_pages"))
    return page_io.scan_json_pages(pages)


def ingest_okta_users(spark, root, store=None):
    return _ingested(spark, root, "okta_users", store)


def ingest_okta_devices(spark, root, store=None):
    return _ingested(spark, root, "okta_devices", store)


def ingest_okta_device_users(spark, root, store=None):
    return _ingested(spark, root, "okta_device_users", store)


def ingest_cs_hosts(spark, root, store=None):
    return _ingested(spark, root, "cs_hosts", store)


def ingest_cs_vulnerabilities(spark, root, store=None):
    return _ingested(spark, root, "cs_vulnerabilities", store)


def ingest_cs_remediation(spark, root, store=None):
    return _ingested(spark, root, "cs_remediation", store)


def ingest_cs_open_findings(spark, root, store=None):
    return _ingested(spark, root, "cs_open_findings", store)


def ingest_training_enrollments(spark, root, store=None):
    return _ingested(spark, root, "training_enrollments", store)


def ingest_domain_scan_results(spark, root, store=None):
    return _ingested(spark, root, "domain_scan_results", store)


def ingest_entra_users(spark, root, store=None):
    return _ingested(spark, root, "entra_users", store)


def ingest_entra_signins(spark, root, store=None):
    return _ingested(spark, root, "entra_signins", store)


def ingest_phish_recipients(spark, root, store=None):
    return _ingested(spark, root, "phish_recipients", store)


def ingest_audit_logs(spark, root, store=None):
    return _ingested(spark, root, "audit_logs", store)


def ingest_tenable_assets(spark, root, store=None):
    return _ingested(spark, root, "tenable_assets", store)


def ingest_tenable_vulns(spark, root, store=None):
    return _ingested(spark, root, "tenable_vulns", store)


# Controls --------------------------------------------------------------------

def im01_okta_active(spark, root):
    return _run(spark, root).control("im01_okta_active")


def im02_okta_password_age(spark, root):
    return _run(spark, root).control("im02_okta_password_age")


def entra_last_login(spark, root):
    n = _landing(spark, root)
    return identity.entra_last_login(n.entra_users, n.entra_signins)


def im01_entra_active(spark, root):
    return _run(spark, root).control("im01_entra_active")


def im02_entra_password_age(spark, root):
    return _run(spark, root).control("im02_entra_password_age")


def sensor_hosts_seen(spark, root):
    return _run(spark, root).control("sensor_hosts_seen")


def scanner_assets_seen(spark, root):
    return _run(spark, root).control("scanner_assets_seen")


def devices_managed(spark, root):
    return _run(spark, root).control("devices_managed")


def us01_training_recent(spark, root):
    return _run(spark, root).control("us01_training_recent")


def us02_training_ever(spark, root):
    return _run(spark, root).control("us02_training_ever")


def us03_phishing_resilience(spark, root):
    return _run(spark, root).control("us03_phishing_resilience")


def ns01_insecure_ports(spark, root):
    return _run(spark, root).control("ns01_insecure_ports")


def ns02_valid_tls(spark, root):
    return _run(spark, root).control("ns02_valid_tls")


def vm_host_controls_cs(spark, root):
    return _run(spark, root).control("vm_host_controls_cs")


def vm_host_controls_tenable(spark, root):
    return _run(spark, root).control("vm_host_controls_tenable")


def vm_host_controls_legacy(spark, root):
    n = _landing(spark, root)
    return vulnerability.vm_host_controls_cs(n.cs_hosts, n.cs_open_findings,
                                             legacy_exploit_filter=True)


# Registers and catalogue -----------------------------------------------------

def asset_register_clean(spark, root, quarantine=None):
    """The ownership register; rows whose key is listed more than once are stored in ``quarantine``."""
    register = Tables(spark, root)["asset_register"]
    catalogue.asset_register_duplicates(register).write.parquet(quarantine or new_run_dir(spark, "quarantined_owners"))
    return catalogue.asset_register_clean(register)


def exception_register(spark, root):
    return catalogue.exception_register(Tables(spark, root)["control_exceptions"])


def metric_library_stamp(spark, root):
    return _run(spark, root).catalogue


def framework_mapping(spark, root):
    return _run(spark, root).mapping


def framework_catalogue_audit(spark, root):
    t = Tables(spark, root)
    return catalogue.framework_catalogue_audit(t["metric_library"], t["framework_controls"])


# Enrichment ------------------------------------------------------------------

def combine_results(spark, root):
    return _run(spark, root).combined


def attribute_results(spark, root):
    return _run(spark, root).attributed


def apply_exceptions(spark, root):
    return _run(spark, root).excepted


def apply_exceptions_legacy(spark, root):
    r = _run(spark, root)
    return enrich.apply_exceptions_legacy(r.attributed_with_register,
                                          r.tables["control_exceptions"])


# History, marts and scores ---------------------------------------------------

def _history_store(spark, root, name, store):
    """The folder of one history: without ``store``, in the shared work folder, one for each ``root``."""
    return store or f"{daily.default_warehouse(spark, root, 'history')}/{name}"


def summary_history(spark, root, store=None):
    """Append the summary rows past each tenant's stored date; return the whole history."""
    store = _history_store(spark, root, "summary", store)
    daily.append_summary_history(spark, store, _run(spark, root).summary)
    return read_history(spark, store, history.SUMMARY_DDL)


def date_slices(spark, root):
    return _run(spark, root).slices


def metric_library_history(spark, root, store=None):
    """Append one catalogue snapshot per new run date; return the whole history, with columns added later."""
    store = _history_store(spark, root, "metric_library", store)
    return daily.append_library_history(spark, store, _run(spark, root).library_history)


def audit_log_history(spark, root, store=None):
    """Append the audit events past each tenant's stored event time; return the whole history."""
    return daily.append_audit_history(spark, _history_store(spark, root, "audit_logs", store), _landing(spark, root).audit_logs)


def mart_summary(spark, root):
    return _run(spark, root).mart_summary


def mart_metric_library(spark, root):
    return _run(spark, root).mart_metric_library


def mart_detail(spark, root):
    return _run(spark, root).mart_detail


def score_overview(spark, root):
    return _run(spark, root).score_overview()


def score_by_business_unit(spark, root):
    r = _run(spark, root)
    return scoring.score_by_business_unit(r.mart_summary, r.mart_metric_library, r.mapping)


def score_by_framework_domain(spark, root):
    r = _run(spark, root)
    return scoring.score_by_framework_domain(r.mart_summary, r.mart_metric_library, r.mapping)


def score_by_team(spark, root):
    r = _run(spark, root)
    return scoring.score_by_team(r.mart_summary, r.mart_metric_library, r.mapping)


def exception_expiry_report(spark, root, within_days: int = 90):
    r = _run(spark, root)
    return enrich.exception_expiry_report(r.exceptions, r.mart_detail, r.as_of, within_days)


def metric_scorecard(spark, root):
    r = _run(spark, root)
    return scoring.metric_scorecard(r.mart_summary, r.mart_metric_library, r.mapping)


def metric_trend(spark, root, metric_id: str = "IM01"):
    return _run(spark, root).score_overview(metric_id=metric_id)


def resource_drilldown(spark, root, metric_id: str = "US03", filters=None):
    return scoring.resource_drilldown(_run(spark, root).mart_detail, metric_id, filters)


def score_filtered(spark, root, filters=None):
    chosen = filters if filters is not None else {"business_unit": "Retail",
                                                  "framework": "Baseline Controls v3"}
    return _run(spark, root).score_overview(filters=chosen)


def filter_options(spark, root):
    r = _run(spark, root)
    return scoring.filter_options(r.mart_summary, r.mapping)


def metric_metadata(spark, root):
    return scoring.metric_metadata(_run(spark, root).mart_metric_library)


# Cross-source reports --------------------------------------------------------


# Sinks, streams and runs ----------------------------------------------------

def tenant_snapshot_replace(spark, root, store: str | None = None):
    """Apply every identity-account upload as a tenant snapshot; return the final store."""
    users = Tables(spark, root)["okta_users"]
    target = store or new_run_dir(spark, "okta_users_snapshot")
    sinks.replace_tenant_snapshots(spark, target, users)
    return read_tenants(spark, target, users.schema)


def archive_parquet(spark, root, archive_root: str | None = None):
    """Archive every sensor-host upload as Parquet under dated tenant folders."""
    work_dir(spark)
    target = archive_root or new_run_dir(spark, "archive")
    return sinks.archive_batches(Tables(spark, root)["cs_hosts"], target, "cs_hosts", "parquet")


def archive_json_lines(spark, root, archive_root: str | None = None):
    """Archive every domain-probe upload as JSON Lines under dated tenant folders."""
    work_dir(spark)
    target = archive_root or new_run_dir(spark, "archive")
    return sinks.archive_batches(Tables(spark, root)["domain_probes"], target, "domain_probes",
                                 "jsonl")


def audit_log_history_stream(spark, root, history_root: str | None = None):
    """Run the audit-history stream over the landed pages; return the history table."""
    base = history_root or daily.default_warehouse(spark, root, "audit-stream")
    return run_audit_history_stream(spark, table_path(root, "landed_pages"),
                                    f"{base}/history", f"{base}/checkpoint")


def daily_posture_run(spark, root):
    return daily.daily_posture_run(spark, root)


def blank_run(spark, root):
    return daily.blank_run(spark, root)


__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and value.__module__ == __name__]


# Collected vendor pages ------------------------------------------------------

def stamp_batches(spark, root):
    return batches.stamp_batches(spark, batches.collected_pages(spark, root))


def _planning(spark, root, source):
    """One planning table, stored by tenant and upload date."""
    Tables(spark, root)
    table = vendors.ingest_planning_object(batches.collected_pages(spark, root), source)
    return materialize_by(spark, table, source, {"tenant": F.col("tenancy"), "upload_date": F.to_date("upload_timestamp")})


def ingest_planning_assets(spark, root):
    return _planning(spark, root, "planning_assets")


def ingest_planning_locations(spark, root):
    return _planning(spark, root, "planning_locations")


def ingest_planning_domains(spark, root):
    return _planning(spark, root, "planning_domains")


def ingest_planning_teams(spark, root):
    return _planning(spark, root, "planning_teams")


def _collected(spark, root, source, normalise, store):
    """Store new uploads of one source of collected pages, and return the whole table."""
    pages = batches.collected_pages(spark, root).where(F.col("source") == source)
    return take_uploads(spark, store or f"{daily.default_warehouse(spark, root, 'ingested')}/{source}", pages, normalise)


def ingest_planning_people(spark, root, store=None):
    return _collected(spark, root, "planning_people", lambda p: vendors.ingest_planning_object(p, "planning_people"), store)


def ingest_okta_factors(spark, root, store=None):
    return _collected(spark, root, "okta_factors", vendors.ingest_okta_factors, store)


def ingest_phish_tests(spark, root, store=None):
    return _collected(spark, root, "phish_tests", vendors.ingest_phish_tests, store)


def ingest_mdm_computers(spark, root, store=None):
    return _collected(spark, root, "mdm_computers", vendors.ingest_mdm_computers, store)


def im03_mfa_enrolled(spark, root):
    accounts = dedupe(Tables(spark, root)["okta_users"], COPY_KEYS["okta_users"])
    return identity.im03_mfa_enrolled(accounts, batches.collected_pages(spark, root))


def vm_grace_period(spark, root, days: int = 30):
    """VM01-VM08 of both scanners without findings published in the last ``days`` days."""
    n = _landing(spark, root)
    return vulnerability.vm_host_controls_cs(n.cs_hosts, n.cs_open_findings, published_days=days).unionByName(
        vulnerability.vm_host_controls_tenable(n.tenable_assets, n.tenable_vulns, published_days=days))


def ownership_from_planning(spark, root, path: str | None = None):
    """Write the ownership register as CSV files to ``path``, and return it as the register loader reads it."""
    path = path or new_run_dir(spark, "ownership_register")
    seeds.write_seed_csv(people.ownership_from_planning(batches.collected_pages(spark, root)), path)
    return seeds.load_seed_csv(spark, path, "asset_register").withColumn("active", F.col("active").cast("boolean"))


def leavers_with_access(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    n = _landing(spark, root)
    return people.leavers_with_access(n.tables["okta_users"], n.entra_users, n.entra_signins,
                                      batches.collected_pages(spark, root), as_of)


def patch_plan(spark, root):
    t = Tables(spark, root)
    return patching.patch_plan(t["cs_findings"], t["cs_hosts"], t["asset_register"])


def ingest_okta_logs(spark, root, store=None):
    return _collected(spark, root, "okta_logs", okta_logs.ingest_okta_logs, store)


def ingest_cs_host_groups(spark, root, store=None):
    return _collected(spark, root, "cs_host_groups", vendors.ingest_cs_host_groups, store)


def ingest_zero_trust_assessment(spark, root, store=None):
    return _collected(spark, root, "cs_zero_trust", vendors.ingest_zero_trust_assessment, store)


def ingest_zero_trust_items(spark, root, store=None):
    store = store or f"{daily.default_warehouse(spark, root, 'ingested')}/cs_zero_trust_items"
    return _collected(spark, root, "cs_zero_trust", vendors.ingest_zero_trust_items, store)


def impossible_travel(spark, root, top_speed: float = 900.0):
    return okta_logs.impossible_travel(okta_logs.ingest_okta_logs(batches.collected_pages(spark, root)), top_speed)


def device_inventory(spark, root):
    t = Tables(spark, root)
    return inventory.device_inventory(t["cs_hosts"], t["okta_devices"], batches.collected_pages(spark, root),
                                      catalogue.asset_register_clean(t["asset_register"]))


def person_risk_report(spark, root):
    r = _run(spark, root)
    t = r.tables
    return inventory.person_risk_report(spark, t["okta_users"], r.landing.entra_users, t["training_enrollments"],
                                        t["phish_recipients"], batches.collected_pages(spark, root), r.mart_detail)


def repair_times(spark, root):
    return remediation.repair_times(_run(spark, root).attributed)


def requirement_evidence(spark, root):
    r = _run(spark, root)
    return remediation.requirement_evidence(r.tables["framework_controls"], r.catalogue, r.mapping, r.mart_detail)
