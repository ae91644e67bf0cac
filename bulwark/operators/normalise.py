"""Normalisers for the flat landed tables.

Each takes the landed table and returns the typed table the controls read:
copies dropped, fields renamed and flattened, flags derived.  Rows are
flattened to their output columns first and de-duplicated on their key
afterwards, so a consumer that needs a few columns (and a few fields of a
nested struct) gets only those read from Parquet: the de-duplication
aggregate would otherwise keep whole structs alive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import nullif_blank, parse_utc
from bulwark.functions.frames import dedupe
from bulwark.sources.schemas import COPY_KEYS

OKTA_PROFILE_TEXT = ("profile_login", "profile_email", "profile_first_name",
                     "profile_last_name", "profile_department", "profile_title")

# Reduced-functionality texts that mean "off" (compared lower-cased, untrimmed).
RFM_OFF_VALUES = ("no", "false", "none", "")

# Remediation actions that patch the operating system rather than an application.
OS_ACTION_PREFIXES = ("Update Apple Mac OS", "Install patch for Microsoft Windows")

OPEN_FINDING_STATUSES = ("open", "reopen")


def ingest_okta_users(users: DataFrame) -> DataFrame:
    """Identity-provider accounts once per upload, blank profile text as NULL."""
    flat = users.select(*[nullif_blank(c).alias(c) if c in OKTA_PROFILE_TEXT else F.col(c)
                          for c in users.columns])
    return dedupe(flat, COPY_KEYS["okta_users"])


def ingest_okta_devices(devices: DataFrame) -> DataFrame:
    """Devices with their profile flattened; ``registered`` stays nullable."""
    flat = devices.select(
        "tenancy", "upload_timestamp", "id", "status", "created", "lastupdated",
        *[F.col(f"profile.{f}").alias(f"profile_{f}") for f in
          ("display_name", "platform", "manufacturer", "model", "serial_number",
           "os_version", "registered")])
    return dedupe(flat, COPY_KEYS["okta_devices"])


def ingest_okta_device_users(devices: DataFrame) -> DataFrame:
    """One row per device and embedded user, carrying the device id."""
    d = dedupe(devices.select("tenancy", "upload_timestamp", "id", "embedded_users"),
               COPY_KEYS["okta_devices"])
    u = d.select("tenancy", "upload_timestamp", F.col("id").alias("device_id"),
                 F.explode("embedded_users").alias("u"))
    return u.select(
        "tenancy", "upload_timestamp", "device_id",
        F.col("u.created").alias("created"),
        F.col("u.management_status").alias("managementstatus"),
        F.col("u.screen_lock_type").alias("screenlocktype"),
        F.col("u.user.id").alias("user_id"),
        F.col("u.user.status").alias("user_status"),
        F.col("u.user.profile.login").alias("user_profile_login"),
        F.col("u.user.profile.email").alias("user_profile_email"))


def ingest_cs_hosts(hosts: DataFrame) -> DataFrame:
    """Endpoint-sensor hosts with the reduced-functionality text as a flag."""
    rfm = ~F.lower(F.coalesce(F.col("reduced_functionality_mode"), F.lit(""))).isin(
        list(RFM_OFF_VALUES))
    flat = hosts.select(
        "tenancy", "upload_timestamp", "device_id", F.col("cid").alias("client_id"),
        "hostname", "serial_number", "platform_name", "os_version", "first_seen",
        "last_seen", rfm.alias("reduced_functionality_mode"),
        F.col("status").alias("host_status"), "local_ip")
    return dedupe(flat, COPY_KEYS["cs_hosts"])


def _open_with_cve(findings: DataFrame) -> DataFrame:
    """Open findings that name a vulnerability (the filter reaches the scan)."""
    return findings.filter(F.col("status").isin(list(OPEN_FINDING_STATUSES))
                           & F.col("cve.id").isNotNull() & (F.col("cve.id") != ""))


def ingest_cs_vulnerabilities(findings: DataFrame) -> DataFrame:
    """Open findings that name a vulnerability, with exploit and patch flags."""
    f = _open_with_cve(findings)
    exploit_status = F.coalesce(F.col("cve.exploit_status"), F.lit(0)).cast("long")
    flat = f.select(
        "tenancy", "upload_timestamp", "id", F.col("aid").alias("agent_id"),
        F.col("cid").alias("client_id"), "status", F.col("cve.id").alias("cve_id"),
        F.col("cve.description").alias("description"),
        F.col("cve.exprt_rating").alias("exprt_rating"),
        F.col("cve.remediation_level").alias("remediation_level"),
        F.col("cve.severity").alias("severity"),
        parse_utc("created_timestamp", whole_seconds=False).alias("created_at"),
        parse_utc("updated_timestamp", whole_seconds=False).alias("updated_at"),
        parse_utc("cve.published_date", whole_seconds=False).alias("published_on"),
        parse_utc("cve.spotlight_published_date", whole_seconds=False)
        .alias("spotlight_published_at"),
        F.coalesce(F.col("cve.cisa_info.is_cisa_kev"), F.lit(False)).alias("is_cisa_kev"),
        F.coalesce(F.col("suppression_info.is_suppressed"), F.lit(False)).alias("is_suppressed"),
        exploit_status.alias("exploit_status"),
        (exploit_status >= 90).alias("has_exploit"),
        F.coalesce(F.col("cve.remediation_level") == "O", F.lit(False)).alias("has_patch"),
        F.coalesce(F.col("cve.exploitability_score"), F.lit(0.0)).alias("exploitability_score"),
        F.coalesce(F.col("cve.impact_score"), F.lit(0.0)).alias("impact_score"),
        F.coalesce(F.col("cve.base_score"), F.lit(0.0)).alias("base_score"))
    return dedupe(flat, COPY_KEYS["cs_findings"])


def open_findings_with_actions(findings: DataFrame) -> DataFrame:
    """Open findings with the number of operating-system and of application remediations of each.

    Everything comes from the finding's own row, so findings are read once.
    ``os_action`` and ``app_action`` are the last of the actions in the alphabet.
    """
    actions = F.transform(F.coalesce(F.col("remediation.entities.action"), F.array().cast("array<string>")),
                          lambda a: F.coalesce(a, F.lit("")))
    is_os = lambda a: reduce(lambda x, y: x | y, [a.startswith(prefix) for prefix in OS_ACTION_PREFIXES])
    flat = _open_with_cve(findings).select(
        "tenancy", "upload_timestamp", "id", F.col("aid").alias("agent_id"),
        parse_utc("cve.published_date", whole_seconds=False).alias("published_on"),
        (F.coalesce(F.col("cve.exploit_status"), F.lit(0)) >= 90).alias("has_exploit"),
        F.coalesce(F.col("cve.remediation_level") == "O", F.lit(False)).alias("has_patch"),
        F.filter(actions, is_os).alias("os"), F.filter(actions, lambda a: ~is_os(a)).alias("app"))
    counted = flat.select(
        *[c for c in flat.columns if c not in ("os", "app")],
        F.size("os").alias("n_os"), F.size("app").alias("n_app"),
        F.array_max("os").alias("os_action"), F.array_max("app").alias("app_action"))
    return dedupe(counted, COPY_KEYS["cs_findings"])


def open_findings_with_patches(findings: DataFrame, patch_name: Callable[[Column], Column]) -> DataFrame:
    """Open findings with the distinct patches that their remediations name.

    ``patch_name`` cuts a remediation's action to the name of its patch.
    """
    actions = F.filter("remediation.entities.action", lambda a: a != "")
    flat = _open_with_cve(findings).select(
        "tenancy", "upload_timestamp", "id", F.col("aid").alias("agent_id"),
        parse_utc("cve.published_date", whole_seconds=False).alias("published_on"),
        (F.coalesce(F.col("cve.exploit_status"), F.lit(0)) >= 90).alias("has_exploit"),
        F.coalesce(F.col("cve.cisa_info.is_cisa_kev"), F.lit(False)).alias("is_cisa_kev"),
        F.array_distinct(F.transform(actions, patch_name)).alias("patches"))
    return dedupe(flat, COPY_KEYS["cs_findings"])


def ingest_cs_remediation(findings: DataFrame) -> DataFrame:
    """One row per remediation entry of an open finding; text NULLs become ''."""
    f = dedupe(_open_with_cve(findings).select(
        "tenancy", "upload_timestamp", "id", F.col("remediation.entities").alias("entities")),
        COPY_KEYS["cs_findings"])
    e = f.select("tenancy", "upload_timestamp", "id", F.explode("entities").alias("e"))
    blank = F.lit("")
    return e.select(
        "tenancy", "upload_timestamp", "id",
        F.coalesce(F.col("e.action"), blank).alias("action"),
        F.coalesce(F.col("e.id"), blank).alias("entity_id"),
        *[F.coalesce(F.col(f"e.{c}"), blank).alias(c)
          for c in ("link", "reference", "title", "vendor_url")])


def ingest_domain_scan_results(probes: DataFrame) -> DataFrame:
    """Four (domain, test, result) rows per recorded probe; a failed request fails its test."""
    p = dedupe(probes, COPY_KEYS["domain_probes"])
    ok = F.lit(False)
    tests = p.select(
        "tenancy", "upload_timestamp", "domain",
        F.coalesce(F.col("http_status") == 200, ok).alias("port_80"),
        F.coalesce(F.col("https_status") == 200, ok).alias("port_443"),
        F.coalesce((F.col("first_hop_status") == 301)
                   & F.col("first_hop_location").startswith("https://"), ok)
        .alias("redirect_80_to_443"),
        F.coalesce(F.col("verified_https_status") == 200, ok).alias("ssl_certificate_valid"))
    return tests.unpivot(
        ["tenancy", "upload_timestamp", "domain"],
        ["port_80", "port_443", "redirect_80_to_443", "ssl_certificate_valid"],
        "test", "result")


def ingest_training_enrollments(enrollments: DataFrame) -> DataFrame:
    """Training enrollments: id 0 and blank emails as NULL, acknowledgement defaulted."""
    email = F.col("user_email")
    flat = enrollments.select(
        "tenancy", "upload_timestamp", "enrollment_id", "content_type", "module_name",
        "campaign_name",
        F.when(F.col("user_id") == 0, F.lit(None).cast("long"))
        .otherwise(F.col("user_id")).alias("user_id"),
        F.when(email.rlike(r"^\s*$"), F.lit(None).cast("string"))
        .otherwise(email).alias("user_email"),
        "enrollment_date", "start_date", "completion_date", "status", "time_spent",
        F.coalesce(F.col("policy_acknowledged"), F.lit(False)).alias("policy_acknowledged"))
    return dedupe(flat, COPY_KEYS["training_enrollments"])


def ingest_phish_recipients(recipients: DataFrame) -> DataFrame:
    """Simulated-phishing recipients once per upload."""
    return dedupe(recipients, COPY_KEYS["phish_recipients"])
