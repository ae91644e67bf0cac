"""Normalisers for sources landed as raw API response pages.

Records are read from the page's variant value with typed path lookups;
nothing is parsed twice and no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import json_is_true, parse_utc
from bulwark.sources.pages import is_object, page_records

STAMP = ("tenancy", "upload_timestamp")


def _rec() -> Column:
    return F.col("rec")


def _get(path: str, type_: str = "string") -> Column:
    return F.try_variant_get(_rec(), path, type_)


def _distinct_records(df: DataFrame) -> DataFrame:
    """Drop records repeated within one tenancy and upload.

    Records are compared by the digest of their canonical JSON text (keys sorted), so key
    order and spacing do not matter.  This also drops the records of a page
    landed twice, so these sources read pages without de-duplicating them.
    """
    return df.dropDuplicates([*STAMP, "_record"]).drop("_record")


def _with_record_text(df: DataFrame, *cols: Column) -> DataFrame:
    return df.select(*STAMP, *cols, F.md5(F.to_json(_rec())).alias("_record"))


# Directory user fields: output column -> JSON field.
ENTRA_USER_TEXT = {
    "id": "id", "display_name": "displayName", "given_name": "givenName",
    "surname": "surname", "user_principal_name": "userPrincipalName", "mail": "mail",
    "job_title": "jobTitle", "department": "department", "mobile_phone": "mobilePhone",
}


def ingest_entra_users(pages: DataFrame) -> DataFrame:
    """Directory users; ``account_enabled`` is true only for JSON ``true``."""
    r = page_records(pages, ["entra_users"], distinct_pages=False)
    phones = F.try_variant_get(_rec(), "$.businessPhones", "variant")
    cols = [_get(f"$.{field}").alias(name) for name, field in ENTRA_USER_TEXT.items()]
    cols += [
        F.when(phones.isNull() | F.is_variant_null(phones), F.lit(None).cast("string"))
        .otherwise(F.to_json(phones)).alias("business_phones"),
        _get("$.officeLocation").alias("office_location"),
        _get("$.preferredLanguage").alias("preferred_language"),
        json_is_true(_rec(), "$.accountEnabled").alias("account_enabled"),
        _get("$.userType").alias("user_type"),
        parse_utc(_get("$.createdDateTime")).alias("created_date_time"),
        parse_utc(_get("$.lastPasswordChangeDateTime")).alias("last_password_change_date_time"),
    ]
    return _distinct_records(_with_record_text(r, *cols))


def ingest_entra_signins(pages: DataFrame, window_days: int = 180) -> DataFrame:
    """Sign-ins of the last ``window_days`` before each upload (all repeats kept)."""
    r = page_records(pages, ["entra_signins"])
    s = r.select(*STAMP, _get("$.userPrincipalName").alias("user_principal_name"),
                 parse_utc(_get("$.createdDateTime")).alias("created_date_time"))
    since = F.col("upload_timestamp") - F.make_dt_interval(F.lit(window_days))
    return s.filter(F.col("created_date_time").isNotNull()
                    & (F.col("created_date_time") >= since))


def audit_log_records(pages: DataFrame, distinct_pages: bool = True) -> DataFrame:
    """Typed audit events of the landed audit-log pages, repeats not yet removed."""
    r = page_records(pages, ["entra_audit_logs"], distinct_pages)
    user = F.try_variant_get(_rec(), "$.initiatedBy.user", "variant")
    initiated = (F.when(is_object(user), _get("$.initiatedBy.user.userPrincipalName"))
                 .otherwise(_get("$.initiatedBy.app.displayName")))
    e = r.select(
        *STAMP, _get("$.id").alias("id"),
        _get("$.activityDisplayName").alias("activity_display_name"),
        parse_utc(_get("$.activityDateTime")).alias("activity_date_time"),
        _get("$.targetResources[0].userPrincipalName").alias("user_principal_name"),
        initiated.alias("initiated_by"))
    return e.filter(F.col("id").isNotNull())


def ingest_audit_logs(pages: DataFrame) -> DataFrame:
    """Directory audit events, one per tenancy, upload and event id.

    A page landed twice repeats its events within the same upload, so the
    per-event de-duplication covers it without a separate pass over pages.
    """
    return audit_log_records(pages, distinct_pages=False).dropDuplicates([*STAMP, "id"])


def ingest_tenable_assets(pages: DataFrame) -> DataFrame:
    """Scanner assets with the first element of each list field."""
    r = page_records(pages, ["tenable_assets"], distinct_pages=False)
    cols = [
        _get("$.id").alias("id"),
        json_is_true(_rec(), "$.has_agent").alias("has_agent"),
        *[_get(f"$.{f}[0]").alias(f) for f in ("hostnames", "fqdns", "ipv4s", "operating_systems")],
        parse_utc(_get("$.first_seen")).alias("first_seen"),
        parse_utc(_get("$.last_seen")).alias("last_seen"),
        _get("$.sources[0].name").alias("source_name"),
        parse_utc(_get("$.sources[0].first_seen")).alias("source_first_seen"),
        parse_utc(_get("$.sources[0].last_seen")).alias("source_last_seen"),
        F.coalesce(_get("$.acr_score", "double"), F.lit(0.0)).alias("acr_score"),
        F.coalesce(_get("$.exposure_score", "double"), F.lit(0.0)).alias("exposure_score"),
    ]
    return _distinct_records(_with_record_text(r, *cols))


def ingest_tenable_vulns(pages: DataFrame) -> DataFrame:
    """Scanner findings with CPE list as JSON text and defaulted flags."""
    r = page_records(pages, ["tenable_vulns"], distinct_pages=False)
    cols = [
        _get("$.asset.uuid").alias("asset_uuid"),
        _get("$.asset.hostname").alias("asset_hostname"),
        _get("$.asset.operating_system[0]").alias("asset_operating_system"),
        _get("$.state").alias("state"),
        _get("$.severity").alias("severity"),
        _get("$.plugin.id", "long").alias("plugin_id"),
        _get("$.plugin.name").alias("plugin_name"),
        _get("$.plugin.family").alias("plugin_family"),
        parse_utc(_get("$.plugin.published_date")).alias("plugin_published_date"),
        F.coalesce(F.to_json(_get("$.plugin.cpe", "array<string>")), F.lit("[]")).alias("plugin_cpe"),
        F.coalesce(_get("$.plugin.has_patch", "boolean"), F.lit(False)).alias("has_patch"),
        F.coalesce(_get("$.plugin.exploit_available", "boolean"), F.lit(False)).alias("has_exploit"),
        _get("$.plugin.cvss3.base_score", "double").alias("cvss_v3_base_score"),
        parse_utc(_get("$.first_found")).alias("first_found"),
        parse_utc(_get("$.last_found")).alias("last_found"),
        _get("$.output").alias("output"),
    ]
    return _distinct_records(_with_record_text(r, *cols))
