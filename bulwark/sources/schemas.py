"""Explicit schemas of the landed source tables and the hand-kept registers.

Tables are always read with these schemas, so a missing or empty source still
gives a typed table and a changed upstream type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_STAMP = "tenancy STRING, upload_timestamp TIMESTAMP_NTZ"

SOURCE_DDL: dict[str, str] = {
    "okta_users": (
        "id STRING, status STRING, created TIMESTAMP_NTZ, activated TIMESTAMP_NTZ, "
        "status_changed TIMESTAMP_NTZ, last_login TIMESTAMP_NTZ, password_changed TIMESTAMP_NTZ, "
        "type_id STRING, profile_login STRING, profile_email STRING, profile_first_name STRING, "
        "profile_last_name STRING, profile_department STRING, profile_title STRING, " + _STAMP),
    "okta_devices": (
        "id STRING, status STRING, created TIMESTAMP_NTZ, lastupdated TIMESTAMP_NTZ, "
        "profile STRUCT<display_name: STRING, platform: STRING, manufacturer: STRING, "
        "model: STRING, serial_number: STRING, os_version: STRING, registered: BOOLEAN>, "
        "embedded_users ARRAY<STRUCT<created: TIMESTAMP_NTZ, management_status: STRING, "
        "screen_lock_type: STRING, user: STRUCT<id: STRING, status: STRING, "
        "profile: STRUCT<login: STRING, email: STRING>>>>, " + _STAMP),
    "landed_pages": (
        "page_id BIGINT, source STRING, tenancy STRING, upload_timestamp TIMESTAMP_NTZ, "
        "page_no BIGINT, body STRING"),
    "cs_hosts": (
        "device_id STRING, cid STRING, hostname STRING, serial_number STRING, "
        "platform_name STRING, os_version STRING, first_seen TIMESTAMP_NTZ, "
        "last_seen TIMESTAMP_NTZ, reduced_functionality_mode STRING, status STRING, "
        "local_ip STRING, " + _STAMP),
    "cs_findings": (
        "id STRING, aid STRING, cid STRING, status STRING, created_timestamp STRING, "
        "updated_timestamp STRING, cve STRUCT<id: STRING, description: STRING, "
        "base_score: DOUBLE, exploitability_score: DOUBLE, impact_score: DOUBLE, "
        "severity: STRING, exploit_status: BIGINT, remediation_level: STRING, "
        "published_date: STRING, spotlight_published_date: STRING, exprt_rating: STRING, "
        "cisa_info: STRUCT<is_cisa_kev: BOOLEAN>>, "
        "apps ARRAY<STRUCT<product_name_version: STRING, sub_status: STRING>>, "
        "remediation STRUCT<entities: ARRAY<STRUCT<id: STRING, action: STRING, link: STRING, "
        "reference: STRING, title: STRING, vendor_url: STRING>>>, "
        "suppression_info STRUCT<is_suppressed: BOOLEAN>, host_info STRUCT<hostname: STRING>, "
        + _STAMP),
    "training_enrollments": (
        "enrollment_id BIGINT, content_type STRING, module_name STRING, campaign_name STRING, "
        "user_id BIGINT, user_email STRING, enrollment_date TIMESTAMP_NTZ, "
        "start_date TIMESTAMP_NTZ, completion_date TIMESTAMP_NTZ, status STRING, "
        "time_spent BIGINT, policy_acknowledged BOOLEAN, " + _STAMP),
    "phish_recipients": (
        "recipient_id BIGINT, pst_id BIGINT, user_id BIGINT, user_email STRING, "
        "scheduled_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, opened_at TIMESTAMP_NTZ, "
        "clicked_at TIMESTAMP_NTZ, data_entered_at TIMESTAMP_NTZ, reported_at TIMESTAMP_NTZ, "
        "bounced_at TIMESTAMP_NTZ, ip STRING, os STRING, browser STRING, " + _STAMP),
    "domain_probes": (
        "domain STRING, http_status BIGINT, https_status BIGINT, first_hop_status BIGINT, "
        "first_hop_location STRING, verified_https_status BIGINT, probed_at TIMESTAMP_NTZ, "
        + _STAMP),
}

REGISTER_DDL: dict[str, str] = {
    "asset_register": (
        "resource_type STRING, resource STRING, business_unit STRING, team STRING, "
        "location STRING, owner STRING, active STRING"),
    "control_exceptions": (
        "metric_id STRING, resource STRING, expiry_date DATE, reason STRING, approved_by STRING"),
    "metric_library": (
        "metric_id STRING, title STRING, description STRING, slo_limit STRING, "
        "slo_target STRING, weight STRING, in_production BOOLEAN, in_executive BOOLEAN, "
        "in_management BOOLEAN, resource_type STRING, framework STRING"),
    "framework_controls": (
        "id STRING, _framework_ref STRING, framework STRING, domain STRING, "
        "sub_domain STRING, control STRING"),
}

# Columns on which rows of a landed table are copies of each other.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "okta_users": ("id", "tenancy", "upload_timestamp"),
    "okta_devices": ("id", "tenancy", "upload_timestamp"),
    "landed_pages": ("page_id",),
    "cs_hosts": ("device_id", "tenancy", "upload_timestamp"),
    "cs_findings": ("id", "tenancy", "upload_timestamp"),
    "training_enrollments": ("enrollment_id", "tenancy", "upload_timestamp"),
    "phish_recipients": ("recipient_id", "tenancy", "upload_timestamp"),
    "domain_probes": ("domain", "tenancy", "upload_timestamp"),
}

SOURCE_TABLES = tuple(SOURCE_DDL)
REGISTER_TABLES = tuple(REGISTER_DDL)


def schema_of(name: str) -> StructType:
    ddl = SOURCE_DDL.get(name) or REGISTER_DDL[name]
    return StructType.fromDDL(ddl)
