"""Normalisers for the remaining landed vendor records.

Sign-in factors, sensor host groups, zero-trust assessments and their
signals, phishing tests, device-management computers and resource-planning
objects.  Each reads the records of its landed pages (see
``bulwark.sources.pages``) and projects them with typed path lookups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import parse_utc
from bulwark.sources.pages import is_object, page_records

STAMP = ("tenancy", "upload_timestamp")


def _rec() -> Column:
    return F.col("rec")


def _get(path: str, type_: str = "string") -> Column:
    return F.try_variant_get(_rec(), path, type_)


def _text_or_default(path: str, default: str = "") -> Column:
    return F.coalesce(_get(path), F.lit(default))


def _json_if_present(path: str) -> Column:
    """JSON text of a non-empty list or object; NULL when absent, null or empty."""
    v = F.try_variant_get(_rec(), path, "variant")
    text = F.to_json(v)
    return F.when(v.isNull() | F.is_variant_null(v) | text.isin("[]", "{}", '""'),
                  F.lit(None).cast("string")).otherwise(text)


def _distinct_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Project records; those repeated within an upload count once."""
    return (records.select(*STAMP, *columns, F.md5(F.to_json("rec")).alias("_record"))
            .dropDuplicates([*STAMP, "_record"]).drop("_record"))


def ingest_okta_factors(pages: DataFrame) -> DataFrame:
    """One row per enrolled sign-in factor, from lists of factors with the owning account's id."""
    lists = _distinct_records(page_records(pages, ["okta_factors"], distinct_pages=False), _get("$.userId").alias("userid"),
                              F.to_json(F.try_variant_get(_rec(), "$.factors", "variant")).alias("factors"))
    factors = lists.select(*STAMP, "userid", F.explode(
        F.try_variant_get(F.try_parse_json("factors"), "$", "array<variant>")).alias("rec")).where(is_object(F.col("rec")))
    return factors.select(
        *STAMP, "userid", _get("$.id").alias("id"),
        _get("$.factorType").alias("factor_type"), _get("$.provider").alias("provider"),
        _get("$.vendorName").alias("vendor_name"), _get("$.status").alias("status"),
        _get("$.profile.email").alias("profile_email"),
        _get("$.profile.authenticatorName").alias("profile_authenticator_name"),
        _get("$.profile.phoneNumber").alias("profile_phone_number"),
        _get("$.profile.credentialId").alias("profile_credential_id"),
        parse_utc(_get("$.lastUpdated")).alias("last_updated"),
        _get("$.verify").alias("verify"))


def ingest_cs_host_groups(pages: DataFrame) -> DataFrame:
    """Sensor host groups; a missing assignment rule is the empty rule."""
    r = page_records(pages, ["cs_host_groups"])
    return r.select(
        *STAMP, *[_get(f"$.{c}").alias(c) for c in ("id", "group_type", "name", "description")],
        _text_or_default("$.assignment_rule").alias("assignment_rule"),
        _get("$.created_by").alias("created_by"),
        parse_utc(_get("$.created_timestamp")).alias("created_timestamp"),
        _get("$.modified_by").alias("modified_by"),
        parse_utc(_get("$.modified_timestamp")).alias("modified_timestamp"))


def ingest_zero_trust_assessment(pages: DataFrame) -> DataFrame:
    """One row per assessed host; missing assessment scores are 0."""
    r = page_records(pages, ["cs_zero_trust"])
    return r.select(
        *STAMP, *[_get(f"$.{c}").alias(c) for c in
                  ("aid", "cid", "system_serial_number", "event_platform", "product_type_desc")],
        parse_utc(_get("$.modified_time")).alias("modified_time"),
        _get("$.sensor_file_status").alias("sensor_file_status"),
        F.coalesce(_get("$.assessment.sensor_config", "long"), F.lit(0)).alias("assessment_sensor_config"),
        F.coalesce(_get("$.assessment.overall", "long"), F.lit(0)).alias("assessment_overall"),
        F.coalesce(_get("$.assessment.version"), F.lit("0")).alias("assessment_version"))


SIGNAL_LISTS = ("os_signals", "sensor_signals")
SIGNAL_FIELDS = ("criteria", "group_name", "meets_criteria", "signal_id", "signal_name")


def ingest_zero_trust_items(pages: DataFrame) -> DataFrame:
    """The OS and sensor signal lists of each assessment as tagged rows.

    Each list is exploded separately and the results are stacked, since the
    two lists need not share one element type.
    """
    r = page_records(pages, ["cs_zero_trust"])
    parts = []
    for kind in SIGNAL_LISTS:
        items = F.try_variant_get(_rec(), f"$.assessment_items.{kind}", "array<variant>")
        e = r.select(*STAMP, _get("$.aid").alias("aid"), F.explode(items).alias("item"))
        parts.append(e.filter(is_object(F.col("item"))).select(
            *STAMP, "aid", F.lit(kind).alias("type"),
            *[F.coalesce(F.try_variant_get("item", f"$.{f}", "string"), F.lit("")).alias(f)
              for f in SIGNAL_FIELDS]))
    return parts[0].unionByName(parts[1])


PST_COUNTERS = ("scheduled_count", "delivered_count", "opened_count", "clicked_count",
                "replied_count", "attachment_open_count", "macro_enabled_count",
                "data_entered_count", "qr_code_scanned_count", "reported_count", "bounced_count")


def ingest_phish_tests(pages: DataFrame) -> DataFrame:
    """One typed row per simulated phishing test; groups and categories as JSON text."""
    return _distinct_records(
        page_records(pages, ["phish_tests"], distinct_pages=False), _get("$.campaign_id", "long").alias("campaign_id"),
        _get("$.pst_id", "long").alias("pst_id"), _get("$.status").alias("status"),
        _get("$.name").alias("name"), _json_if_present("$.groups").alias("groups"),
        _get("$.phish_prone_percentage", "double").alias("phish_prone_percentage"),
        parse_utc(_get("$.started_at")).alias("started_at"),
        _get("$.duration", "long").alias("duration"),
        _json_if_present("$.categories").alias("categories"),
        _get("$.template_id", "long").alias("template_id"),
        _get("$.landing_page_id", "long").alias("landing_page_id"),
        *[_get(f"$.{c}", "long").alias(c) for c in PST_COUNTERS])


# Device-management computer fields copied as text: output column -> record key.
COMPUTER_FIELDS = {
    "uuid": "Uuid", "udid": "udid", "serial_number": "serial_number",
    "mac_address": "mac_address", "imei": "imei", "asset_number": "asset_number",
    "device_friendly_name": "device_friendly_name",
    "device_reported_name": "device_reported_name",
}
COMPUTER_FIELDS_AFTER_IP = (
    "platform_name", "device_type", "model_identifier", "model", "operating_system",
    "os_build_version", "last_seen", "last_enrolled_on", "enrollment_status",
    "compliance_status", "compromised_status", "is_supervised", "ownership",
    "organization_group_name", "organization_group_uuid", "enrollment_user_name",
    "enrollment_user_uuid",
)


COMPUTER_FLAGS = ("compromised_status", "is_supervised")


def _flag(path: str) -> Column:
    """True or false only where the record says so without quotes."""
    return F.when(F.schema_of_variant(F.try_variant_get(_rec(), path, "variant")) == "BOOLEAN", _get(path, "boolean"))


def ingest_mdm_computers(pages: DataFrame) -> DataFrame:
    """Managed computers with a resolved id and the first usable IP address; dates stay text."""
    id_field = F.try_variant_get(_rec(), "$.Id", "variant")
    device_id = F.when(is_object(id_field), _get("$.Id.Value")).otherwise(_get("$.Id"))
    networks = F.try_variant_get(_rec(), "$.device_network_info", "array<variant>")
    candidates = F.transform(networks, lambda n: F.coalesce(
        F.nullif(F.try_variant_get(n, "$.ip_address", "string"), F.lit("")),
        F.nullif(F.try_variant_get(n, "$.IpAddress", "string"), F.lit(""))))
    ip = F.get(F.filter(candidates, lambda v: v.isNotNull()), 0)
    return _distinct_records(
        page_records(pages, ["mdm_computers"], distinct_pages=False),
        F.regexp_replace(device_id, r"^(-?\d+)\.0+$", "$1").alias("device_id"),
        *[_get(f"$.{key}").alias(col) for col, key in COMPUTER_FIELDS.items()],
        ip.alias("ip_address"),
        *[(_flag if c in COMPUTER_FLAGS else _get)(f"$.{c}").alias(c) for c in COMPUTER_FIELDS_AFTER_IP],
        _get("$.enrollment_user_email_address").alias("enrollment_user_email"),
        _get("$.managed_by").alias("managed_by"), _get("$.time_zone").alias("time_zone"))


# Resource-planning objects: table -> {record field: type}.  Types are
# compared case-insensitively, so "Boolean" and "boolean" are the same.
SALESFORCE_OBJECTS: Mapping[str, Mapping[str, str]] = {
    "salesforce_fixed_asset__c": {
        "Id": "text", "Project_Resource__c": "text", "Status__c": "text", "Type__c": "text",
        "Serial_Number__c": "text", "Model__c": "text"},
    "salesforce_krow__location__c": {"Id": "text", "Name": "text"},
    "salesforce_krow__project_resources__c": {
        "Id": "text", "Name": "text", "User_Email__c": "text", "Employment_End_Date__c": "date",
        "Legal_Name__c": "text", "Domain__c": "text", "Employment_Start_Date__c": "date",
        "Krow__Team__c": "text", "Krow__Active__c": "Boolean", "Krow__Location__c": "text"},
    "salesforce_domain__c": {"Id": "text", "Name": "text", "Active__c": "boolean"},
    "salesforce_krow__team__c": {"Id": "text", "Name": "text"},
}


def _typed_field(field: str, kind: str) -> Column:
    kind = kind.lower()
    if kind == "text":
        return F.coalesce(_get(f"$.{field}"), F.lit(""))
    if kind == "boolean":
        return F.coalesce(_get(f"$.{field}", "boolean"), F.lit(False))
    if kind == "date":
        return F.try_to_date(_get(f"$.{field}"), "yyyy-MM-dd")
    raise ValueError(f"unknown field type {kind!r}")


def ingest_salesforce_object(pages: DataFrame, table: str,
                             spec: Mapping[str, str] | None = None) -> DataFrame:
    """One resource-planning object projected from its field specification.

    Column names are the lower-cased field names; missing text is '', a
    missing flag is false and dates are parsed (bad dates give NULL).
    """
    fields = spec if spec is not None else SALESFORCE_OBJECTS[table]
    r = page_records(pages, [table])
    return r.select(*STAMP, *[_typed_field(f, t).alias(f.lower()) for f, t in fields.items()])


# Source of the landed planning pages -> table.
PLANNING_SOURCES = {"planning_assets": "salesforce_fixed_asset__c", "planning_locations": "salesforce_krow__location__c",
                    "planning_domains": "salesforce_domain__c", "planning_teams": "salesforce_krow__team__c",
                    "planning_people": "salesforce_krow__project_resources__c"}


def ingest_planning_object(pages: DataFrame, source: str) -> DataFrame:
    """The typed records of one planning source; records repeated within an upload count once."""
    fields = SALESFORCE_OBJECTS[PLANNING_SOURCES[source]]
    r = page_records(pages, [source], distinct_pages=False)
    return _distinct_records(r, *[_typed_field(f, t).alias(f.lower()) for f, t in fields.items()])


def ingest_salesforce(pages: DataFrame) -> dict[str, DataFrame]:
    """All five resource-planning objects by table name."""
    return {table: ingest_salesforce_object(pages, table) for table in SALESFORCE_OBJECTS}
