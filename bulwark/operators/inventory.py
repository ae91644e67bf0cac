"""Devices and people across all sources: who has what, and what is wrong with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.functions.columns import nullif_blank, parse_utc
from bulwark.operators.normalise import ingest_okta_devices
from bulwark.operators.people import latest_planning
from bulwark.operators.vendors import ingest_mdm_computers
from bulwark.sources.sinks import latest_batches
from bulwark.sources.stores import materialize

DEVICE_SOURCES = ("sensor", "mdm", "identity", "planning", "register")


def device_inventory(hosts: DataFrame, devices: DataFrame, pages: DataFrame, register: DataFrame) -> DataFrame:
    """One row per serial number that any source knows, in upper case.

    ``hosts`` and ``devices`` are sensor hosts and enrolled devices as landed, ``pages``
    the stamped pages of device management and planning, ``register`` the clean ownership
    register.  Every source but the register counts as of its tenant's latest
    upload.  ``holders`` are the people that planning records for the device.
    """
    def seen(rows: DataFrame, source: str, serial: str, last_seen: Column | None = None,
             holder: Column | None = None, owner: Column | None = None) -> DataFrame:
        empty = F.lit(None)
        return rows.select(
            F.upper(nullif_blank(serial)).alias("serial_number"), F.lit(source).alias("source"),
            (empty if last_seen is None else last_seen).cast("timestamp_ntz").alias("last_seen"),
            (empty if holder is None else holder).cast("string").alias("holder"),
            (empty if owner is None else owner).cast("string").alias("owner"))

    people = latest_planning(pages, "planning_people").where("id is not null").select(
        "tenancy", F.col("id").alias("project_resource__c"), F.lower("user_email__c").alias("email"))
    assets = latest_planning(pages, "planning_assets").join(people, ["tenancy", "project_resource__c"], "left")
    computers = ingest_mdm_computers(latest_batches(pages.where("source = 'mdm_computers'")))
    sightings = [
        seen(latest_batches(hosts), "sensor", "serial_number", F.date_trunc("second", "last_seen")),
        seen(computers, "mdm", "serial_number", parse_utc("last_seen")),
        seen(ingest_okta_devices(latest_batches(devices)), "identity", "profile_serial_number"),
        seen(assets, "planning", "serial_number__c", holder=F.col("email")),
        seen(register.where("resource_type = 'system'"), "register", "resource", owner=F.col("owner"))]
    stacked = sightings[0]
    for more in sightings[1:]:
        stacked = stacked.unionByName(more)
    return stacked.where("serial_number is not null").groupBy("serial_number").agg(
        *[F.bool_or(F.col("source") == source).alias(f"in_{source}") for source in DEVICE_SOURCES],
        F.array_sort(F.collect_set("holder")).alias("holders"), F.max("last_seen").alias("last_seen"),
        F.max("owner").alias("owner"))


def least_linked(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The least address that each linked address reaches: ``tenancy``, ``address``, ``person``.

    ``links`` has ``tenancy`` and two addresses ``a`` and ``b``.  Every round takes the
    least label among an address and its neighbours, then that label's own
    label, so long chains need few rounds.  Each round is a stored table.
    """
    both = materialize(spark, links.select("tenancy", "a", "b").union(links.select("tenancy", "b", "a")).distinct(), "address-links")
    labels = both.groupBy("tenancy", F.col("a").alias("address")).agg(F.least(F.min("b"), F.first("a")).alias("person"))
    while True:
        labels = materialize(spark, labels, "address-labels")
        near = (both.join(labels.withColumnRenamed("address", "b"), ["tenancy", "b"])
                .groupBy("tenancy", F.col("a").alias("address")).agg(F.min("person").alias("near")))
        own = labels.select("tenancy", F.col("address").alias("person"), F.col("person").alias("next"))
        moved = materialize(spark, labels.join(near, ["tenancy", "address"]).join(own, ["tenancy", "person"]).select(
            "tenancy", "address", F.least("person", "near", "next").alias("moved"), "person"), "address-moves")
        if moved.where("moved < person").isEmpty():
            return labels
        labels = moved.select("tenancy", "address", F.col("moved").alias("person"))


def person_risk_report(spark: SparkSession, okta_users: DataFrame, entra_users: DataFrame, enrollments: DataFrame,
                       recipients: DataFrame, pages: DataFrame, detail: DataFrame) -> DataFrame:
    """All addresses of each person, the sources that know them and the controls they fail.

    Addresses of one record belong to one person, also over several records.  They
    are compared in lower case within a tenant, and every source counts as of its
    tenant's latest upload.  ``detail`` holds the current results of all
    controls.  A person is named by their least address.
    """
    def record(rows: DataFrame, source: str, first: str, second: str | None = None) -> DataFrame:
        address = [F.lower(nullif_blank(c)) if c else F.lit(None).cast("string") for c in (first, second)]
        return rows.select("tenancy", F.lit(source).alias("source"), address[0].alias("a"), address[1].alias("b"))

    records = (record(latest_batches(okta_users), "okta", "profile_login", "profile_email")
               .union(record(latest_batches(entra_users), "entra", "user_principal_name", "mail"))
               .union(record(latest_planning(pages, "planning_people"), "planning", "user_email__c"))
               .union(record(latest_batches(enrollments), "training", "user_email"))
               .union(record(latest_batches(recipients), "phishing", "user_email")))
    records = materialize(spark, records.distinct(), "address-records")
    people = least_linked(spark, records.where("a <> b"))

    known = records.select("tenancy", F.explode(F.array("a", "b")).alias("address"), "source",
                           F.lit(None).cast("string").alias("metric_id")).where("address is not null")
    failing = detail.where("compliance < 1").select(
        "tenancy", F.lower("resource").alias("address"), F.lit(None).cast("string").alias("source"), "metric_id")
    rows = known.union(failing).distinct().join(people, ["tenancy", "address"], "left")
    listed = lambda values: F.array_sort(F.collect_set(values))
    return (rows.groupBy("tenancy", F.coalesce("person", "address").alias("person"))
            .agg(listed(F.when(F.col("source").isNotNull(), F.col("address"))).alias("addresses"),
                 listed("source").alias("sources"), listed("metric_id").alias("failing"))
            .where(F.size("addresses") > 0))
