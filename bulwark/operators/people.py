"""Reports from the resource-planning system: who owns what, and who has left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import nullif_blank
from bulwark.functions.frames import dedupe
from bulwark.operators.controls.identity import entra_last_login
from bulwark.operators.vendors import ingest_planning_object
from bulwark.sources.schemas import COPY_KEYS
from bulwark.sources.sinks import latest_batches

REGISTER_COLUMNS = ("resource_type", "resource", "business_unit", "team", "location", "owner", "active")
HELD_COLUMNS = REGISTER_COLUMNS[2:]
STILL_EMPLOYED = dt.date(9999, 12, 31)


def latest_planning(pages: DataFrame, source: str) -> DataFrame:
    """The records of one planning source in each tenant's latest upload; empty text is NULL."""
    table = ingest_planning_object(latest_batches(pages.where(F.col("source") == source)), source)
    return table.select(*[nullif_blank(name).alias(name) if kind == "string" else F.col(name) for name, kind in table.dtypes])


def _named(pages: DataFrame, source: str, column: str, key: str) -> DataFrame:
    """Names of one planning source by tenant and id, ready to join on ``key``."""
    return (latest_planning(pages, source).select("tenancy", F.col("id").alias(key), F.col("name").alias(column))
            .dropDuplicates(["tenancy", key]))


def ownership_from_planning(pages: DataFrame) -> DataFrame:
    """The ownership register of users and systems, from stamped planning pages.

    People own their accounts, and the systems that their assets record.  Where several
    people are recorded for one resource, the one employed last owns it; ties
    go to the greatest tenant, then to the greatest person id.  A system without a known
    person is listed without an owner.
    """
    people = latest_planning(pages, "planning_people")
    for source, column, key in (("planning_domains", "business_unit", "domain__c"), ("planning_teams", "team", "krow__team__c"),
                                ("planning_locations", "location", "krow__location__c")):
        people = people.join(_named(pages, source, column, key), ["tenancy", key], "left")
    people = people.select("tenancy", F.col("id").alias("person"), F.col("employment_start_date__c").alias("start"),
                           "business_unit", "team", "location", F.col("user_email__c").alias("owner"),
                           F.col("krow__active__c").alias("active"))
    assets = latest_planning(pages, "planning_assets").where("serial_number__c is not null").select(
        "tenancy", F.col("project_resource__c").alias("person"), F.col("serial_number__c").alias("resource"))
    holders = people.where("person is not null").dropDuplicates(["tenancy", "person"]).withColumn("known", F.col("person"))
    systems = assets.join(holders, ["tenancy", "person"], "left").drop("person").withColumnRenamed("known", "person")

    users = people.where("owner is not null").withColumn("resource", F.col("owner"))
    candidates = users.withColumn("resource_type", F.lit("user")).unionByName(
        systems.withColumn("resource_type", F.lit("system")))
    best = F.max(F.struct("start", "tenancy", "person", *HELD_COLUMNS)).alias("best")
    return (candidates.groupBy("resource_type", F.upper("resource").alias("resource")).agg(best)
            .select("resource_type", "resource", *[f"best.{c}" for c in HELD_COLUMNS]))


def _account(source: str, account: str, login: str, last_login: str) -> list[Column]:
    return [F.col("tenancy"), F.lit(source).alias("source"), F.col(account).alias("account_id"),
            F.col(login).alias("login"), F.col(last_login).alias("last_login")]


def leavers_with_access(okta_users: DataFrame, entra_users: DataFrame, entra_signins: DataFrame,
                        planning_pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Active accounts of people whose employment ended before ``as_of``.

    Accounts and people meet by tenant and email address in any letter case.  An
    account is listed only if all people with its address have left: someone
    who returned has a record without a past end date.  Every source counts as
    of its tenant's latest upload.
    """
    okta = (dedupe(latest_batches(okta_users), COPY_KEYS["okta_users"]).where("status = 'ACTIVE'")
            .select(*_account("okta", "id", "profile_login", "last_login")))
    entra = (entra_last_login(latest_batches(entra_users), entra_signins).where("account_enabled")
             .select(*_account("entra", "id", "user_principal_name", "last_login_date_time")))
    end = F.coalesce("employment_end_date__c", F.lit(STILL_EMPLOYED))
    left = (latest_planning(planning_pages, "planning_people").where("user_email__c is not null")
            .groupBy("tenancy", F.lower("user_email__c").alias("_email")).agg(F.max(end).alias("end_date"))
            .where(F.col("end_date") < F.lit(as_of)))
    accounts = okta.unionByName(entra).withColumn("_email", F.lower("login"))
    used = F.coalesce(F.to_date("last_login") > F.col("end_date"), F.lit(False))
    return accounts.join(left, ["tenancy", "_email"]).select(
        "tenancy", "source", "account_id", "login", "end_date", "last_login", used.alias("used_after_end"))
