"""OP01 (hosts reporting) and OP02 (devices under management)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import day_age, iso_date
from bulwark.functions.frames import latest_per_day
from bulwark.operators.controls import passed, result

SEEN_DAYS = 31
DEVICE_UPDATE_DAYS = 30


def _seen(df: DataFrame, resource: str) -> DataFrame:
    recent = day_age("last_seen") < SEEN_DAYS
    detail = (F.when(recent, F.concat(F.lit("Last seen "), iso_date("last_seen")))
              .otherwise(F.concat(F.lit("Not seen since "), iso_date("last_seen"))))
    return result(df, "OP01", F.col(resource), passed(recent), detail)


def sensor_hosts_seen(hosts: DataFrame) -> DataFrame:
    """Every endpoint-sensor host with a serial reported within 30 days."""
    h = latest_per_day(hosts).filter(F.col("serial_number").isNotNull())
    return _seen(h, "serial_number")


def scanner_assets_seen(assets: DataFrame) -> DataFrame:
    """Every named network-scanner asset was seen within 30 days."""
    a = latest_per_day(assets).filter(F.col("hostnames").isNotNull())
    return _seen(a, "hostnames")


def devices_managed(devices: DataFrame, device_users: DataFrame, users: DataFrame) -> DataFrame:
    """Every recently updated device used by a known account is managed.

    Both joins are equi-joins on (tenancy, day, id) with unique-ish ids, so
    they shuffle evenly.
    """
    day = F.to_date("upload_timestamp")
    du = latest_per_day(device_users).withColumn("_day", day)
    d = (latest_per_day(devices).withColumn("_day", day)
         .select("tenancy", "_day", F.col("id").alias("device_id"), "lastupdated",
                 "profile_platform", "profile_manufacturer", "profile_model"))
    u = (latest_per_day(users).withColumn("_day", day)
         .select("tenancy", "_day", F.col("id").alias("user_id"), "profile_login",
                 "profile_email"))
    j = (du.join(d, ["tenancy", "_day", "device_id"])
           .join(u, ["tenancy", "_day", "user_id"])
           .filter(F.col("profile_login").isNotNull()
                   & (day_age("lastupdated") <= DEVICE_UPDATE_DAYS)))
    managed = F.col("managementstatus") == "MANAGED"
    device = F.concat_ws(" ", "profile_platform", "profile_manufacturer", "profile_model")
    detail = (F.when(managed, device)
              .otherwise(F.concat(F.coalesce(F.col("managementstatus"), F.lit("unknown")),
                                  F.lit(": "), device)))
    resource = F.coalesce("profile_email", "profile_login", "user_id")
    return result(j, "OP02", resource, passed(managed), detail)
