"""IM01 (accounts in use) and IM02 (password age) on both identity sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import day_age, iso_date
from bulwark.functions.frames import latest_per_day
from bulwark.sources.pages import page_records
from bulwark.operators.controls import passed, result

ACTIVE_DAYS = 90
PASSWORD_DAYS = 365


def _new_or_recent(df: DataFrame, metric_id: str, resource: str, created: str,
                   event: str, days: int, event_label: str) -> DataFrame:
    """Pass a new account, else one whose ``event`` is under ``days`` old.

    The detail is NULL when the account is not new and ``event`` is unknown.
    """
    is_new = day_age(created) < days
    recent = day_age(event) < days
    compliance = F.when(is_new, F.lit(1.0)).otherwise(passed(recent))
    detail = (F.when(is_new, F.concat(F.lit("New account, created "), iso_date(created)))
              .otherwise(F.concat(F.lit(event_label), iso_date(event))))
    return result(df, metric_id, F.col(resource), compliance, detail)


def im01_okta_active(users: DataFrame) -> DataFrame:
    """Every active identity-provider account is new or logged in within 90 days."""
    u = latest_per_day(users).filter(F.col("status") == "ACTIVE")
    return _new_or_recent(u, "IM01", "profile_login", "created", "last_login",
                          ACTIVE_DAYS, "Last login ")


def im02_okta_password_age(users: DataFrame) -> DataFrame:
    """Every active identity-provider account's password is under a year old."""
    u = latest_per_day(users).filter((F.col("status") == "ACTIVE")
                                     & F.col("profile_login").isNotNull())
    return _new_or_recent(u, "IM02", "profile_login", "created", "password_changed",
                          PASSWORD_DAYS, "Password changed ")


def entra_last_login(users: DataFrame, signins: DataFrame) -> DataFrame:
    """Directory users of each day's snapshot with their latest sign-in that day.

    Sign-ins are reduced to one maximum per (tenancy, day, name) with a
    map-side partial aggregate before the join, so a very active account is
    not a hot key.
    """
    day = F.to_date("upload_timestamp").alias("_day")
    u = latest_per_day(users).withColumn("_day", day)
    last = (latest_per_day(signins)
            .groupBy("tenancy", day, "user_principal_name")
            .agg(F.max("created_date_time").alias("last_login_date_time")))
    joined = u.join(last, ["tenancy", "_day", "user_principal_name"], "left")
    return joined.select(*users.columns, "last_login_date_time")


def im03_mfa_enrolled(accounts: DataFrame, pages: DataFrame) -> DataFrame:
    """IM03: active accounts with an active sign-in factor, on days with factor lists.

    ``pages`` are stamped pages; those of ``okta_factors`` hold one list of
    factors per account.
    """
    day = F.to_date("upload_timestamp").alias("_day")
    lists = latest_per_day(page_records(pages, ["okta_factors"], distinct_pages=False))
    factors = lists.select("tenancy", day, F.try_variant_get("rec", "$.userId", "string").alias("id"), F.explode(
        F.try_variant_get("rec", "$.factors", "array<variant>")).alias("factor"))
    active = (factors.where(F.try_variant_get("factor", "$.status", "string") == "ACTIVE").groupBy("tenancy", "_day", "id")
              .agg(F.count_distinct(F.try_variant_get("factor", "$.id", "string")).alias("n")))
    judged = (latest_per_day(accounts).where("status = 'ACTIVE' and profile_login is not null").withColumn("_day", F.to_date("upload_timestamp"))
              .join(lists.select("tenancy", day).distinct(), ["tenancy", "_day"], "left_semi")
              .join(active, ["tenancy", "_day", "id"], "left"))
    n = F.coalesce("n", F.lit(0))
    return result(judged, "IM03", F.col("profile_login"), passed(n > 0),
                  F.when(n > 0, F.concat(n.cast("string"), F.lit(" active sign-in factors"))).otherwise("No active sign-in factor"))


def _enabled(users: DataFrame) -> DataFrame:
    return users.filter(F.col("account_enabled").eqNullSafe(True)
                        & F.col("user_principal_name").isNotNull())


def im01_entra_active(users_with_login: DataFrame) -> DataFrame:
    """Every enabled directory account is new or signed in within 90 days."""
    return _new_or_recent(_enabled(users_with_login), "IM01", "user_principal_name",
                          "created_date_time", "last_login_date_time", ACTIVE_DAYS,
                          "Last sign-in ")


def im02_entra_password_age(users: DataFrame) -> DataFrame:
    """Every enabled directory account's password is under a year old."""
    return _new_or_recent(_enabled(latest_per_day(users)), "IM02", "user_principal_name",
                          "created_date_time", "last_password_change_date_time",
                          PASSWORD_DAYS, "Password changed ")
