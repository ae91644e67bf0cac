"""US01/US02 (awareness training) and US03 (phishing resilience)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.columns import day_age, iso_date, iso_seconds
from bulwark.functions.frames import latest_per_day
from bulwark.operators.controls import passed, result

TRAINING_DAYS = 365
PHISHING_DAYS = 30


def _accounts_with_last_pass(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Active accounts with their latest passed training of the same day.

    Training is pooled across tenants.  Passes are reduced to one row per
    (day, email) before the join.
    """
    day = F.to_date("upload_timestamp").alias("_day")
    u = (latest_per_day(users)
         .filter((F.col("status") == "ACTIVE") & F.col("profile_login").isNotNull())
         .withColumn("_day", day))
    passes = (latest_per_day(enrollments).filter(F.col("status") == "Passed")
              .groupBy(day, F.col("user_email").alias("profile_login"))
              .agg(F.max("completion_date").alias("last_pass")))
    return u.join(passes, ["_day", "profile_login"], "left")


def us01_training_recent(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Every active account passed awareness training within the last year."""
    j = _accounts_with_last_pass(users, enrollments)
    recent = day_age("last_pass") < TRAINING_DAYS
    detail = (F.when(F.col("last_pass").isNull(), F.lit("Training never passed"))
              .when(recent, F.concat(F.lit("Training recent, passed "), iso_date("last_pass")))
              .otherwise(F.concat(F.lit("Training stale, last passed "),
                                  iso_date("last_pass"))))
    return result(j, "US01", F.col("profile_login"), passed(recent), detail)


def us02_training_ever(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Every active account passed awareness training at least once."""
    j = _accounts_with_last_pass(users, enrollments)
    ever = F.col("last_pass").isNotNull()
    detail = (F.when(ever, F.concat(F.lit("Training passed "), iso_date("last_pass")))
              .otherwise(F.lit("Training never passed")))
    return result(j, "US02", F.col("profile_login"), passed(ever), detail)


def us03_phishing_resilience(recipients: DataFrame) -> DataFrame:
    """Share of the last 30 days' simulated phishing emails a recipient did not click."""
    r = latest_per_day(recipients).filter(
        F.col("user_email").isNotNull() & F.col("delivered_at").isNotNull()
        & (day_age("delivered_at") <= PHISHING_DAYS))
    g = (r.groupBy("tenancy", "user_email", "upload_timestamp")
          .agg(F.count(F.lit(1)).alias("delivered"),
               F.count("clicked_at").alias("clicked"),
               F.max("clicked_at").alias("last_click")))
    compliance = F.lit(1.0) - F.col("clicked") / F.col("delivered")
    detail = F.concat(
        F.lit("Clicked "), F.col("clicked").cast("string"), F.lit(" of "),
        F.col("delivered").cast("string"), F.lit(" simulated phishing emails"),
        F.coalesce(F.concat(F.lit(", last click "), iso_seconds("last_click")), F.lit("")))
    return result(g, "US03", F.col("user_email"), compliance, detail)
