"""NS01 (no plain HTTP without redirect) and NS02 (valid TLS certificate)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.frames import latest_per_day
from bulwark.operators.controls import result


def _tests_per_domain(scan_results: DataFrame) -> DataFrame:
    """One row per (tenancy, domain, upload) with each test's result as a column."""
    s = latest_per_day(scan_results).filter(F.col("domain").isNotNull())
    def pick(test: str):
        return F.max(F.when(F.col("test") == test, F.col("result")))

    return (s.groupBy("tenancy", "domain", "upload_timestamp")
             .agg(pick("port_80").alias("p80"), pick("redirect_80_to_443").alias("red"),
                  pick("port_443").alias("p443"),
                  pick("ssl_certificate_valid").alias("tls")))


def ns01_insecure_ports(scan_results: DataFrame) -> DataFrame:
    """A domain must not serve plain HTTP unless it redirects to HTTPS."""
    t = _tests_per_domain(scan_results)
    p80, red = F.col("p80"), F.col("red")
    redirecting = p80.eqNullSafe(True) & red.eqNullSafe(True)
    closed = p80.eqNullSafe(False)
    compliance = F.when(closed | redirecting, F.lit(1.0)).otherwise(F.lit(0.0))
    detail = (F.when(p80.isNull(), F.lit("Probe result unexpected"))
              .when(closed, F.lit("Port 80 closed"))
              .when(redirecting, F.lit("Port 80 redirecting to HTTPS"))
              .otherwise(F.lit("Port 80 open and not redirecting to HTTPS")))
    return result(t, "NS01", F.col("domain"), compliance, detail)


def ns02_valid_tls(scan_results: DataFrame) -> DataFrame:
    """Every domain that serves HTTPS presents a valid certificate."""
    t = _tests_per_domain(scan_results).filter(F.col("p443").eqNullSafe(True))
    tls = F.col("tls")
    compliance = F.when(tls.eqNullSafe(True), F.lit(1.0)).otherwise(F.lit(0.0))
    detail = (F.when(tls.isNull(), F.lit("Probe result unexpected"))
              .when(tls, F.lit("Certificate valid"))
              .otherwise(F.lit("Certificate invalid")))
    return result(t, "NS02", F.col("domain"), compliance, detail)
