"""What each patch would mend, for the team that has to install it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.operators.catalogue import asset_register_clean
from bulwark.operators.marts import remediation_hint
from bulwark.operators.normalise import ingest_cs_hosts, open_findings_with_patches
from bulwark.sources.sinks import latest_batches

UNOWNED = "undefined"


def patch_plan(findings: DataFrame, hosts: DataFrame, register: DataFrame) -> DataFrame:
    """Per owning team and patch, the hosts and open findings that the patch would mend.

    Findings are counted per host and patch before they meet hosts and owners, so
    a host with very many findings is a few rows by then.  A finding with
    several patches counts once under each.  Hosts without a known owner are
    ``undefined``.
    """
    open_now = open_findings_with_patches(latest_batches(findings), remediation_hint)
    per_host = (open_now.select("*", F.explode("patches").alias("patch")).groupBy("tenancy", "patch", "agent_id").agg(
        F.count("id").alias("findings"), F.count_if("has_exploit").alias("exploitable"),
        F.count_if("is_cisa_kev").alias("known_exploited"), F.min("published_on").alias("oldest_published")))

    serials = ingest_cs_hosts(latest_batches(hosts)).select(
        "tenancy", F.col("device_id").alias("agent_id"), F.upper("serial_number").alias("resource"))
    systems = asset_register_clean(register).where("resource_type = 'system'").select("resource", "business_unit", "team")
    owners = serials.join(systems, ["resource"]).drop("resource")

    owned = per_host.join(owners, ["tenancy", "agent_id"], "left")
    team = [F.coalesce(c, F.lit(UNOWNED)).alias(c) for c in ("business_unit", "team")]
    return (owned.groupBy("tenancy", *team, "patch").agg(
        F.count("agent_id").alias("hosts"), *[F.sum(c).alias(c) for c in ("findings", "exploitable", "known_exploited")],
        F.min("oldest_published").alias("oldest_published")))
