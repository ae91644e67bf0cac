"""The posture chain over one folder of landed tables.

``Landing`` exposes the normalised source tables; ``PostureRun`` composes
controls, enrichment, history, marts and scores on top.  Intermediate
results with several consumers (the combined control results and the
enriched results) are written once per run to the shared work folder and
read back, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulwark.functions.frames import dedupe
from bulwark.operators import catalogue, enrich, history, landed, marts, normalise, scoring
from bulwark.operators.controls import identity, network, operations, training, vulnerability
from bulwark.plans.parallel import run_concurrently
from bulwark.sources.schemas import COPY_KEYS
from bulwark.sources.stores import materialize
from bulwark.sources.tables import Tables
from bulwark.sources.uploads import take_uploads

DEFAULT_AS_OF = dt.date(2024, 5, 17)


class Landing:
    """Normalised views of the landed tables of one folder.

    ``stored`` supplies already normalised tables by attribute name (for
    example, ones the daily run wrote and read back); the rest are derived
    from the landed tables on first use.
    """

    def __init__(self, tables: Tables, stored: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.__dict__.update(stored or {})

    @cached_property
    def okta_users(self) -> DataFrame:
        return normalise.ingest_okta_users(self.tables["okta_users"])

    @cached_property
    def okta_accounts(self) -> DataFrame:
        """Identity-provider accounts as landed: controls name them by their stored login."""
        return dedupe(self.tables["okta_users"], COPY_KEYS["okta_users"])

    @cached_property
    def okta_devices(self) -> DataFrame:
        return normalise.ingest_okta_devices(self.tables["okta_devices"])

    @cached_property
    def okta_device_users(self) -> DataFrame:
        return normalise.ingest_okta_device_users(self.tables["okta_devices"])

    @cached_property
    def cs_hosts(self) -> DataFrame:
        return normalise.ingest_cs_hosts(self.tables["cs_hosts"])

    @cached_property
    def cs_vulnerabilities(self) -> DataFrame:
        return normalise.ingest_cs_vulnerabilities(self.tables["cs_findings"])

    @cached_property
    def cs_remediation(self) -> DataFrame:
        return normalise.ingest_cs_remediation(self.tables["cs_findings"])

    @cached_property
    def cs_open_findings(self) -> DataFrame:
        return normalise.open_findings_with_actions(self.tables["cs_findings"])

    @cached_property
    def training_enrollments(self) -> DataFrame:
        return normalise.ingest_training_enrollments(self.tables["training_enrollments"])

    @cached_property
    def phish_recipients(self) -> DataFrame:
        return normalise.ingest_phish_recipients(self.tables["phish_recipients"])

    @cached_property
    def domain_scan_results(self) -> DataFrame:
        return normalise.ingest_domain_scan_results(self.tables["domain_probes"])

    @cached_property
    def entra_users(self) -> DataFrame:
        return landed.ingest_entra_users(self.tables["landed_pages"])

    @cached_property
    def entra_signins(self) -> DataFrame:
        return landed.ingest_entra_signins(self.tables["landed_pages"])

    @cached_property
    def audit_logs(self) -> DataFrame:
        return landed.ingest_audit_logs(self.tables["landed_pages"])

    @cached_property
    def tenable_assets(self) -> DataFrame:
        return landed.ingest_tenable_assets(self.tables["landed_pages"])

    @cached_property
    def tenable_vulns(self) -> DataFrame:
        return landed.ingest_tenable_vulns(self.tables["landed_pages"])


# Normalised tables of ``Landing``, by attribute name.
LANDING_TABLES = (
    "okta_users", "okta_devices", "okta_device_users", "cs_hosts", "cs_vulnerabilities",
    "cs_remediation", "cs_open_findings", "training_enrollments", "phish_recipients", "domain_scan_results",
    "entra_users", "entra_signins", "audit_logs", "tenable_assets", "tenable_vulns",
)

# The landed table of each normalised one, and the source of its pages if it is made from pages.
LANDED_FROM = {
    "okta_users": ("okta_users", None), "okta_devices": ("okta_devices", None),
    "okta_device_users": ("okta_devices", None), "cs_hosts": ("cs_hosts", None),
    "cs_vulnerabilities": ("cs_findings", None), "cs_remediation": ("cs_findings", None),
    "cs_open_findings": ("cs_findings", None),
    "training_enrollments": ("training_enrollments", None),
    "phish_recipients": ("phish_recipients", None), "domain_scan_results": ("domain_probes", None),
    "entra_users": ("landed_pages", "entra_users"), "entra_signins": ("landed_pages", "entra_signins"),
    "audit_logs": ("landed_pages", "entra_audit_logs"),
    "tenable_assets": ("landed_pages", "tenable_assets"), "tenable_vulns": ("landed_pages", "tenable_vulns"),
}


def ingest_new_uploads(tables: Tables, name: str, store: str) -> DataFrame:
    """Normalise the uploads that ``store`` lacks and return the whole stored table ``name``."""
    table, source = LANDED_FROM[name]
    landed = tables[table] if source is None else tables[table].where(F.col("source") == source)
    return take_uploads(tables.spark, store, landed, lambda fresh: getattr(
        Landing(Tables(tables.spark, None, {table: fresh})), name))


# Control registry: result name -> function of the normalised inputs.  New
# controls join the combined results by being added here.
CONTROLS = {
    "im01_okta_active": lambda n: identity.im01_okta_active(n.okta_accounts),
    "im01_entra_active": lambda n: identity.im01_entra_active(
        identity.entra_last_login(n.entra_users, n.entra_signins)),
    "im02_okta_password_age": lambda n: identity.im02_okta_password_age(n.okta_accounts),
    "im02_entra_password_age": lambda n: identity.im02_entra_password_age(n.entra_users),
    "sensor_hosts_seen": lambda n: operations.sensor_hosts_seen(n.cs_hosts),
    "scanner_assets_seen": lambda n: operations.scanner_assets_seen(n.tenable_assets),
    "devices_managed": lambda n: operations.devices_managed(
        n.okta_devices, n.okta_device_users, n.okta_accounts),
    "us01_training_recent": lambda n: training.us01_training_recent(
        n.okta_accounts, n.training_enrollments),
    "us02_training_ever": lambda n: training.us02_training_ever(
        n.okta_accounts, n.training_enrollments),
    "us03_phishing_resilience": lambda n: training.us03_phishing_resilience(n.phish_recipients),
    "ns01_insecure_ports": lambda n: network.ns01_insecure_ports(n.domain_scan_results),
    "ns02_valid_tls": lambda n: network.ns02_valid_tls(n.domain_scan_results),
    "vm_host_controls_cs": lambda n: vulnerability.vm_host_controls_cs(
        n.cs_hosts, n.cs_open_findings),
    "vm_host_controls_tenable": lambda n: vulnerability.vm_host_controls_tenable(
        n.tenable_assets, n.tenable_vulns),
}


class PostureRun:
    """Every stage of the posture chain for one folder and run date."""

    def __init__(self, tables: Tables, as_of: dt.date = DEFAULT_AS_OF,
                 landing: Landing | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.as_of = as_of
        self.landing = landing or Landing(tables)

    def control(self, name: str) -> DataFrame:
        return CONTROLS[name](self.landing)

    def combined_plan(self) -> DataFrame:
        """The bag union of every control's results, not yet computed.

        Controls are built concurrently: building one runs the size checks
        of its snapshots, and those small jobs overlap.
        """
        for name in (*LANDING_TABLES, "okta_accounts"):
            getattr(self.landing, name)
        frames = run_concurrently({name: (lambda fn=fn: fn(self.landing))
                                   for name, fn in CONTROLS.items()})
        return enrich.combine_results([frames[name] for name in CONTROLS])

    @cached_property
    def combined(self) -> DataFrame:
        return materialize(self.spark, self.combined_plan(), "results")

    @cached_property
    def catalogue(self) -> DataFrame:
        return catalogue.metric_library_stamp(self.tables["metric_library"], self.as_of)

    @cached_property
    def register(self) -> DataFrame:
        return catalogue.asset_register_clean(self.tables["asset_register"])

    @cached_property
    def exceptions(self) -> DataFrame:
        return catalogue.exception_register(self.tables["control_exceptions"])

    @cached_property
    def mapping(self) -> DataFrame:
        return catalogue.framework_mapping(self.tables["metric_library"],
                                           self.tables["framework_controls"], self.as_of)

    @cached_property
    def attributed_with_register(self) -> DataFrame:
        return enrich.attribute_with_register(self.combined, self.catalogue, self.register)

    @cached_property
    def attributed(self) -> DataFrame:
        return self.attributed_with_register.drop("_registered_resource")

    def excepted_plan(self) -> DataFrame:
        return enrich.apply_exceptions(self.attributed, self.exceptions)

    @cached_property
    def excepted(self) -> DataFrame:
        return materialize(self.spark, self.excepted_plan(), "enriched")

    @cached_property
    def summary(self) -> DataFrame:
        return history.summary_history(self.excepted)

    @cached_property
    def slices(self) -> DataFrame:
        return history.date_slices(self.summary, self.as_of)

    @cached_property
    def library_history(self) -> DataFrame:
        """Catalogue snapshots as if each run date had appended the catalogue in turn."""
        library = self.tables["metric_library"]
        stamped = catalogue.metric_library_stamp(library, self.as_of)
        return history.library_snapshots_for_dates(stamped, self.combined)

    @cached_property
    def mart_summary(self) -> DataFrame:
        return marts.mart_summary(self.summary, self.slices)

    @cached_property
    def mart_metric_library(self) -> DataFrame:
        return marts.mart_metric_library(self.library_history, self.slices, self.catalogue)

    @cached_property
    def mart_detail(self) -> DataFrame:
        return marts.mart_detail(self.excepted)

    def score_overview(self, filters=None, metric_id=None) -> DataFrame:
        return scoring.score_overview(self.mart_summary, self.mart_metric_library, self.mapping,
                                      filters, metric_id)

    def stamp_upload_dates(self, df: DataFrame) -> DataFrame:
        return df.withColumn("upload_date", F.to_date("upload_timestamp"))
