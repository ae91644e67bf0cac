"""Normalisers, registers and reports against their SQL statements."""

from __future__ import annotations

import os

import pytest
from bulwark.plans import queries
from tests.compare import duck
from tests.conftest import data_root

ORACLES = [
    "ingest_okta_users", "ingest_okta_devices", "ingest_okta_device_users", "ingest_cs_hosts",
    "ingest_cs_vulnerabilities", "ingest_cs_remediation", "ingest_domain_scan_results",
    "ingest_training_enrollments", "asset_register_clean", "exception_register",
    "metric_library_stamp", "framework_mapping",
    "ingest_entra_users", "ingest_entra_signins", "ingest_audit_logs",
    "ingest_tenable_assets", "ingest_tenable_vulns",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_keys_identify_rows(folder):
    """Key de-duplication relies on rows equal on their key columns being copies."""
    from bulwark.sources.schemas import COPY_KEYS

    root = os.path.join(data_root(), folder)
    for name, keys in COPY_KEYS.items():
        cols = ", ".join(keys)
        got = duck(root, f"SELECT (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS k, "
                         f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS r")
        assert got["k"][0] == got["r"][0], name
