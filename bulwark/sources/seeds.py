"""Hand-kept register files: CSV with a header, quoted commas, any-case booleans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Typed seed schemas: booleans are parsed from True/true/False/false; an
# empty field is NULL.
SEED_DDL = {
    "metric_library": (
        "metric_id STRING, title STRING, description STRING, slo_limit STRING, "
        "slo_target STRING, weight STRING, in_production BOOLEAN, in_executive BOOLEAN, "
        "in_management BOOLEAN, resource_type STRING, framework STRING"),
    "asset_register": (
        "resource_type STRING, resource STRING, business_unit STRING, team STRING, "
        "location STRING, owner STRING, active STRING"),
    "control_exceptions": (
        "metric_id STRING, resource STRING, expiry_date DATE, reason STRING, approved_by STRING"),
    "framework_controls": (
        "id STRING, _framework_ref STRING, framework STRING, domain STRING, sub_domain STRING, "
        "control STRING"),
}


def load_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one seed file (or folder of part files) with its declared schema."""
    return (spark.read.schema(StructType.fromDDL(SEED_DDL[name]))
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write a register as a folder of CSV files that ``load_seed_csv`` reads back unchanged."""
    (df.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
