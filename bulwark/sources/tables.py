"""Reading landed tables and registers with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulwark.session import apply_settings
from bulwark.sources.schemas import REGISTER_TABLES, SOURCE_TABLES, schema_of
from bulwark.sources.stores import conform, path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    A source that was never landed resolves to a typed, empty table so the
    remaining controls still run.  The hand-kept control catalogue keeps columns
    that were added to it.
    """
    path = table_path(root, name)
    schema = schema_of(name)
    if not path_exists(spark, path):
        return empty_table(spark, name)
    if name == "metric_library":
        return conform(spark.read.parquet(path), schema, True)
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


class Tables:
    """The landed tables and registers of one folder, read lazily.

    ``overrides`` replaces individual tables, e.g. with empty ones for a
    blank run or with already normalised copies.  The session is switched to the
    settings the jobs need, such as UTC.
    """

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: dict[str, DataFrame] | None = None):
        apply_settings(spark)
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_TABLES and name not in REGISTER_TABLES:
                raise KeyError(name)
            if self.root is None:
                self._frames[name] = empty_table(self.spark, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @classmethod
    def blank(cls, spark: SparkSession, registers_root: str) -> "Tables":
        """Every source empty, registers and catalogue read from ``registers_root``."""
        frames = {name: empty_table(spark, name) for name in SOURCE_TABLES}
        return cls(spark, registers_root, frames)
