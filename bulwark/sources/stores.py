"""Append-only Parquet stores and per-tenant snapshots on shared storage.

There is no table format with transactions here, so a history store is a
folder of increments.  Each increment is written to a folder of its own and
becomes visible by one marker file, created after all its data is in place.
Readers skip folders without the marker: a stop at any point leaves the store
as it was, and a rerun computes the same increment again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INCREMENT = "increment"  # folder prefix of one increment
COMPLETE = "_complete"   # marker file of a readable one
FOLDERS_DDL = "tenant STRING, folder STRING"


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_data_files(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    fs, p = file_system(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        rel = name[len(p.toString()):]
        if name.endswith(".parquet") and "/_" not in rel and "/." not in rel:
            return True
    return False


def conform(df: DataFrame, schema: StructType, keep_others: bool) -> DataFrame:
    """The columns of ``schema`` (null where ``df`` lacks them), then the others if wanted."""
    own = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
           for f in schema.fields]
    others = [c for c in df.columns if c not in schema.fieldNames()] if keep_others else []
    return df.select(*own, *others)


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table; one never written reads as typed and empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_history(spark: SparkSession, store: str, schema: StructType | str,
                 merge_schema: bool = False) -> DataFrame:
    """All complete increments of an append-only store, typed even when there is none.

    With ``merge_schema``, columns that later increments added follow those
    of ``schema``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fs, root = file_system(spark, store)
    folders = [str(s.getPath()) for s in fs.listStatus(root)] if fs.exists(root) else []
    complete = [f for f in folders if f"/{INCREMENT}=" in f and path_exists(spark, f"{f}/{COMPLETE}")]
    if not complete:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", store)
    if merge_schema:
        found = reader.option("mergeSchema", "true").parquet(*complete).drop(INCREMENT)
        return conform(found, schema, True)
    return reader.schema(schema).parquet(*complete).select(*schema.fieldNames())


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Later stages then start from a stored table: their plans stay small, a
    lost executor recomputes nothing upstream, and the data is computed once.
    """
    from bulwark.session import new_run_dir

    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return read_store(spark, path, df.schema).select(*df.columns)


def materialize_by(spark: SparkSession, df: DataFrame, name: str, folders: Mapping[str, Column]) -> DataFrame:
    """Like ``materialize``, with one folder for each value of the columns ``folders``.

    Those columns exist only as folder names, so all columns of ``df`` come
    back exactly as they were.
    """
    from bulwark.session import new_run_dir

    path = new_run_dir(spark, name)
    df.withColumns(dict(folders)).write.partitionBy(*folders).parquet(path)
    return read_store(spark, path, df.schema)


def publish_append(spark: SparkSession, store: str, increment: DataFrame,
                   partition_by: Sequence[str] = ()) -> int:
    """Add ``increment`` to the history ``store`` in one step; return its row count."""
    folder = f"{store}/{INCREMENT}={os.urandom(8).hex()}"
    increment.write.partitionBy(*partition_by).parquet(folder)
    rows = read_store(spark, folder, increment.schema).count()
    if rows:
        fs, marker = file_system(spark, f"{folder}/{COMPLETE}")
        fs.create(marker).close()
    else:
        remove_own_folder(spark, folder)
    return rows


def partition_folder(spark: SparkSession, column: str, value: str | None) -> str:
    """The name that Spark's writer gives the folder of one partition value."""
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.getPartitionPathString(column, value)


def _current_folders(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """Number of the newest complete replacement, and each tenant's folder as of it."""
    fs, root = file_system(spark, store)
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)), reverse=True) if fs.exists(root) else []
    for name in names:
        if name.startswith(f"{INCREMENT}=") and path_exists(spark, f"{store}/{name}/{COMPLETE}"):
            listed = spark.read.schema(FOLDERS_DDL).parquet(f"{store}-folders/{name}").collect()
            return int(name.removeprefix(f"{INCREMENT}=").split("-")[0]), {r["tenant"]: r["folder"] for r in listed}
    return 0, {}


def replace_tenants(spark: SparkSession, store: str, batch: DataFrame, emptied: Iterable[str] = ()) -> None:
    """Replace the stored rows of every tenant in ``batch``, and remove those of ``emptied``, in one step.

    New rows get a folder of their own, and a list beside the store names the
    folder that now holds each tenant; other tenants' rows are not copied.  One marker
    file makes the list count, so readers see all of the replacement or nothing.
    Replaced folders stay, for readers that still use them.  Only one replacement may run
    at a time.
    """
    number, folders = _current_folders(spark, store)
    name = f"{INCREMENT}={number + 1:012d}-{os.urandom(4).hex()}"
    batch.write.partitionBy("tenancy").parquet(f"{store}/{name}")
    fs, written = file_system(spark, f"{store}/{name}")
    tenants = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory()]
    gone = {partition_folder(spark, "tenancy", t) for t in emptied}
    folders = {t: f for t, f in folders.items() if t not in gone} | {t: f"{name}/{t}" for t in tenants}
    spark.createDataFrame(list(folders.items()), FOLDERS_DDL).coalesce(1).write.parquet(f"{store}-folders/{name}")
    fs.create(file_system(spark, f"{store}/{name}/{COMPLETE}")[1]).close()


def read_tenants(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The current rows of all tenants in a store kept by ``replace_tenants``."""
    folders = _current_folders(spark, store)[1].values()
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", store)
    return reader.parquet(*[f"{store}/{f}" for f in folders]).select(*schema.fieldNames())
