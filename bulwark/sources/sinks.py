"""Sinks: dated batch archives, per-tenant snapshots and relational publishing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.functions.frames import join_bounded
from bulwark.sources.stores import file_system, partition_folder, path_exists, remove_own_folder, replace_tenants

BATCH_KEY = ("tenancy", "upload_timestamp")
ARCHIVE_DDL = "tenancy STRING, upload_timestamp TIMESTAMP_NTZ, path STRING, row_count BIGINT"
MOVES_DDL = f"{ARCHIVE_DDL}, source STRING"
MOVERS = 16  # batches whose files are moved side by side
ARCHIVE_FORMATS = {"parquet": "parquet", "jsonl": "json"}
NTZ_TEXT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


# Folder of one batch below the archive root; tokens are replaced per batch
# ($YYYY $MM $DD of the upload's UTC date, $TENANCY, $TAG) or per run ($UUID).
DEFAULT_ARCHIVE_TEMPLATE = "$TAG/$YYYY/$MM/$DD/$TENANCY"


def archive_batches(df: DataFrame, root: str, tag: str, fmt: str = "parquet",
                    template: str = DEFAULT_ARCHIVE_TEMPLATE, run: str | None = None) -> DataFrame:
    """Archive every (tenancy, upload) batch of ``df`` under its dated folder.

    ``template`` names the folder below ``root`` (see
    ``DEFAULT_ARCHIVE_TEMPLATE`` for its tokens); ``$UUID`` is one id for the
    whole call.  ``fmt`` is ``parquet`` or ``jsonl`` (one JSON object per line,
    timestamps as ISO-8601 text).

    Spark writes all batches in one job to a hidden folder, partitioned by
    batch; the finished files are then moved to the batches' folders.  Their
    names hold upload time and run, so that several uploads of a day stay apart
    and nothing archived earlier is touched.  Returns one row per batch with
    its folder and row count.

    A run with a name (``run``, letters and digits) can be repeated: the batches and their
    folders are listed before the first move, and a repeated run only moves the files
    that are still waiting.  The list stays in the run's hidden folder.
    """
    if fmt not in ARCHIVE_FORMATS:
        raise ValueError(f"unknown archive format {fmt!r}")
    spark, run_id = df.sparkSession, run or uuid.uuid4().hex
    root = root.rstrip("/")
    staged = f"{root}/_staged-{run_id}"
    listed = _listed_moves(spark, staged) or _stage_batches(
        df, root, staged, fmt, template.replace("$TAG", tag).replace("$UUID", run_id))
    moves = spark.read.schema(MOVES_DDL).parquet(listed).collect()
    with ThreadPoolExecutor(MOVERS) as pool:
        list(pool.map(lambda m: _move_files(spark, f"{staged}/{m['source']}", m["path"],
                                            f"{m['upload_timestamp']:%Y%m%dT%H%M%S%f}-{run_id}", fmt), moves))
    if run is None:
        remove_own_folder(spark, staged)
    return spark.createDataFrame([m[:4] for m in moves], ARCHIVE_DDL)


def _listed_moves(spark: SparkSession, staged: str) -> str | None:
    """The complete list of moves that an earlier attempt of the run left, if any."""
    fs, folder = file_system(spark, staged)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return next((f"{staged}/{n}" for n in names
                 if n.startswith("moves-") and path_exists(spark, f"{staged}/{n}/_SUCCESS")), None)


def _stage_batches(df: DataFrame, root: str, staged: str, fmt: str, template: str) -> str:
    """Write the batches to a new folder below ``staged``; return the stored list of where each has to go."""
    spark, attempt = df.sparkSession, uuid.uuid4().hex
    upload_text = F.date_format("upload_timestamp", "yyyyMMdd'T'HHmmssSSSSSS")
    (df.withColumns({"_tenant": F.col("tenancy"), "_upload": upload_text})
     .hint("rebalance", "_tenant", "_upload").write.option("timestampNTZFormat", NTZ_TEXT)
     .partitionBy("_tenant", "_upload").format(ARCHIVE_FORMATS[fmt]).save(f"{staged}/{attempt}"))
    written = (spark.read.schema("tenancy STRING, upload_timestamp TIMESTAMP_NTZ")
               .option("timestampNTZFormat", NTZ_TEXT).format(ARCHIVE_FORMATS[fmt]).load(f"{staged}/{attempt}"))
    moves = []
    for tenancy, upload, rows in written.groupBy(*BATCH_KEY).count().toLocalIterator():
        relative = (template.replace("$YYYY", f"{upload:%Y}").replace("$MM", f"{upload:%m}")
                    .replace("$DD", f"{upload:%d}").replace("$TENANCY", str(tenancy)))
        source = "/".join([attempt, partition_folder(spark, "_tenant", tenancy),
                           partition_folder(spark, "_upload", f"{upload:%Y%m%dT%H%M%S%f}")])
        moves.append((tenancy, upload, f"{root}/{relative.strip('/')}", rows, source))
    listed = f"{staged}/moves-{attempt}"
    spark.createDataFrame(moves, MOVES_DDL).coalesce(1).write.parquet(listed)
    return listed


def _move_files(spark: SparkSession, source: str, folder: str, name: str, ending: str) -> None:
    """Move the files still in ``source`` to ``folder``, with ``name`` before their own."""
    fs, target = file_system(spark, folder)
    fs.mkdirs(target)
    for status in fs.listStatus(file_system(spark, source)[1]):
        part = status.getPath().getName().removesuffix(f".{ARCHIVE_FORMATS[ending]}")
        moved = file_system(spark, f"{folder}/{name}-{part}.{ending}")[1]
        if not fs.rename(status.getPath(), moved):
            raise OSError(f"could not move {status.getPath()} to {moved}")


def latest_batches(df: DataFrame) -> DataFrame:
    """Each tenant's newest (tenancy, upload) batch."""
    marks = df.groupBy("tenancy").agg(F.max("upload_timestamp").alias("upload_timestamp"))
    return join_bounded(df, marks, list(BATCH_KEY), "left_semi")


def replace_tenant_snapshots(spark: SparkSession, store: str, batches: DataFrame,
                             empty_tenants: Iterable[str] = ()) -> None:
    """Replace each batch's tenant in a store of current snapshots (see ``replace_tenants``).

    Applying batches in upload order leaves each tenant with its newest batch
    only, so only the newest batch per tenant is written.  Tenants listed in
    ``empty_tenants`` had an empty batch and are emptied.
    """
    replace_tenants(spark, store, latest_batches(batches), empty_tenants)


def publish_jdbc(spark: SparkSession, batch: DataFrame, url: str, table: str, tenancy: str,
                 properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Publish one tenant's batch: delete its rows, then append in chunks.

    The delete runs as one statement over a driver-side connection; the
    append is Spark's JDBC writer with ``batchsize`` rows per insert batch.
    """
    props = dict(properties or {})
    jvm = spark._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        meta = conn.getMetaData()
        if meta.getTables(None, None, table.upper(), None).next() or \
                meta.getTables(None, None, table, None).next():
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE tenancy = ?")
            stmt.setString(1, tenancy)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()
    (batch.filter(F.col("tenancy") == tenancy).write.mode("append")
     .option("batchsize", str(batch_size))
     .option("createTableColumnTypes", "tenancy VARCHAR(128)")
     .jdbc(url, table, properties=props))


def _java_props(jvm, props: dict[str, str]):
    p = jvm.java.util.Properties()
    for k, v in props.items():
        p.setProperty(k, v)
    return p
