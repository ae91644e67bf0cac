"""The directory audit-event history as a Structured Streaming job.

Landed pages are read as a stream of Parquet files.  Audit records are parsed
exactly as in the batch normaliser, given an event-time watermark of 30 days,
de-duplicated on (tenancy, event id) within it and appended to the audit history,
the same append-only store that the daily run keeps.  The checkpoint makes a restart
resume where the last run stopped; ``availableNow`` processes what has landed and then
stops, so the job runs on the daily schedule like the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.operators.history import AUDIT_COLUMNS, AUDIT_DDL
from bulwark.operators.landed import audit_log_records
from bulwark.sources.schemas import schema_of
from bulwark.sources.stores import file_system, publish_append, read_history

LATENESS = "30 days"
STREAM_COLUMNS = ("tenancy", "id", "activity_display_name", "activity_date_time",
                  "user_principal_name", "initiated_by", "upload_timestamp")


def _page_stream(spark: SparkSession, pages_path: str) -> DataFrame:
    """Landed pages as a file stream: a folder of Parquet files, or one file."""
    reader = spark.readStream.schema(schema_of("landed_pages"))
    fs, path = file_system(spark, pages_path)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(pages_path)


def audit_event_stream(spark: SparkSession, pages_path: str) -> DataFrame:
    """Streaming DataFrame of de-duplicated audit events from landed pages."""
    pages = _page_stream(spark, pages_path)
    events = audit_log_records(pages, distinct_pages=False)
    # Watermarks need a zoned timestamp; the event time is UTC wall clock.  An
    # event dated after its upload counts by the upload, so that a wrong clock
    # cannot push the watermark past later events.
    timed = (events.filter(F.col("activity_date_time").isNotNull())
             .withColumn("_event_time", F.least("activity_date_time", "upload_timestamp").cast("timestamp")))
    return (timed.withWatermark("_event_time", LATENESS)
            .dropDuplicatesWithinWatermark(["tenancy", "id"])
            .select(*STREAM_COLUMNS))


def append_new_events(history_path: str, events: DataFrame) -> None:
    """Append the events that the audit history lacks, as one increment.

    A micro-batch that is repeated after a stop finds its events stored already and adds
    nothing.  Only stored events as late as the earliest new one are read.
    """
    events = events.persist()
    try:
        stored = read_history(events.sparkSession, history_path, AUDIT_DDL)
        since = events.agg(F.min("activity_date_time")).first()[0]
        known = stored.where(F.col("activity_date_time") >= F.lit(since)).select("tenancy", "id")
        publish_append(events.sparkSession, history_path,
                       events.join(known, ["tenancy", "id"], "left_anti").select(*AUDIT_COLUMNS))
    finally:
        events.unpersist()


def run_audit_history_stream(spark: SparkSession, pages_path: str, history_path: str,
                             checkpoint_path: str) -> DataFrame:
    """Run the stream over everything landed so far, then return the history table."""
    query = (audit_event_stream(spark, pages_path).writeStream
             .foreachBatch(lambda events, _: append_new_events(history_path, events))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_history(spark, history_path, AUDIT_DDL).select(*STREAM_COLUMNS)
