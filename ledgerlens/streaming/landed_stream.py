"""Keeping the silver table current while JSON-lines files land.

A day's files may arrive in any order, days apart, and after the day was loaded.  Each
micro-batch stores its own latest version of every event, by ingest day and micro-batch.
For the days that it touches, the latest versions of all micro-batches then compete as if
the day had landed at once, and the result replaces the day's silver rows and issues.  So
a late file can replace a row that lies under another system or event day, and nothing is
ever too late.

Everything a micro-batch writes is named by its days and its number.  One that is
replayed after a stop replaces what it wrote before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import clean, rules as rule_ops
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.session import run_instant
from ledgerlens.sources import lake, raw

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
BATCH_PARTITIONS = ("ingest_date", "micro_batch")


def _load(paths: LakePaths, rules: list[rule_ops.Rule] | None, run_ts: datetime | str | None):
    reports = f"{paths.root}/latest_reports"

    def load(batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, run_instant(run_ts)
        number = F.lit(batch_id).cast("bigint").alias("micro_batch")
        typed = raw.typed_lines(raw.numbered_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = sorted(row[0] for row in typed.select("ingest_date").distinct().collect())
            malformed = typed.where(F.col("kind") == raw.MALFORMED).select(*raw.QUARANTINE_COLUMNS, number)
            lake.overwrite_partitions(malformed, paths.quarantine, BATCH_PARTITIONS)
            latest = clean.keep_latest(typed.where(F.col("kind") == raw.RECORD)).select(*raw.RECORD_COLUMNS, number)
            lake.overwrite_partitions(latest, reports, BATCH_PARTITIONS)
        finally:
            typed.unpersist()
        # Later micro-batches can't be there yet, unless the checkpoint was put back to an earlier state.
        stored = lake.read_days(spark, reports, REPORT_SCHEMA, "ingest_date", days).where(F.col("micro_batch") <= batch_id)
        cleaned = clean.clean_events(stored, now).persist(StorageLevel.MEMORY_AND_DISK)
        of_days = F.col("ingest_date").isin(days)
        try:
            lake.merge_silver(cleaned, paths.silver, of_days)
            lake.store_issues(rule_ops.find_issues(cleaned, rules, now), paths.issues, of_days)
        finally:
            cleaned.unpersist()

    return load


def stream_landed_ingest(
    lines: DataFrame,
    paths: LakePaths,
    rules: list[rule_ops.Rule] | None = None,
    run_ts: datetime | str | None = None,
    available_now: bool = True,
) -> None:
    """Load the landed files of the stream ``lines`` into the lake under ``paths``.

    Ends once all files present are loaded, or runs on with ``available_now=False``.  The
    checkpoint lies beside the tables; starting again goes on after the last finished
    micro-batch.  ``processed_at`` is the time of the micro-batch, or ``run_ts``.
    """
    writer = (
        lines.writeStream.queryName("landed_ingest")
        .option("checkpointLocation", f"{paths.root}/_checkpoints/landed_ingest")
        .foreachBatch(_load(paths, rules, run_ts))
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def read_quarantine(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Malformed lines of all micro-batches."""
    schema = T.StructType([*lake.QUARANTINE_SCHEMA.fields, T.StructField("micro_batch", T.LongType())])
    return lake.read_partitioned(spark, paths.quarantine, schema).select(*raw.QUARANTINE_COLUMNS)
