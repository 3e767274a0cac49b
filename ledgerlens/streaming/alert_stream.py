"""Structured Streaming consumers of delivery batches.

* History, rejects and metric points: stateless per record, written by the
  checkpointed Parquet file sink, which commits each micro-batch exactly once,
  so a restart from the checkpoint neither loses nor repeats rows.
* Alarm windows: batches may arrive in any order, and no accepted record may be
  dropped as late, so the stream keeps no watermark.  Each micro-batch adds its
  sums to the latest totals of the days it touches and stores the result under
  its batch id (a replayed batch replaces its own).  It reads nothing but those
  totals, a day's number of windows at most.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.json_values import utc_date
from ledgerlens.operators import alarms
from ledgerlens.operators import alerts as alert_ops
from ledgerlens.plans.handler import HISTORY_COLUMNS, HISTORY_SCHEMA
from ledgerlens.sources import lake

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("point_date", T.DateType()),
    ]
)
TOTAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("points", T.LongType()),
        T.StructField("issues_sum", T.DoubleType()),
        T.StructField("window_date", T.DateType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
ALARM_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("points", T.LongType()),
        T.StructField("issues_sum", T.DoubleType()),
        T.StructField("alarm", T.BooleanType()),
        T.StructField("window_date", T.DateType()),
    ]
)


@dataclass(frozen=True)
class StreamTables:
    """Output and checkpoint folders of the alert stream consumers."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def envelope_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Delivery batches as a stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_end(query) -> None:
    """Wait until a stream has ended, and fail if it did."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def _file_sink(df: DataFrame, path: str, checkpoint: str, partitions: tuple[str, ...], name: str):
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partitions)
        .trigger(availableNow=True)
        .start(path)
    )


def stream_history(stream: DataFrame, out: StreamTables) -> None:
    """Append handled alerts to the history (by handling day) and rejects to their own table."""
    parsed = alert_ops.parse_alerts(stream)
    history = alert_ops.history(parsed).withColumn("handled_date", utc_date(F.col("handled_at")))
    rejects = alert_ops.rejected_alerts(stream)
    q1 = _file_sink(history, out.path("history"), out.checkpoint("history"), ("handled_date",), "alert_history")
    run_to_end(q1)
    q2 = _file_sink(rejects, out.path("rejects"), out.checkpoint("rejects"), (), "alert_rejects")
    run_to_end(q2)


def read_history(spark: SparkSession, out: StreamTables) -> DataFrame:
    return lake.read_partitioned(spark, out.path("history"), HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def stream_metric_points(stream: DataFrame, out: StreamTables) -> None:
    """Emit one IssuesCount point per accepted alert, continuously."""
    points = alert_ops.metric_points(alert_ops.parse_alerts(stream)).withColumn("point_date", utc_date(F.col("ts")))
    run_to_end(_file_sink(points, out.path("metric_points"), out.checkpoint("metric_points"), ("point_date",), "alert_metrics"))


def read_metric_points(spark: SparkSession, out: StreamTables) -> DataFrame:
    return lake.read_partitioned(spark, out.path("metric_points"), METRIC_SCHEMA).drop("point_date")


def _alarm_batch(out: StreamTables):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = alert_ops.metric_points(alert_ops.parse_alerts(batch))
        partial = (
            alarms.alarm_windows(points)
            .select(
                "window_start",
                "window_end",
                "points",
                "issues_sum",
                utc_date(F.col("window_start")).alias("window_date"),
                F.lit(batch_id).cast("bigint").alias("micro_batch"),
            )
            .persist()
        )
        try:
            touched = [r.window_date for r in partial.select("window_date").distinct().collect()]
            if not touched:
                return
            # Every micro-batch stores the day's totals up to and including itself.  A
            # replayed one starts from the same earlier totals and replaces its own.
            earlier = lake.read_days(spark, out.path("totals"), TOTAL_SCHEMA, "window_date", touched).where(
                F.col("micro_batch") < batch_id
            )
            latest = {r[0]: r[1] for r in earlier.groupBy("window_date").agg(F.max("micro_batch")).collect()}
            of_latest = [(F.col("window_date") == day) & (F.col("micro_batch") == last) for day, last in latest.items()]
            before = earlier.where(reduce(or_, of_latest, F.lit(False)))
            summed = (
                partial.unionByName(before.withColumn("micro_batch", F.lit(batch_id).cast("bigint")))
                .groupBy("window_start", "window_end", "window_date", "micro_batch")
                .agg(F.sum("points").cast("bigint").alias("points"), F.sum("issues_sum").alias("issues_sum"))
            )
            lake.overwrite_partitions(summed, out.path("totals"), ("window_date", "micro_batch"))
        finally:
            partial.unpersist()
        totals = lake.read_days(spark, out.path("totals"), TOTAL_SCHEMA, "window_date", touched).where(
            F.col("micro_batch") == batch_id
        )
        alarm_rows = totals.select(
            "window_start",
            "window_end",
            "points",
            "issues_sum",
            (F.col("issues_sum") > F.lit(alarms.THRESHOLD)).alias("alarm"),
            "window_date",
        )
        lake.overwrite_partitions(alarm_rows, out.path("alarms"), ("window_date",))

    return process


def stream_alarm_windows(stream: DataFrame, out: StreamTables) -> None:
    """Evaluate the five-minute alarm as batches arrive; alarm rows go to their own table."""
    query = (
        stream.writeStream.queryName("alarm_windows")
        .option("checkpointLocation", out.checkpoint("alarms"))
        .foreachBatch(_alarm_batch(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_alarms(spark: SparkSession, out: StreamTables) -> DataFrame:
    return lake.read_partitioned(spark, out.path("alarms"), ALARM_SCHEMA).select(*alarms.WINDOW_COLUMNS)
