"""Streaming queries: the alert stream consumers run to completion over a
dataset folder's delivery batches, their output tables read back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.incidents import QUIET
from ledgerlens.plans import tables
from ledgerlens.session import scratch_folder
from ledgerlens.streaming import alert_stream, incident_stream


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery-batch table as a file stream.

    A file stream watches a folder or a glob; a glob that matches exactly the
    table's file (its last letter in brackets) turns the table into the
    stream's landing area without copying it.
    """
    path = tables.table_path(data_dir, tables.ENVELOPES)
    stem = path[: -len(".parquet")]
    source = f"{stem[:-1]}[{stem[-1]}].parquet"
    schema = spark.read.parquet(path).schema
    return alert_stream.envelope_stream(spark, source, schema)


def stream_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of handled alerts, written by a checkpointed stream."""
    out = alert_stream.StreamTables(scratch_folder(spark, "stream-history"))
    alert_stream.stream_history(_stream(spark, data_dir), out)
    return alert_stream.read_history(spark, out)


def stream_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """IssuesCount metric points emitted by a checkpointed stream."""
    out = alert_stream.StreamTables(scratch_folder(spark, "stream-metrics"))
    alert_stream.stream_metric_points(_stream(spark, data_dir), out)
    return alert_stream.read_metric_points(spark, out)


def stream_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute alarm windows evaluated on the alert stream."""
    out = alert_stream.StreamTables(scratch_folder(spark, "stream-alarms"))
    alert_stream.stream_alarm_windows(_stream(spark, data_dir), out)
    return alert_stream.read_alarms(spark, out)


def stream_alert_incidents(spark: SparkSession, data_dir: str, quiet: timedelta = QUIET) -> DataFrame:
    """Incidents of repeated alerts, which end after a quiet time, kept current on the alert stream."""
    out = alert_stream.StreamTables(scratch_folder(spark, "stream-incidents"))
    incident_stream.stream_incidents(_stream(spark, data_dir), out, quiet)
    return incident_stream.read_incidents(spark, out, quiet)
