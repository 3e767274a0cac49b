"""Streaming consumers equal their batch forms and survive restarts from the checkpoint."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators import alarms, alerts
from ledgerlens.streaming import alert_stream


def landing(spark, small_dir, workdir, parts):
    """Copy the delivery batches into several files so the stream sees several micro-batches."""
    source = spark.read.parquet(os.path.join(small_dir, "alert_envelopes.parquet"))
    folder = f"{workdir}/landing"
    source.repartition(parts, "batch_id").write.parquet(folder)
    return source, folder


def equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_stream_equals_batch_and_restarts_cleanly(spark, small_dir, workdir):
    source, folder = landing(spark, small_dir, workdir, 4)
    out = alert_stream.StreamTables(f"{workdir}/out")
    stream = alert_stream.envelope_stream(spark, folder, source.schema, files_per_batch=1)
    alert_stream.stream_history(stream, out)
    expected = alerts.history(alerts.parse_alerts(source))
    assert equal(alert_stream.read_history(spark, out), expected)
    alert_stream.stream_history(alert_stream.envelope_stream(spark, folder, source.schema), out)
    assert equal(alert_stream.read_history(spark, out), expected)
    rejects = spark.read.parquet(out.path("rejects"))
    assert rejects.count() == alerts.rejected_alerts(source).count()


def test_metric_stream_equals_batch(spark, small_dir, workdir):
    source, folder = landing(spark, small_dir, workdir, 3)
    out = alert_stream.StreamTables(f"{workdir}/out")
    alert_stream.stream_metric_points(alert_stream.envelope_stream(spark, folder, source.schema, 1), out)
    assert equal(alert_stream.read_metric_points(spark, out), alerts.metric_points(alerts.parse_alerts(source)))


def test_alarm_stream_equals_batch_in_any_order(spark, small_dir, workdir):
    source, folder = landing(spark, small_dir, workdir, 5)
    out = alert_stream.StreamTables(f"{workdir}/out")
    alert_stream.stream_alarm_windows(alert_stream.envelope_stream(spark, folder, source.schema, 1), out)
    expected = alarms.alarm_windows(alerts.metric_points(alerts.parse_alerts(source)))
    got = alert_stream.read_alarms(spark, out)
    assert equal(got, expected)
    alert_stream.stream_alarm_windows(alert_stream.envelope_stream(spark, folder, source.schema, 1), out)
    assert equal(alert_stream.read_alarms(spark, out), expected)
    assert got.where(F.col("points") <= 0).count() == 0
