"""Alert incidents, kept current on the alert stream.

Batches may arrive in any order, and a late alert may extend an incident, join
two, or, as an earlier delivery of a known message, split one.  So the stream
stores what incidents need to know of each alert, by the alert's execution day.
Each micro-batch adds its own alerts under its batch id (a replayed one replaces
them) and works out the incidents of the days it touches again; other days are
neither read nor written.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import alerts as alert_ops
from ledgerlens.operators import incidents as incident_ops
from ledgerlens.sources import lake
from ledgerlens.streaming.alert_stream import StreamTables, run_to_end

GROUP_FIELDS = [T.StructField(name, T.StringType()) for name in incident_ops.GROUP]
FACT_SCHEMA = T.StructType(
    [
        *GROUP_FIELDS,
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("issues_count", T.LongType()),
        T.StructField("alerts", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
INCIDENT_SCHEMA = T.StructType(
    [
        *GROUP_FIELDS,
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("last_alert_at", T.TimestampType()),
        T.StructField("alerts", T.LongType()),
        T.StructField("peak_issues", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampType()), T.StructField("slot", T.IntegerType())])


def _day() -> Column:
    """The folder of an execution date; dates that are no calendar day share one."""
    written_out = F.col("execution_date").rlike("^[12][0-9]{3}-[0-9]{2}-[0-9]{2}$")
    return F.when(written_out, F.try_to_date("execution_date", "yyyy-MM-dd"))


def _advance_clock(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the latest receipt so far; two slots take turns, so none is read while it is replaced."""
    slot = batch_id % 2
    before = lake.read_partitioned(batch.sparkSession, path, CLOCK_SCHEMA).where(F.col("slot") != slot) if batch_id else None
    seen = batch.select(F.col("received_at").alias("latest"))
    latest = (seen.unionByName(before.select("latest")) if before else seen).agg(F.max("latest").alias("latest"))
    lake.overwrite_partitions(latest.withColumn("slot", F.lit(slot)), path, ("slot",))


def _incident_batch(out: StreamTables, quiet: timedelta):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _advance_clock(batch, batch_id, out.path("incident_clock"))
        facts = incident_ops.alert_facts(alert_ops.parse_alerts(batch)).withColumn("day", _day())
        facts = facts.withColumn("micro_batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            touched = [row.day for row in facts.select("day").distinct().collect()]
            if not touched:
                return
            lake.overwrite_partitions(facts, out.path("incident_alerts"), ("day", "micro_batch"))
        finally:
            facts.unpersist()
        known = lake.read_days(spark, out.path("incident_alerts"), FACT_SCHEMA, "day", touched)
        found = incident_ops.incidents(incident_ops.merge_facts(known), quiet)
        lake.overwrite_partitions(found.withColumn("day", _day()), out.path("incidents"), ("day",))

    return process


def stream_incidents(stream: DataFrame, out: StreamTables, quiet: timedelta = incident_ops.QUIET) -> None:
    """Group the alerts of a stream of delivery batches into incidents, in a table of their own."""
    run_to_end(
        stream.writeStream.queryName("alert_incidents")
        .option("checkpointLocation", out.checkpoint("incidents"))
        .foreachBatch(_incident_batch(out, quiet))
        .trigger(availableNow=True)
        .start()
    )


def read_incidents(spark: SparkSession, out: StreamTables, quiet: timedelta = incident_ops.QUIET) -> DataFrame:
    """The stored incidents; one is closed once the stream has gone on for more than ``quiet`` after its last alert."""
    stored = lake.read_partitioned(spark, out.path("incidents"), INCIDENT_SCHEMA)
    clock = lake.read_partitioned(spark, out.path("incident_clock"), CLOCK_SCHEMA).agg(F.max("latest").alias("latest"))
    silence = F.unix_micros("latest") - F.unix_micros("last_alert_at")
    closed = F.coalesce(silence > quiet // timedelta(microseconds=1), F.lit(False))
    return stored.join(F.broadcast(clock)).select(*incident_ops.INCIDENT_COLUMNS, closed.alias("closed"))  # one row
