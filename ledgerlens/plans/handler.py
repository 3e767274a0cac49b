"""The batch alert consumer job.

Unpacks delivery batches, checks every record, and writes the alert history
(partitioned by handling day), rejects, per-batch tallies, metric points, chat
payloads and deliveries.  A bad record never stops the rest.  Every table is
partitioned by the receipt day of its batches and only ever gains rows that it
does not hold yet, so earlier batches of a day stay, and running the job again
over the same batches adds no rows to any table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.json_values import utc_date
from ledgerlens.operators import alerts as alert_ops
from ledgerlens.sources import lake

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("issues_count", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("handled_at", T.TimestampType()),
        T.StructField("handled_date", T.DateType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields if f.name != "handled_date")


def handled_day(ts: Column) -> Column:
    """UTC calendar day of a handling instant (the history's partition key)."""
    return utc_date(ts)


@dataclass(frozen=True)
class AlertTables:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_history(self, spark: SparkSession) -> DataFrame:
        return lake.read_partitioned(spark, self.path("history"), HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


RECORD_KEYS = ("batch_id", "record_index")


def store_history(history: DataFrame, out: AlertTables) -> None:
    """Append history rows that are new to the history table, one partition per handling day."""
    rows = history.withColumn("handled_date", handled_day(F.col("handled_at")))
    lake.append_new(rows, out.path("history"), "handled_date", RECORD_KEYS)


def handle_alerts(envelopes: DataFrame, subscriptions: DataFrame, out: AlertTables) -> None:
    """Run the consumer over ``envelopes`` and add to all of its tables under ``out``."""
    received = envelopes.withColumn("received_date", handled_day(F.col("received_at")))
    batches = alert_ops.with_checked_messages(received).drop("records").persist(StorageLevel.MEMORY_AND_DISK)

    def store(rows: DataFrame, table: str, keys: tuple[str, ...] = RECORD_KEYS) -> None:
        lake.append_new(rows, out.path(table), "received_date", keys)

    try:
        parsed = alert_ops.parse_alerts(batches)
        store_history(alert_ops.history(parsed), out)
        store(alert_ops.rejected_alerts(batches, carry=("received_date",)), "rejects")
        store(alert_ops.tally(batches, carry=("received_date",)), "tally", ("batch_id",))
        store(alert_ops.metric_points(parsed).withColumn("received_date", handled_day(F.col("ts"))), "metric_points")
        chat_day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
        store(alert_ops.chat_payload(parsed).withColumn("received_date", chat_day), "chat_payloads")
        deliveries = alert_ops.route(parsed, subscriptions, carry=("received_at",))
        deliveries = deliveries.withColumn("received_date", handled_day(F.col("received_at"))).drop("received_at")
        store(deliveries, "deliveries", (*RECORD_KEYS, "subscription_id"))
    finally:
        batches.unpersist()
