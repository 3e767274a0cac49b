"""Incidents: runs of alerts about the same day's data with no long quiet time between them.

Alerts that share an environment, execution date and system belong together.
Deliveries of one message are one alert, received when the first of them was;
a record without a message id is an alert of its own.

Two alerts less than the quiet time apart are always in the same incident.  So
alerts are first reduced to one row per stretch of that length, which also
happens before any shuffle, and only those rows are put in order.  The most
frequent group costs a row per stretch of time, however many alerts it has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("environment", "execution_date", "source_system")
QUIET = timedelta(hours=1)
INCIDENT_COLUMNS = (*GROUP, "opened_at", "last_alert_at", "alerts", "peak_issues")


def alert_facts(parsed: DataFrame) -> DataFrame:
    """What incidents need to know of accepted records, with deliveries of one message merged."""
    return merge_facts(parsed.select(*GROUP, "message_id", "received_at", "issues_count", F.lit(1).cast("bigint").alias("alerts")))


def merge_facts(facts: DataFrame) -> DataFrame:
    """Facts of several sets of records as the facts of all of them."""
    unnamed = F.col("message_id").isNull()
    merged = facts.groupBy(*GROUP, "message_id", F.when(unnamed, F.col("received_at")).alias("at")).agg(
        F.min("received_at").alias("received_at"),
        F.max("issues_count").alias("issues_count"),
        F.sum("alerts").alias("records"),
    )
    return merged.select(
        *GROUP, "message_id", "received_at", "issues_count", F.when(unnamed, F.col("records")).otherwise(F.lit(1)).cast("bigint").alias("alerts")
    )


def incidents(facts: DataFrame, quiet: timedelta = QUIET) -> DataFrame:
    """One row per incident of merged facts: when it opened, its last alert, alerts and greatest issue count.

    An alert that comes at most ``quiet`` after the one before it belongs to the same incident.
    """
    if quiet < timedelta(0):
        raise ValueError("the quiet time can't be negative")
    length = max(1, quiet // timedelta(microseconds=1))
    micros = F.unix_micros("received_at")
    stretches = facts.groupBy(*GROUP, (micros - F.pmod(micros, F.lit(length))).alias("stretch")).agg(
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.sum("alerts").alias("alerts"),
        F.max("issues_count").alias("peak"),
    )
    in_order = Window.partitionBy(*GROUP).orderBy("stretch")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(silence <= quiet // timedelta(microseconds=1), 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn("incident", F.sum("opens").over(in_order))
    return (
        numbered.groupBy(*GROUP, "incident")
        .agg(
            F.min("first").alias("opened_at"),
            F.max("last").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            F.max("peak").alias("peak_issues"),
        )
        .select(*INCIDENT_COLUMNS)
    )
