"""Landing quality: byte-for-byte re-deliveries and revised reports.

Both are aggregate-first: the first step reduces the raw rows with a partial
(map-side) aggregate, so a line or an event that repeats very often costs one
row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exact import SUM_SCALE, rounded_mean, to_units
from ledgerlens.functions.json_values import is_blank
from ledgerlens.operators.clean import normalize_name


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines that repeat an earlier non-blank line byte for byte, per landing day.

    The first landing of a text is the one with the smallest ingest offset; every
    later copy is a repeat, counted on the day it landed together with how many
    days after the first landing that was.  Columns ``ingest_date,
    days_after_first, repeated_lines``.
    """
    # Texts are compared by their SHA-256 digest (32 bytes), so the shuffle
    # carries a fixed-size key instead of the whole line.
    per_day = (
        lines.where(~is_blank(F.col("line")))
        .withColumn("_text", F.unhex(F.sha2(F.col("line"), 256)))
        .groupBy("_text", "ingest_date")
        .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    )
    by_text = Window.partitionBy("_text").orderBy("first_seq")
    ranked = per_day.withColumns(
        {
            "_first_day": F.first("ingest_date").over(by_text),
            "_is_first": F.row_number().over(by_text) == 1,
        }
    )
    repeats = F.when(F.col("_is_first"), F.col("n") - 1).otherwise(F.col("n"))
    return (
        ranked.withColumn("_repeats", repeats)
        .where(F.col("_repeats") > 0)
        .groupBy("ingest_date", F.datediff("ingest_date", "_first_day").alias("days_after_first"))
        .agg(F.sum("_repeats").cast("bigint").alias("repeated_lines"))
    )


def report_revisions(records: DataFrame, scale: int = 2) -> DataFrame:
    """Per ingest day and system: events reported in more than one version, and how far values moved.

    An event is (ingest day, normalized system, event id), NULL ids excluded.
    Its earliest and latest versions are ordered by event time (NULL first),
    then value, then ingest offset; it is revised when those two differ in
    time or value, so exact re-deliveries are not revisions.  ``avg_abs_change``
    is the mean |latest value - earliest value| over revised events with both
    values known, rounded exactly to ``scale`` places.
    """
    system = normalize_name(F.col("source_system"))
    version = F.struct(
        F.col("event_ts").alias("ts"), F.col("metric_value").alias("value"), F.col("seq").alias("seq")
    )
    events = (
        records.where(F.col("event_id").isNotNull())
        .groupBy("ingest_date", system.alias("source_system"), "event_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
    )
    revised = ~(
        F.col("first.ts").eqNullSafe(F.col("last.ts")) & F.col("first.value").eqNullSafe(F.col("last.value"))
    )
    change = F.abs(to_units(F.col("last.value"), SUM_SCALE) - to_units(F.col("first.value"), SUM_SCALE))
    flagged = events.withColumns({"_revised": revised, "_change": F.when(revised, change)})
    per_system = flagged.groupBy("ingest_date", "source_system").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_revised")).alias("revised_events"),
        F.sum("_change").alias("_change_sum"),
        F.count("_change").alias("_change_count"),
    )
    return per_system.select(
        "ingest_date",
        "source_system",
        "events",
        "revised_events",
        rounded_mean(F.col("_change_sum"), F.col("_change_count"), scale, SUM_SCALE).alias("avg_abs_change"),
    )
