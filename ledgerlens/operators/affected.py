"""Distinct events hit by rule violations, over any range of ingest days.

Each ingest day keeps a summary per system: the exact number of its issues and a sketch of
the event ids in them.  Sketches of several days merge into one of their union, so a range
is answered without the issues, and an event counts once in it however often it was hit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches keep 2^16 hashes: exact up to there, with a standard error of 0.4 % beyond.
SKETCH_SIZE = 16
SUMMARY_SCHEMA = "source_system string, issues bigint, events binary, ingest_date date"


def daily_summaries(issues: DataFrame) -> DataFrame:
    """Issues with an event id, per system and ingest day: their number and a sketch of the ids."""
    counted = F.concat(F.lit("="), "event_id")  # a sketch ignores empty text
    return (
        issues.where("event_id IS NOT NULL")
        .groupBy("source_system", "ingest_date")
        .agg(F.count("*").alias("issues"), F.theta_sketch_agg(counted, SKETCH_SIZE).alias("events"))
        .select("source_system", "issues", "events", "ingest_date")
    )


def affected_events(summaries: DataFrame, last: date, days: int = 7) -> DataFrame:
    """Issues and distinct events of each system in the ``days`` ingest days that end with each day up to ``last``."""
    if days < 1:
        raise ValueError("a range has at least one day")
    final = F.least(F.date_add("ingest_date", days - 1), F.lit(last))
    counted = summaries.select("*", F.explode(F.sequence("ingest_date", final)).alias("last_day"))
    return counted.groupBy("source_system", "last_day").agg(
        F.sum("issues").alias("issues"),
        F.theta_sketch_estimate(F.theta_union_agg("events", SKETCH_SIZE)).cast("double").alias("events"),
    )
