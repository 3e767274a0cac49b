"""Per-ingest-day run counts: lines, blank, quarantined, records, cleaned rows, issues.

``run_counts`` computes them in one pass over the raw lines: a first aggregate
keyed by (day, line kind, event id) both counts lines and picks each event's
surviving version (partial aggregation happens before the shuffle, so a hot id
costs one row per map task), and a second aggregate folds those groups into
one row per day.  Law: lines = blank_lines + quarantined + records, and
clean_rows <= records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.json_values import utc_date
from ledgerlens.operators.clean import PIPELINE_VERSION, normalize_name
from ledgerlens.operators.rules import DEFAULT_RULES, Rule, violation_count
from ledgerlens.session import instant_literal
from ledgerlens.sources import raw

COUNT_COLUMNS = ("ingest_date", "lines", "blank_lines", "quarantined", "records", "clean_rows", "issues")


def survivor_key() -> Column:
    """A struct whose minimum is the version to keep (same order as ``keep_latest``)."""
    ts, value, system = F.col("event_ts"), F.col("metric_value"), F.col("source_system")
    return F.struct(
        ts.isNull().alias("k1"),
        (-F.unix_micros(ts)).alias("k2"),
        value.isNull().alias("k3"),
        (-value).alias("k4"),
        system.isNull().alias("k5"),
        system.alias("k6"),
        F.col("seq").alias("k7"),
        value.alias("metric_value"),
        system.alias("source_system"),
        ts.alias("event_ts"),
    )


def run_counts(
    lines: DataFrame,
    rules: Sequence[Rule] | None,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Counts a run reports for each ingest day, from one scan of ``lines``."""
    chosen = tuple(DEFAULT_RULES if rules is None else rules)
    classified = raw.classify(lines)
    typed = raw.with_typed_fields(classified).select(
        "ingest_date", "kind", "seq", *raw.REPORT_KEYS
    ).withColumn("_id", F.when(F.col("kind") == raw.RECORD, F.col("event_id")))
    groups = typed.groupBy("ingest_date", "kind", "_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(survivor_key()).alias("best")
    )
    survivors = groups.select(
        "ingest_date",
        "kind",
        "n",
        F.col("_id").alias("event_id"),
        normalize_name(F.col("best.source_system")).alias("source_system"),
        F.col("best.metric_value").alias("metric_value"),
        F.col("best.event_ts").alias("event_ts"),
    ).withColumns(
        {
            "event_date": utc_date(F.col("event_ts")),
            "processed_at": instant_literal(run_ts),
            "pipeline_version": F.lit(PIPELINE_VERSION),
        }
    )
    is_record = F.col("kind") == raw.RECORD
    hits = F.when(is_record, violation_count(chosen)).otherwise(F.lit(0))
    per_day = survivors.withColumn("_hits", hits).groupBy("ingest_date").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == raw.BLANK, F.col("n"))), F.lit(0)).alias("blank_lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == raw.MALFORMED, F.col("n"))), F.lit(0)).alias("quarantined"),
        F.coalesce(F.sum(F.when(is_record, F.col("n"))), F.lit(0)).alias("records"),
        F.count_if(is_record).alias("clean_rows"),
        F.sum("_hits").cast("bigint").alias("issues"),
    )
    return per_day.select(*[F.col(c).cast("bigint") if c != "ingest_date" else F.col(c) for c in COUNT_COLUMNS])


def run_counts_from(classified: DataFrame, cleaned: DataFrame, issues: DataFrame) -> DataFrame:
    """The same counts from a run's already-materialized classified lines, cleaned rows and issues."""
    def is_kind(kind: str) -> Column:
        return F.col("kind") == kind

    lines = classified.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_kind(raw.BLANK)).alias("blank_lines"),
        F.count_if(is_kind(raw.MALFORMED)).alias("quarantined"),
        F.count_if(is_kind(raw.RECORD)).alias("records"),
    )
    kept = cleaned.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    found = issues.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("issues"))
    return (
        lines.join(kept, "ingest_date", "left")
        .join(found, "ingest_date", "left")
        .select(
            "ingest_date",
            "lines",
            "blank_lines",
            "quarantined",
            "records",
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
            F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"),
        )
    )
