"""Input tables of a dataset folder and the cleaned events computed from them.

A dataset folder holds one Parquet table per input: ``raw_metric_lines``,
``alert_envelopes``, ``validation_rules`` and ``topic_subscriptions``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clean as clean_ops
from ledgerlens.operators import rules as rule_ops
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.session import run_instant
from ledgerlens.sources import lake, raw

LINES = "raw_metric_lines"
ENVELOPES = "alert_envelopes"
RULES = "validation_rules"
SUBSCRIPTIONS = "topic_subscriptions"

DEFAULT_RULE_SET = "default"
STRICT_RULE_SET = "strict"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def lines(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return raw.read_lines(spark, table_path(data_dir, LINES), days)


def records(spark: SparkSession, data_dir: str, days=None, with_extras: bool = False) -> DataFrame:
    return raw.records(lines(spark, data_dir, days), with_extras=with_extras)


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, ENVELOPES)


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, SUBSCRIPTIONS)


def rule_set(spark: SparkSession, data_dir: str, name: str = DEFAULT_RULE_SET) -> list[rule_ops.Rule]:
    return rule_ops.rules_from_table(table(spark, data_dir, RULES), name)


def ingest_day_bounds(spark: SparkSession, data_dir: str) -> tuple[date, date]:
    """First and last ingest day present in the landed lines (one small aggregate)."""
    row = lines(spark, data_dir).agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
    if row is None or row.lo is None:
        raise ValueError("no landed lines")
    return row.lo, row.hi


def run_times(run_ts: datetime | str | None = None) -> tuple[datetime, datetime]:
    """A run instant and an earlier one for the initial load that a re-run replaces."""
    second = run_instant(run_ts)
    return second - timedelta(hours=1), second


def load_silver(
    spark: SparkSession,
    data_dir: str,
    paths: LakePaths,
    run_ts: datetime | str | None = None,
    days=None,
) -> None:
    """Load the chosen ingest days (all by default) into the silver table as one job."""
    cleaned = clean_ops.clean_events(records(spark, data_dir, days), run_ts)
    lake.merge_silver(cleaned, paths.silver)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that a load of every ingest day puts into the silver table, computed from the landed lines.

    Partition columns hold no empty text, so '' systems are NULL, as they read back.
    """
    cleaned = clean_ops.clean_events(records(spark, data_dir), None)
    return cleaned.withColumn("source_system", F.nullif("source_system", F.lit("")))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that its rows are computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
