"""Report queries over the cleaned events of every landed line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.operators import affected, clean, reports
from ledgerlens.plans import tables, validation
from ledgerlens.session import scratch_folder
from ledgerlens.sources import lake

REPORT_DAY = "2025-02-18"


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and row count per system and event day (all days)."""
    return reports.daily_averages(tables.silver(spark, data_dir))


def system_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two systems reporting on the same event day, with their averages."""
    return reports.system_pairs(reports.daily_averages(tables.silver(spark, data_dir)))


def cross_system_divergence(spark: SparkSession, data_dir: str, day: str | date = REPORT_DAY) -> DataFrame:
    """Pairs of systems whose averages differ by more than 10 on ``day``."""
    averages = reports.daily_averages(tables.silver(spark, data_dir), day)
    return reports.divergence(reports.system_pairs(averages))


def divergence_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-system divergence for every event day at once."""
    averages = reports.daily_averages(tables.silver(spark, data_dir))
    return reports.divergence(reports.system_pairs(averages))


def daily_health(spark: SparkSession, data_dir: str, day: str | date = REPORT_DAY) -> DataFrame:
    """Health grade per system on ``day``."""
    return reports.daily_health(tables.silver(spark, data_dir), day)


def daily_health_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health grades for every system and event day, in one pass."""
    return reports.daily_health(tables.silver(spark, data_dir), None, ordered=False)


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long every two systems stayed apart, episode by episode."""
    return reports.divergence_episodes(divergence_all_days(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str, factor: float = 100) -> DataFrame:
    """Cleaned events far above what their own system usually reports."""
    cleaned = clean.clean_events(tables.records(spark, data_dir), None)
    return reports.value_outliers(tables.stored(cleaned, scratch_folder(spark, "outliers")), factor)


def unified_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for each system that reports spell with different characters."""
    return reports.unified_systems(tables.records(spark, data_dir))


def affected_events(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct events with rule violations in every range of ``days`` ingest days, from stored daily summaries."""
    path = scratch_folder(spark, "issue-summaries")
    lake.overwrite_partitions(affected.daily_summaries(validation.validate_issues(spark, data_dir)), path, ("ingest_date",))
    summaries = lake.read_partitioned(spark, path, StructType.fromDDL(affected.SUMMARY_SCHEMA))
    return affected.affected_events(summaries, tables.ingest_day_bounds(spark, data_dir)[1], days)
