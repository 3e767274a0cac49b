"""Queries that load, re-run and read the partitioned silver table, and the
daily job itself.  Each call works in a new folder under the session's shared
folder, so runs never interfere."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clean as clean_ops
from ledgerlens.plans import ingest, tables
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.session import run_instant, scratch_folder
from ledgerlens.sources import catalog, lake

REPROCESS_DAY = "2025-02-18"
REPROCESS_SYSTEM = "erp"
CATALOG_DATABASE = "metric_lake"


def silver_merge_replay(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Every ingest day loaded into a fresh silver table (one job), read back."""
    paths = LakePaths(scratch_folder(spark, "silver"))
    tables.load_silver(spark, data_dir, paths, run_instant(run_ts))
    return lake.read_silver(spark, paths.silver)


def silver_overwrite_replay(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """The plain (system, day) partition-overwrite load, replayed over every ingest day."""
    root = scratch_folder(spark, "silver-overwrite")
    path = f"{root}/silver"
    cleaned = tables.stored(clean_ops.clean_events(tables.records(spark, data_dir), run_instant(run_ts)), f"{root}/cleaned")
    lake.overwrite_silver(cleaned, path)
    return lake.read_overwritten_silver(spark, path)


def reprocess_day(
    spark: SparkSession,
    data_dir: str,
    day: str | date = REPROCESS_DAY,
    first_ts: datetime | str | None = None,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Load every day, then re-run the daily job for ``day``; the table read back."""
    default_first, default_run = tables.run_times(run_ts)
    paths = LakePaths(scratch_folder(spark, "reprocess"))
    tables.load_silver(spark, data_dir, paths, first_ts or default_first)
    rules = tables.rule_set(spark, data_dir)
    ingest.daily_ingest(tables.lines(spark, data_dir), day, paths, rules, run_ts=default_run)
    return lake.read_silver(spark, paths.silver)


def reprocess_system_day(
    spark: SparkSession,
    data_dir: str,
    day: str | date = REPROCESS_DAY,
    system: str = REPROCESS_SYSTEM,
    first_ts: datetime | str | None = None,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Load every day, then re-run ``day`` for one system only; the table read back."""
    default_first, default_run = tables.run_times(run_ts)
    paths = LakePaths(scratch_folder(spark, "reprocess-system"))
    tables.load_silver(spark, data_dir, paths, first_ts or default_first)
    rules = tables.rule_set(spark, data_dir)
    ingest.daily_ingest(tables.lines(spark, data_dir), day, paths, rules, source_system=system, run_ts=default_run)
    return lake.read_silver(spark, paths.silver)


def silver_catalog(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Register the silver folder in the catalog, load every day, sync, count rows per partition.

    The table is registered before the load, so the sync must pick up
    partitions written after registration.
    """
    paths = LakePaths(scratch_folder(spark, "catalog"))
    name = f"silver_{uuid.uuid4().hex[:12]}"
    qualified = catalog.register_silver(spark, paths.silver, CATALOG_DATABASE, name, sync=False)
    tables.load_silver(spark, data_dir, paths, run_instant(run_ts))
    catalog.sync_partitions(spark, qualified)
    return catalog.partition_row_counts(spark, qualified)


def silver_day_scan(spark: SparkSession, data_dir: str, day: str | date = REPROCESS_DAY) -> DataFrame:
    """One event day of a newly loaded silver table; only that day's partitions are read."""
    the_day = day if isinstance(day, date) else date.fromisoformat(day)
    return silver_merge_replay(spark, data_dir).where(F.col("event_date") == F.lit(the_day))


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    execution_date: str | date = REPROCESS_DAY,
    source_system: str = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """The daily job for one ingest day into a fresh lake; the silver rows it wrote."""
    paths = LakePaths(scratch_folder(spark, "daily"))
    rules = tables.rule_set(spark, data_dir)
    return ingest.daily_ingest(
        tables.lines(spark, data_dir), execution_date, paths, rules, source_system, run_instant(run_ts)
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: str | date | None = None,
    last: str | date | None = None,
    source_system: str = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """The daily job over a range of ingest days (all present days by default), one job."""
    if first is None or last is None:
        lo, hi = tables.ingest_day_bounds(spark, data_dir)
        first, last = first or lo, last or hi
    paths = LakePaths(scratch_folder(spark, "backfill"))
    rules = tables.rule_set(spark, data_dir)
    return ingest.backfill_days(
        tables.lines(spark, data_dir), first, last, paths, rules, source_system, run_instant(run_ts)
    )
