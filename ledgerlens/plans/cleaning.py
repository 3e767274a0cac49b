"""Queries over landed lines: scan, quarantine, typing, normalization, filters,
deduplication and the cleaning chain.

Each function takes a session and a dataset folder and returns a lazy
DataFrame over the whole ``raw_metric_lines`` table (or the chosen days).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import clean as clean_ops
from ledgerlens.operators import landing
from ledgerlens.operators import reports
from ledgerlens.plans import tables
from ledgerlens.session import scratch_folder
from ledgerlens.sources import lake, raw

DEDUP_COLUMNS = ("ingest_date", "event_id", "source_system", "metric_value", "event_ts")


def raw_day_scan(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Typed records of the chosen ingest days (all by default), explicit schema."""
    return tables.records(spark, data_dir, days).select(*raw.RECORD_COLUMNS)


def raw_quarantine(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Every malformed line, stored by ingest day exactly as landed, and read back."""
    path = scratch_folder(spark, "quarantine")
    lake.store_quarantine(raw.quarantine(tables.lines(spark, data_dir, days)), path)
    return lake.read_quarantine(spark, path)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed metric value and event time of every record."""
    return tables.records(spark, data_dir).select("seq", "metric_value", "event_ts")


def normalize_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized system name of every record."""
    return clean_ops.normalize_source(tables.records(spark, data_dir)).select("seq", "source_system")


def stamp_lineage(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Event day and lineage columns of every record."""
    stamped = clean_ops.stamp_lineage(tables.records(spark, data_dir), run_ts)
    return stamped.select("seq", "event_date", "processed_at", "pipeline_version")


def source_filter(spark: SparkSession, data_dir: str, system: str = "crm", days=None) -> DataFrame:
    """Records of one system, names compared after normalization."""
    return clean_ops.filter_source(raw_day_scan(spark, data_dir, days), system)


def source_filter_exact(spark: SparkSession, data_dir: str, system: str = "crm", days=None) -> DataFrame:
    """Records whose raw system name equals ``system`` exactly (the legacy filter)."""
    return clean_ops.filter_source(raw_day_scan(spark, data_dir, days), system, exact=True)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per (ingest day, event id); NULL ids of a day form one key."""
    return clean_ops.keep_latest(tables.records(spark, data_dir)).select(*DEDUP_COLUMNS)


def dedup_keep_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``dedup_latest`` but every NULL-id record is kept."""
    return clean_ops.keep_latest(tables.records(spark, data_dir), null_keys="keep").select(*DEDUP_COLUMNS)


def dedup_per_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per (ingest day, normalized system, event id)."""
    normalized = clean_ops.normalize_source(tables.records(spark, data_dir))
    latest = clean_ops.keep_latest(normalized, keys=("ingest_date", "source_system", "event_id"))
    return latest.select("ingest_date", "source_system", "event_id", "metric_value", "event_ts")


def clean_events(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """The cleaning chain over every ingest day."""
    return clean_ops.clean_events(tables.records(spark, data_dir), run_ts)


def clean_events_passthrough(
    spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None
) -> DataFrame:
    """The cleaning chain carrying the survivor's extra JSON keys."""
    extras = ("unit", "tags", "note", "schema_version")
    return clean_ops.clean_events(
        tables.records(spark, data_dir, with_extras=True), run_ts, extra_columns=extras
    )


def system_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of a system name, its normalized form and its frequency."""
    return reports.system_spellings(tables.records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Cleaned events that landed in a folder day other than their event day."""
    return reports.late_arrivals(clean_events(spark, data_dir, run_ts))



def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-for-byte re-deliveries of landed lines, per landing day and delay."""
    return landing.repeated_lines(tables.lines(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events re-reported in another version, per ingest day and system."""
    return landing.report_revisions(tables.records(spark, data_dir))
