"""Queries over validation results: issues, single rules, custom rule sets,
counts and the stored issue table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import alerts as alert_ops
from ledgerlens.operators import counts
from ledgerlens.operators import rules as rule_ops
from ledgerlens.plans import cleaning, tables
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.session import run_instant, scratch_folder
from ledgerlens.sources import lake


def validate_issues(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """The default rule set over every cleaned event, one pass."""
    run_ts = run_instant(run_ts)
    rules = tables.rule_set(spark, data_dir, tables.DEFAULT_RULE_SET)
    return rule_ops.find_issues(cleaning.clean_events(spark, data_dir, run_ts), rules, run_ts)


def _single_rule(spark: SparkSession, data_dir: str, rule_id: str, run_ts) -> DataFrame:
    run_ts = run_instant(run_ts)
    rules = [r for r in tables.rule_set(spark, data_dir, tables.DEFAULT_RULE_SET) if r.rule_id == rule_id]
    return rule_ops.find_issues(cleaning.clean_events(spark, data_dir, run_ts), rules, run_ts)


def rule_negative_value(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Cleaned events with a negative value (VAL_001)."""
    return _single_rule(spark, data_dir, "VAL_001", run_ts)


def rule_missing_id(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Cleaned events without an event id (VAL_002)."""
    return _single_rule(spark, data_dir, "VAL_002", run_ts)


def rule_missing_source(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Cleaned events without a source system (VAL_003)."""
    return _single_rule(spark, data_dir, "VAL_003", run_ts)


def rule_outlier_value(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Cleaned events whose value exceeds one million (VAL_004)."""
    return _single_rule(spark, data_dir, "VAL_004", run_ts)


def rule_missing_time(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Cleaned events without a usable event time (VAL_005)."""
    return _single_rule(spark, data_dir, "VAL_005", run_ts)


def validate_custom_rules(
    spark: SparkSession, data_dir: str, rule_set: str = tables.STRICT_RULE_SET, run_ts=None
) -> DataFrame:
    """A user rule set that replaces the defaults (an empty set finds nothing)."""
    run_ts = run_instant(run_ts)
    rules = tables.rule_set(spark, data_dir, rule_set)
    return rule_ops.find_issues(cleaning.clean_events(spark, data_dir, run_ts), rules, run_ts)


def validate_clean(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Validating the rows that break no default rule: empty, with the full issue schema."""
    run_ts = run_instant(run_ts)
    rules = tables.rule_set(spark, data_dir, tables.DEFAULT_RULE_SET)
    cleaned = cleaning.clean_events(spark, data_dir, run_ts)
    passing = cleaned.where(rule_ops.violation_count(rules) == 0)
    return rule_ops.find_issues(passing, rules, run_ts)


def rule_counts(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Violations per rule and ingest day."""
    return rule_ops.rule_counts(validate_issues(spark, data_dir, run_ts))


def issues_by_system_day(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Violations per system, event day and rule."""
    return rule_ops.issues_by_system_day(validate_issues(spark, data_dir, run_ts))


def run_counts(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Per ingest day: lines, blank, quarantined, records, cleaned rows, issues (one scan)."""
    rules = tables.rule_set(spark, data_dir, tables.DEFAULT_RULE_SET)
    return counts.run_counts(tables.lines(spark, data_dir), rules, run_ts)


def issues_store(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Issues of every ingest day stored partitioned by event day, then read back."""
    paths = LakePaths(scratch_folder(spark, "issues"))
    lake.store_issues(validate_issues(spark, data_dir, run_ts), paths.issues)
    return lake.read_issues(spark, paths.issues)


def alerts_raise(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """One graded alert per ingest day with issues."""
    return alert_ops.raise_alerts(validate_issues(spark, data_dir, run_ts))


def alerts_raise_by_system(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """One graded alert per ingest day and system with issues."""
    return alert_ops.raise_alerts(validate_issues(spark, data_dir, run_ts), by_system=True)


def alerts_encode(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Raised alerts in their published form, stored in the outbox and read back."""
    paths = LakePaths(scratch_folder(spark, "outbox"))
    encoded = alert_ops.encode_alerts(alert_ops.raise_alerts(validate_issues(spark, data_dir, run_ts)))
    lake.store_by_day(encoded, paths.outbox, ("execution_date", "source_system"))
    stored = spark.read.option("basePath", paths.outbox).schema(
        "message string, subject string, severity_attribute string, execution_date string, source_system string"
    ).parquet(paths.outbox)
    return stored.select("execution_date", "message", "subject", "severity_attribute")
