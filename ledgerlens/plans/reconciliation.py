"""Queries that compare systems over the whole period and trace what became of landed lines."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import alerts, reconcile, recovery, reports, trace
from ledgerlens.plans import tables
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.session import run_instant, scratch_folder
from ledgerlens.sources import lake, raw


def event_reconciliation(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Events for which two systems report different values; an alert in the outbox if there are any."""
    root = scratch_folder(spark, "reconciliation")
    found = tables.stored(reconcile.event_differences(tables.records(spark, data_dir)), f"{root}/differences")
    of_run = found.withColumn("ingest_date", F.lit(run_instant(run_ts).date()))
    encoded = alerts.encode_alerts(alerts.raise_alerts(of_run))
    lake.store_by_day(encoded, LakePaths(root).outbox, ("execution_date", "source_system"))
    return found


def reconciliation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events every two systems share, and how far their totals are apart."""
    return reconcile.coverage(tables.records(spark, data_dir))


def recover_event_ids(spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """The most likely event of every report that carries no usable event id."""
    folder = scratch_folder(spark, "recovery")
    number = count()
    return recovery.recover_event_ids(
        tables.records(spark, data_dir), lambda df: tables.stored(df, f"{folder}/{next(number)}"), max_gap
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per ingest day and kind of damage."""
    return trace.quarantine_reasons(raw.quarantine(tables.lines(spark, data_dir)))


def line_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed line, and which rules the kept ones break."""
    typed = raw.with_typed_fields(raw.classify(tables.lines(spark, data_dir)))
    narrow = typed.select("kind", "seq", "ingest_date", *raw.REPORT_KEYS)
    return trace.line_outcomes(tables.stored(narrow, scratch_folder(spark, "trace")), tables.rule_set(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON keys and value types that records carry, and which of them are declared."""
    return trace.key_types(spark, tables.lines(spark, data_dir))


def system_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, health, late data, rule violations and divergence of every system over the whole period."""
    silver = tables.stored(tables.silver(spark, data_dir), scratch_folder(spark, "scorecard"))
    return reports.system_scorecard(silver, tables.rule_set(spark, data_dir))
