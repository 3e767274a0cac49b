"""The daily ingest job and its multi-day form.

One run: read the chosen ingest day(s) of landed lines, quarantine malformed
lines, clean and validate the records, write silver and issues, record run
counts and raise one alert per ingest day with issues.  Issues never block the
write; any error fails the run.  All writes are dynamic partition overwrites of
partitions the run owns (see ``ledgerlens.sources.lake``), so re-running a day,
or restarting a run that stopped part-way, converges to the same tables.

A range of days is one Spark job: deduplication stays per ingest day because
``ingest_date`` is part of the key, so the result equals running the days one
by one in ascending order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import alerts as alert_ops
from ledgerlens.operators import clean as clean_ops
from ledgerlens.operators import rules as rule_ops
from ledgerlens.operators.counts import run_counts_from
from ledgerlens.session import run_instant
from ledgerlens.sources import catalog, lake
from ledgerlens.sources import raw

_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


@dataclass(frozen=True)
class LakePaths:
    """Where a run writes.  All tables live under one root folder."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def issues(self) -> str:
        return f"{self.root}/issues"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def run_counts(self) -> str:
        return f"{self.root}/run_counts"

    @property
    def outbox(self) -> str:
        return f"{self.root}/alert_outbox"


def parse_execution_date(value: str | date | None) -> date:
    """A required ``yyyy-mm-dd`` day; missing, malformed or placeholder values are errors."""
    if isinstance(value, date):
        return value
    if value is None or not isinstance(value, str) or not _DAY.match(value.strip()):
        raise ValueError(f"execution_date must be 'yyyy-mm-dd', got {value!r}")
    return date.fromisoformat(value.strip())


def day_range(first: str | date, last: str | date) -> list[date]:
    start, end = parse_execution_date(first), parse_execution_date(last)
    if end < start:
        raise ValueError(f"empty day range {start} .. {end}")
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def landed_range(present: list[date], first: str | date | None = None, last: str | date | None = None) -> list[date]:
    """The days to run of those that have a folder: all, those from ``first`` or up to ``last``, or a full range.

    A day that is named, or that lies in a range given by both ends, must be present.
    """
    ends = [parse_execution_date(day) for day in (first, last) if day is not None]
    chosen = day_range(*ends) if len(ends) == 2 else [d for d in present if (not first or d >= ends[0]) and (not last or d <= ends[0])]
    missing = [day.isoformat() for day in (*chosen, *ends) if day not in present]
    if missing or not chosen:
        raise ValueError(f"no folder of landed files for ingest day(s): {', '.join(sorted(set(missing)))}")
    return chosen


def landed_days_ingest(
    spark: SparkSession,
    raw_root: str,
    paths: LakePaths,
    first: str | date | None = None,
    last: str | date | None = None,
    rules: list[rule_ops.Rule] | None = None,
    source_system: str | None = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """The daily job on the JSON-lines files of the day folders under ``raw_root``; every folder by default."""
    days = landed_range(raw.landed_days(spark, raw_root), first, last)
    return ingest_days(raw.read_landed_files(spark, raw_root, days), days, paths, rules, source_system, run_ts)


def _require_days_present(lines: DataFrame, days: list[date]) -> None:
    """Fail when a requested ingest day has no landed lines (a small distinct aggregate)."""
    present = {r.ingest_date for r in lines.select("ingest_date").distinct().collect()}
    missing = [d.isoformat() for d in days if d not in present]
    if missing:
        raise ValueError(f"no landed lines for ingest day(s): {', '.join(missing)}")


def ingest_days(
    lines: DataFrame,
    days: list[date],
    paths: LakePaths,
    rules: list[rule_ops.Rule] | None = None,
    source_system: str | None = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """Run the daily job for ``days`` as one Spark job; returns the silver rows written.

    ``lines`` is a landed-lines table; only the chosen days are read (the day
    predicate reaches the scan).  The typed lines are persisted once, so
    quarantine, records, cleaned rows, issues and counts all come from one pass
    over the raw input.  With ``catalog_table`` (a registered silver table), the
    partitions the run wrote are added to the catalog and partitions of its days
    that it no longer produced are unregistered, at a cost that follows the run
    rather than the table's history.
    """
    if not days:
        raise ValueError("no ingest day given")
    if source_system is not None and not source_system.strip():
        raise ValueError("source_system must name a system")
    run_ts = run_instant(run_ts)
    selected = raw.select_days(lines, days)

    one_system = source_system if source_system not in (None, clean_ops.ALL_SYSTEMS) else None

    def owned(system_column: str) -> Column:
        """What this run replaces: its days and, if it is restricted to one, its system."""
        of_days = F.col("ingest_date").isin(days)
        if one_system is None:
            return of_days
        return of_days & (F.col(system_column) == clean_ops.normalize_name(F.lit(one_system)))

    typed = raw.typed_lines(selected).persist(StorageLevel.MEMORY_AND_DISK)
    records = typed.where(F.col("kind") == raw.RECORD).select(*raw.RECORD_COLUMNS)
    cleaned = clean_ops.clean_events(clean_ops.filter_source(records, source_system), run_ts)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _require_days_present(typed, days)  # before any write; the typed lines are needed anyway
        issues = rule_ops.find_issues(cleaned, rules, run_ts)
        lake.merge_silver(cleaned, paths.silver, owned("source_system"))
        if catalog_table:
            catalog.add_partitions(lines.sparkSession, catalog_table, cleaned)
            catalog.drop_stale_partitions(
                lines.sparkSession, catalog_table, cleaned, days, None if one_system is None else owned("source_system")
            )
        lake.store_issues(issues, paths.issues, owned("system"))
        malformed = typed.where(F.col("kind") == raw.MALFORMED).select(*raw.QUARANTINE_COLUMNS)
        lake.store_quarantine(malformed, paths.quarantine, F.col("ingest_date").isin(days))
        label = one_system or clean_ops.ALL_SYSTEMS
        counts = run_counts_from(typed, cleaned, issues).withColumn("source_filter", F.lit(label))
        lake.store_by_day(counts, paths.run_counts, ("ingest_date", "source_filter"))
        encoded = alert_ops.encode_alerts(alert_ops.raise_alerts(issues, source_system=label))
        of_run = F.col("execution_date").isin([day.isoformat() for day in days]) & (F.col("source_system") == label)
        lake.store_by_day(encoded, paths.outbox, ("execution_date", "source_system"), of_run)
    finally:
        cleaned.unpersist()
        typed.unpersist()

    spark = lines.sparkSession
    return lake.read_silver(spark, paths.silver).where(owned("source_system"))


def daily_ingest(
    lines: DataFrame,
    execution_date: str | date,
    paths: LakePaths,
    rules: list[rule_ops.Rule] | None = None,
    source_system: str | None = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """The daily job for one ingest day; arguments are checked before any write."""
    day = parse_execution_date(execution_date)
    return ingest_days(lines, [day], paths, rules, source_system, run_ts, catalog_table)


def backfill_days(
    lines: DataFrame,
    first: str | date,
    last: str | date,
    paths: LakePaths,
    rules: list[rule_ops.Rule] | None = None,
    source_system: str | None = clean_ops.ALL_SYSTEMS,
    run_ts: datetime | str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """The daily job over an inclusive range of ingest days, as one Spark job."""
    return ingest_days(lines, day_range(first, last), paths, rules, source_system, run_ts, catalog_table)
