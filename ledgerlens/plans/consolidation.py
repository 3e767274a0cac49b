"""Stored health and divergence reports that every run brings up to date.

Each ingest day leaves its share of every system and event day as counts and sums.  A run
replaces the shares of its own ingest days and computes the reports again for the event
days that these touch, now or before, from all shares of these event days.  So its cost
follows the run, and no silver row of another ingest day is read.

All tables are partitioned by the days that a run replaces.  A day that has lost its rows
keeps a marker row in their place, which reading skips.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import clean, reports
from ledgerlens.plans import tables
from ledgerlens.session import run_instant, scratch_folder
from ledgerlens.sources import lake

SHARE_SCHEMA = (
    "source_system string, record_count bigint, unit_sum decimal(38, 0), large_sum double, value_count bigint, min_value double, "
    "max_value double, negative_count bigint, outlier_count bigint, event_date date, ingest_date date"
)
HEALTH_SCHEMA = (
    "source_system string, record_count bigint, avg_value double, min_value double, max_value double, negative_count bigint, "
    "outlier_count bigint, issues_pct double, health_status string, ingest_days bigint, last_ingest_date date, event_date date"
)
DIVERGENCE_SCHEMA = (
    "system_a string, system_b string, avg_a double, avg_b double, absolute_diff double, pct_diff double, event_date date"
)


@dataclass(frozen=True)
class ReportTables:
    """The stored reports and the shares behind them, under one folder."""

    root: str

    def health(self, spark: SparkSession) -> DataFrame:
        """Health per system and event day, with the number of its ingest days and the last one."""
        rows = lake.read_partitioned(spark, f"{self.root}/health", T.StructType.fromDDL(HEALTH_SCHEMA)).where("record_count > 0")
        return rows.select(*reports.HEALTH_COLUMNS, "ingest_days", "last_ingest_date")

    def divergence(self, spark: SparkSession) -> DataFrame:
        """Pairs of systems whose averages of a day differ."""
        rows = lake.read_partitioned(spark, f"{self.root}/divergence", T.StructType.fromDDL(DIVERGENCE_SCHEMA))
        return rows.where("system_a IS NOT NULL").select(*reports.DIVERGENCE_COLUMNS)


def _with_markers(df: DataFrame, schema: str, rows: list[dict]) -> DataFrame:
    markers = df.sparkSession.createDataFrame(rows, T.StructType.fromDDL(schema))
    return df.select(*markers.columns).unionByName(markers)


def update_reports(cleaned: DataFrame, days: list[date], stored: ReportTables) -> None:
    """Bring the reports up to date after a run of the ingest days ``days`` that wrote the rows ``cleaned``."""
    spark, root = cleaned.sparkSession, stored.root
    rows = reports.on_day(cleaned.withColumn("source_system", F.nullif("source_system", F.lit(""))), None)
    shares = reports.value_sums(rows, ("source_system", "event_date", "ingest_date")).persist()
    try:
        present = {tuple(r) for r in shares.select("ingest_date", "event_date").distinct().collect()}
        list_schema = T.StructType.fromDDL("event_date date, ingest_date date")
        before = lake.read_days(spark, f"{root}/share_days", list_schema, "ingest_date", days).distinct().collect()
        listed = present | {(r.ingest_date, r.event_date) for r in before}
        if not listed:
            return
        # Listed before they are written: after a stop, the next run knows every share there may be.
        both = [{"event_date": event, "ingest_date": ingest} for ingest, event in sorted(listed)]
        lake.overwrite_partitions(spark.createDataFrame(both, list_schema), f"{root}/share_days", ("ingest_date",))
        gone = [{**row, "record_count": 0} for row in both if (row["ingest_date"], row["event_date"]) not in present]
        lake.overwrite_partitions(_with_markers(shares, SHARE_SCHEMA, gone), f"{root}/shares", ("event_date", "ingest_date"))
    finally:
        shares.unpersist()

    touched = sorted({event for _, event in listed})
    share_schema = T.StructType.fromDDL(SHARE_SCHEMA)
    of_days = lake.read_days(spark, f"{root}/shares", share_schema, "event_date", touched).where("record_count > 0")
    health = reports.with_health_status(reports.with_average(reports.merged_sums(of_days))).persist()
    markers = [{"event_date": day} for day in touched]
    try:
        lake.overwrite_partitions(
            _with_markers(health, HEALTH_SCHEMA, [{**m, "record_count": 0} for m in markers]), f"{root}/health", ("event_date",)
        )
        apart = reports.divergence(reports.system_pairs(health), ordered=False)
        lake.overwrite_partitions(_with_markers(apart, DIVERGENCE_SCHEMA, markers), f"{root}/divergence", ("event_date",))
    finally:
        health.unpersist()


def consolidate_reports(spark: SparkSession, data_dir: str, days_per_run: int = 1) -> DataFrame:
    """All ingest days loaded in runs of a day each that keep the reports current; the health report read back."""
    folder = scratch_folder(spark, "consolidation")
    # Stored by ingest day, so that a run lists and reads the files of its own day only.
    records = tables.records(spark, data_dir)
    records.write.partitionBy("ingest_date").parquet(f"{folder}/records")
    stored = ReportTables(f"{folder}/reports")
    by_day = lake.read_partitioned(spark, f"{folder}/records", records.schema)
    days = sorted(row[0] for row in by_day.select("ingest_date").distinct().collect())
    for start in range(0, len(days), days_per_run):
        of_run = days[start : start + days_per_run]
        landed = lake.read_days(spark, f"{folder}/records", records.schema, "ingest_date", of_run)
        cleaned = clean.clean_events(landed, run_instant()).persist()
        lake.merge_silver(cleaned, f"{folder}/silver")
        update_reports(cleaned, of_run, stored)
        cleaned.unpersist()
    return stored.health(spark)
