"""Catalog registration of the silver folder as an external partitioned table."""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_silver(spark: SparkSession, path: str, database: str, table: str, sync: bool = True) -> str:
    """Create the database and the external silver table if absent, then sync partitions.

    The table has a fixed schema and partition columns; syncing makes partitions
    written after registration visible.  A table registered before its first
    load is synced after that load instead (``sync=False``).  Returns the
    qualified table name.
    """
    db, tb = _checked(database), _checked(table)
    qualified = f"{db}.{tb}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {qualified} (
            event_id STRING,
            metric_value DOUBLE,
            event_ts TIMESTAMP,
            processed_at TIMESTAMP,
            pipeline_version STRING,
            source_system STRING,
            event_date DATE,
            ingest_date DATE
        )
        USING parquet
        PARTITIONED BY (source_system, event_date, ingest_date)
        LOCATION '{location}'
        """
    )
    if sync:
        sync_partitions(spark, qualified)
    return qualified


def sync_partitions(spark: SparkSession, qualified: str) -> None:
    """Expose every partition folder present under the table's location (lists the whole table)."""
    spark.catalog.recoverPartitions(qualified)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def add_partitions(spark: SparkSession, qualified: str, written: DataFrame, chunk: int = 500) -> int:
    """Register exactly the silver partitions present in ``written`` (a run's rows).

    Unlike a full sync, the cost follows the run, not the table's history: the
    run's distinct partition values (a few per system and day) are read on the
    driver and added with ``ALTER TABLE ... ADD IF NOT EXISTS PARTITION``.
    Returns the number of partitions named.
    """
    keys = ("source_system", "event_date", "ingest_date")
    # An empty name is stored in the default (NULL) partition, as the writer does.
    system = F.when(F.col("source_system") != "", F.col("source_system")).alias("source_system")
    values = [tuple(r) for r in written.select(system, "event_date", "ingest_date").distinct().collect()]
    for start in range(0, len(values), chunk):
        specs = " ".join(
            "PARTITION (" + ", ".join(f"{k} = {_sql_literal(v)}" for k, v in zip(keys, row)) + ")"
            for row in values[start : start + chunk]
        )
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {specs}")
    return len(values)


def partition_row_counts(spark: SparkSession, qualified: str) -> DataFrame:
    """Rows stored per (system, event day) partition, as seen through the catalog."""
    return (
        spark.table(qualified)
        .groupBy("source_system", "event_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def read_silver_day(spark: SparkSession, qualified: str, day) -> DataFrame:
    """One event day of the registered table; the filter prunes partitions at planning time."""
    return spark.table(qualified).where(F.col("event_date") == F.lit(day))


_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_values(spec: str) -> dict[str, str | None]:
    """``k=v/k=v`` as listed by SHOW PARTITIONS, unescaped; the default partition is NULL."""
    values = {}
    for part in spec.split("/"):
        key, _, raw = part.partition("=")
        values[key] = None if raw == _DEFAULT_PARTITION else unquote(raw)
    return values


def drop_stale_partitions(
    spark: SparkSession, qualified: str, written: DataFrame, days, keep_system: Column | None = None
) -> int:
    """Unregister partitions of ``days`` that a run no longer produced (metadata only).

    A re-run over changed input can leave (system, event day, ingest day)
    partitions it did not write again; dropping them from the catalog hides
    their rows from every reader of the table, while the external table's files
    stay where they are.  ``keep_system`` restricts the drop to the systems a
    filtered run owns.  Returns the number of partitions dropped.
    """
    keys = ("source_system", "event_date", "ingest_date")
    system = F.when(F.col("source_system") != "", F.col("source_system")).alias("source_system")
    fresh = {
        (r.source_system, r.event_date.isoformat() if r.event_date else None, r.ingest_date.isoformat())
        for r in written.select(system, "event_date", "ingest_date").distinct().collect()
    }
    stale = []
    for day in days:
        for row in spark.sql(f"SHOW PARTITIONS {qualified} PARTITION (ingest_date = {_sql_literal(day)})").collect():
            values = _partition_values(row[0])
            key = tuple(values.get(k) for k in keys)
            if key not in fresh:
                stale.append((key[0], key[1] and date.fromisoformat(key[1]), day))
    if keep_system is not None and stale:
        named = spark.createDataFrame(stale, "source_system string, event_date date, ingest_date date")
        stale = [tuple(r) for r in named.where(keep_system).collect()]
    if stale:
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{k} = {_sql_literal(v)}" for k, v in zip(keys, key)) + ")" for key in stale
        )
        spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS {specs}")
    return len(stale)
