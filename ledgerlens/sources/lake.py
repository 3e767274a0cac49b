"""Partitioned Parquet tables of the lake: silver events, issues, quarantine, counts, outbox.

Idempotence comes from the layout rather than from read-modify-write: every
table that runs replace is partitioned down to the ingest day (and, where a run
may be restricted to one system, the system).  A run then owns exactly the
partitions it writes, so a dynamic partition overwrite replaces precisely its
own earlier rows, late rows landing in an older event day never disturb rows of
other ingest days, and a run stopped part-way converges when restarted.

Writes use the ``REBALANCE`` hint on the partition columns, so each partition
gets few files while adaptive execution still splits a hot partition across
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SILVER_DATA_COLUMNS = ("event_id", "metric_value", "event_ts", "processed_at", "pipeline_version")
SILVER_PARTITIONS = ("source_system", "event_date", "ingest_date")
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
SILVER_COLUMNS = (
    "ingest_date",
    "event_id",
    "source_system",
    "metric_value",
    "event_ts",
    "event_date",
    "processed_at",
    "pipeline_version",
)

ISSUE_PARTITIONS = ("event_date", "ingest_date", "system")
ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("system", T.StringType()),
    ]
)
ISSUE_COLUMNS = (
    "ingest_date",
    "event_id",
    "source_system",
    "event_date",
    "rule_id",
    "severity",
    "description",
    "detected_at",
)


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; every other partition stays.

    The overwrite mode is set on the write itself, so a session configured for
    static overwrite can never wipe the whole table.
    """
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partitions: Sequence[str], owned: Column | None = None) -> None:
    """Replace the partitions present in ``df`` and empty the others that the run owns.

    ``owned`` is a condition on the partition columns: what the run would have
    written, had its input held such rows.  A re-run over corrected input so
    leaves no row of the earlier run.  New rows are written first; a run that
    stops in between converges when it is restarted.
    """
    overwrite_partitions(df, path, partitions)
    if owned is None:
        return
    spark, schema = df.sparkSession, df.schema
    folder = F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1).alias("_folder")
    stored = read_partitioned(spark, path, schema).where(owned).select(*partitions, folder).distinct()
    # Empty text is stored in the NULL partition.
    keys = [F.nullif(c, F.lit("")) if schema[c].dataType == T.StringType() else F.col(c) for c in partitions]
    written = df.select(*[key.alias(f"_new_{c}") for key, c in zip(keys, partitions)]).distinct()
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in partitions))
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partitions]))
    for row in stored.join(written, same, "left_anti").select("_folder").collect():
        nothing.write.mode("overwrite").parquet(unquote(row[0]))  # Spark gives file paths as URIs


def read_days(spark: SparkSession, path: str, schema: T.StructType, day_column: str, days) -> DataFrame:
    """The stored rows of some days of a table whose first partition column is ``day_column``.

    Only the folders of those days are listed; days (or a table) that don't
    exist yet have no rows.
    """
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat() for day in days)
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{day_column}={{{names}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, day_column: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` the table does not hold on the days of ``df``.

    Earlier rows of the same day stay, and running again over the same input adds nothing.
    """
    days = [row[0] for row in df.select(day_column).distinct().collect()]
    stored = read_days(df.sparkSession, path, df.schema, day_column, days).select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys))
    new = df.join(stored, same, "left_anti")
    new.hint("rebalance", day_column).write.mode("append").partitionBy(day_column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a fixed schema (partition types are never inferred)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


# -- silver -----------------------------------------------------------------


def merge_silver(clean: DataFrame, path: str, owned: Column | None = None) -> None:
    """Store cleaned rows so that each ingest day's run replaces only its own rows.

    Partitioned by system, event day and ingest day: re-running a day (or a
    range) rewrites exactly the partitions of those ingest days, and late rows
    that fall into an older event day sit beside that day's rows instead of
    replacing them.  For ``owned`` see ``replace_partitions``.
    """
    replace_partitions(clean.select(*SILVER_DATA_COLUMNS, *SILVER_PARTITIONS), path, SILVER_PARTITIONS, owned)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver table with the clean-event column order; '' systems read back as NULL."""
    return read_partitioned(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


OVERWRITE_PARTITIONS = ("source_system", "event_date")
OVERWRITE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def overwrite_silver(clean: DataFrame, path: str) -> None:
    """Plain partition overwrite by (system, event day), ingest day kept as a column.

    Each (system, day) partition present in ``clean`` is replaced wholesale, so
    one late row can replace a whole earlier day of that system.  When
    ``clean`` spans several ingest days it is first reduced to what running them
    one by one in ascending order leaves: in each partition, only the rows of
    its latest ingest day.  '' and NULL systems share one partition.

    ``clean`` is read twice, so it should be stored when it spans much.
    """
    part_system = F.when(F.col("source_system") != "", F.col("source_system"))
    rows = clean.withColumn("source_system", part_system)
    latest = rows.groupBy("source_system", "event_date").agg(F.max("ingest_date").alias("_last_ingest"))
    keep = rows.join(
        F.broadcast(latest),  # one row per partition, so that only the rows to keep are moved
        rows["source_system"].eqNullSafe(latest["source_system"])
        & rows["event_date"].eqNullSafe(latest["event_date"])
        & (rows["ingest_date"] == latest["_last_ingest"]),
        "left_semi",
    )
    overwrite_partitions(keep.select(*[f.name for f in OVERWRITE_SCHEMA.fields]), path, OVERWRITE_PARTITIONS)


def read_overwritten_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, OVERWRITE_SCHEMA).select(*SILVER_COLUMNS)


# -- issues -------------------------------------------------------------------


def store_issues(issues: DataFrame, path: str, owned: Column | None = None) -> None:
    """Persist issue rows partitioned by event day, ingest day and system.

    A run restricted to one system so writes and clears that system's partitions
    only (``owned``, see ``replace_partitions``).  '' and NULL names share a
    partition; the name itself is also an ordinary column and reads back unchanged.
    """
    rows = issues.withColumn("system", F.nullif("source_system", F.lit("")))
    replace_partitions(rows.select(*[f.name for f in ISSUE_SCHEMA.fields]), path, ISSUE_PARTITIONS, owned)


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, ISSUE_SCHEMA).select(*ISSUE_COLUMNS)


# -- quarantine, counts, outbox -------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


def store_quarantine(bad_lines: DataFrame, path: str, owned: Column | None = None) -> None:
    """Malformed lines, one partition per ingest day."""
    replace_partitions(bad_lines.select(*[f.name for f in QUARANTINE_SCHEMA.fields]), path, ("ingest_date",), owned)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, QUARANTINE_SCHEMA).select(
        "seq", "ingest_date", "file_name", "line_no", "line"
    )


def store_by_day(df: DataFrame, path: str, day_columns: Sequence[str], owned: Column | None = None) -> None:
    """Small per-day tables (run counts, alert outbox): one partition per day key."""
    replace_partitions(df, path, tuple(day_columns), owned)
