"""Restoring rows that late data has wiped from a silver table of (system, event day) partitions.

Where each run overwrites whole partitions, a late row replaces the rows of earlier
ingest days.  The landed lines still hold them.  Per partition and ingest day, a
count and a digest of the event ids show whether rows are missing.  Groups that are
gone whole come back as they are; only those held in part are compared row by row.

Lost rows are appended, so files already there stay as they are.  A repair that
stopped part-way has restored some of the rows, and the next one restores the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources import lake

GROUP = (*lake.OVERWRITE_PARTITIONS, "ingest_date")


def _same(left: DataFrame, right: DataFrame, columns) -> Column:
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))


def _groups(wanted: DataFrame, table: DataFrame) -> DataFrame:
    """Per group, its rows in either table and whether it is ``gone`` or held in part (``damaged``)."""
    rows = wanted.select(*GROUP, "event_id", F.lit(1).alias("due")).unionAll(table.select(*GROUP, "event_id", F.lit(0).alias("due")))
    counted = rows.groupBy(*GROUP).agg(
        F.sum("due").alias("due"), F.sum(1 - F.col("due")).alias("held"), F.bit_xor(F.xxhash64("event_id")).alias("unmatched")
    )
    differ = (F.col("due") > 0) & ((F.col("due") != F.col("held")) | (F.col("unmatched") != 0))
    gone = F.col("held") == 0
    return counted.select(*GROUP, "due", "held", gone.alias("gone"), (differ & ~gone).alias("damaged"))


def restore_lost_rows(clean: DataFrame, path: str, work: str) -> DataFrame:
    """Append the rows of ``clean`` that the table at ``path`` lacks; returns what was restored.

    ``clean`` holds the cleaned events of all landed lines, an event id once per ingest day
    (null counts as one).  It is read more than once, so it should be stored.  ``work`` is a new
    folder for the report and what leads to it.

    The report has one row per partition that lacked rows: ``rows_before``, ``rows_restored`` and
    ``lost_days``, the ingest days of the restored rows.  '' and NULL systems share a partition.
    """
    spark = clean.sparkSession
    wanted = clean.withColumn("source_system", F.nullif("source_system", F.lit(""))).select(*lake.OVERWRITE_SCHEMA.names)
    table = lake.read_partitioned(spark, path, lake.OVERWRITE_SCHEMA)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def of_groups(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(chosen), _same(rows, chosen, GROUP), "left_semi")

    groups = stored(_groups(wanted, table), "groups")
    gone, damaged = (groups.where(kind).select(*GROUP) for kind in ("gone", "damaged"))
    suspects, present = of_groups(wanted, damaged), of_groups(table, damaged).select(*GROUP, "event_id")
    lost = stored(suspects.join(present, _same(suspects, present, (*GROUP, "event_id")), "left_anti"), "rows")

    of_gone = groups.select(*GROUP, "held", F.when(F.col("gone"), F.col("due")).otherwise(0).alias("restored"))
    of_damaged = lost.groupBy(*GROUP).agg(F.lit(0).cast("bigint").alias("held"), F.count("*").alias("restored"))
    report = (
        of_gone.unionAll(of_damaged)
        .groupBy(*lake.OVERWRITE_PARTITIONS)
        .agg(
            F.sum("held").alias("rows_before"),
            F.sum("restored").alias("rows_restored"),
            F.sort_array(F.collect_set(F.when(F.col("restored") > 0, F.col("ingest_date")))).alias("lost_days"),
        )
        .where("rows_restored > 0")
    )
    report = stored(report, "report")  # before the table changes
    restored = of_groups(wanted, gone).unionAll(lost)
    restored.hint("rebalance", *lake.OVERWRITE_PARTITIONS).write.mode("append").partitionBy(*lake.OVERWRITE_PARTITIONS).parquet(path)
    return report
