"""Reconciling systems event by event.

The first step reduces the records to one latest version per event and system
with a partial aggregate, so an id that very many records share costs one row
per system and map task.  What is left of an event is at most one value per
system; these are paired within their row, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exact import SUM_SCALE, rounded_percent, to_units
from ledgerlens.operators.clean import normalize_name
from ledgerlens.operators.reports import DIVERGENCE_LIMIT, EXACT_BELOW

DIFFERENCE_COLUMNS = ("event_id", "system_a", "system_b", "value_a", "value_b", "absolute_diff", "pct_diff")


#: Decimals that percentages are computed with.
PERCENT_SCALE = 15


def exact_decimal(value: Column, decimals: int = 21) -> Column:
    """The value as a decimal; NULL where a double is too large to have decimals.

    16 digits before the point and 21 after it leave room for a difference; a sum needs more before it.
    """
    return F.when(F.abs(value) < EXACT_BELOW, value.cast(f"decimal({28 if decimals < 21 else 37},{decimals})"))


def apart(limit: float) -> Column:
    """Whether ``value_a`` and ``value_b`` differ by more than ``limit``."""
    a, b = F.col("value_a"), F.col("value_b")
    return F.coalesce(F.abs(exact_decimal(a) - exact_decimal(b)) > exact_decimal(F.lit(float(limit))), F.abs(a - b) > float(limit))


def event_pairs(records: DataFrame) -> DataFrame:
    """The latest values of every two systems that report the same event.

    Columns ``event_id, system_a, value_a, system_b, value_b``, the systems in code
    point order; each system is also paired with itself.  The latest version has the
    greatest time, then the greatest value, over all days.  Records without an id or
    a system name are left out.
    """
    known = records.withColumn("system", normalize_name(F.col("source_system"))).where("event_id IS NOT NULL AND system <> ''")
    latest = known.groupBy("event_id", "system").agg(F.max(F.struct("event_ts", "metric_value")).alias("latest"))
    reported = F.sort_array(F.collect_list(F.struct("system", F.col("latest.metric_value").alias("value"))))
    events = latest.groupBy("event_id").agg(reported.alias("reported"))

    def with_later(a: Column, at: Column) -> Column:
        def pair(b: Column) -> Column:
            return F.struct(
                a["system"].alias("system_a"), a["value"].alias("value_a"), b["system"].alias("system_b"), b["value"].alias("value_b")
            )

        return F.transform(F.slice("reported", at + 1, F.size("reported")), pair)

    return events.select("event_id", F.inline(F.flatten(F.transform("reported", with_later))))


def with_difference(pairs: DataFrame) -> DataFrame:
    """Add ``absolute_diff`` and ``pct_diff`` (of ``value_a``), as exact decimals would give them."""
    a, b = F.col("value_a"), F.col("value_b")
    exact = F.abs(exact_decimal(a) - exact_decimal(b))
    percent = rounded_percent(to_units(exact, PERCENT_SCALE), to_units(exact_decimal(a), PERCENT_SCALE))
    large = F.abs(a - b)
    return pairs.withColumns(
        {
            "absolute_diff": F.coalesce(exact.cast("double"), large),
            "pct_diff": F.coalesce(percent, F.round(100 * large / F.nullif(a, F.lit(0.0)), 2)),
        }
    )


def event_differences(records: DataFrame, limit: float = DIVERGENCE_LIMIT) -> DataFrame:
    """Events for which two systems report values more than ``limit`` apart."""
    pairs = event_pairs(records).where("system_a <> system_b")
    return with_difference(pairs).where(apart(limit)).select(*DIFFERENCE_COLUMNS)


def coverage(records: DataFrame, limit: float = DIVERGENCE_LIMIT) -> DataFrame:
    """Per two systems with a common event: events that both or only one reports, and their totals.

    Totals are over the events for which both have a value.
    """

    def total(value: str) -> Column:
        both = F.col("value_a").isNotNull() & F.col("value_b").isNotNull()
        small = F.sum(F.when(both, exact_decimal(F.col(value), SUM_SCALE))).cast("double")
        large = F.sum(F.when(both & (F.abs(value) >= EXACT_BELOW), F.col(value)))
        return F.when(large.isNull(), small).otherwise(F.coalesce(small, F.lit(0.0)) + large)

    pairs = with_difference(event_pairs(records)).groupBy("system_a", "system_b")
    counted = pairs.agg(
        F.count("*").alias("shared"),
        F.count_if(apart(limit)).alias("differing"),
        total("value_a").alias("total_a"),
        total("value_b").alias("total_b"),
    )
    # A system's pair with itself counts all of its events.  One row per pair of systems is left here.
    own = F.when(F.col("system_a") == F.col("system_b"), F.col("shared"))
    reported_by = {side: F.max(own).over(Window.partitionBy(f"system_{side}")) for side in "ab"}
    return (
        counted.withColumns({f"only_{side}": events - F.col("shared") for side, events in reported_by.items()})
        .where("system_a <> system_b")
        .select("system_a", "system_b", "shared", "only_a", "only_b", "differing", "total_a", "total_b")
    )
