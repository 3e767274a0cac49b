"""Finding the event behind reports that carry no usable event id.

The event is looked for in other systems' reports of about the same value and time.  The
nearest in value wins, so the search widens step by step: first reports of exactly the
same value within a minute, then within the whole gap, then values ever further apart.
A report that finds a partner at one step has found its best one and leaves the search.
So dense data is searched in narrow cells only, and wide ones see what is left.

Each step is an equality join on cells of value and time; the searching report, of which
there are fewer, looks into the neighbouring cells too.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.json_values import is_blank
from ledgerlens.operators.clean import normalize_name
from ledgerlens.operators.reconcile import apart, exact_decimal

PLACEHOLDERS = ("unassigned",)
VALUE_LIMIT = 10
#: A step's cells are a little wider than its reach, so that rounding never skips a cell.
MARGIN = 1.001
MATCH_COLUMNS = ("matched_event_id", "matched_system", "seconds_apart", "value_diff")


def has_usable_id(event_id: Column, placeholders=PLACEHOLDERS) -> Column:
    """Whether an id names an event: not NULL, white space or a placeholder."""
    return F.coalesce(~is_blank(event_id) & ~event_id.isin(*placeholders), F.lit(False))


def _steps(max_gap: float, limit: float) -> list[tuple[float, float]]:
    """How far values and seconds may be apart, widening; among equal values the nearest time wins."""
    return [(0, min(60, max_gap)), (0, max_gap), (limit / 100, max_gap), (limit / 10, max_gap), (limit, max_gap)]


def _cells(value_reach: float, seconds: float, neighbours: bool) -> list[Column]:
    around = F.explode(F.array(*map(F.lit, (-1, 0, 1)))) if neighbours else F.lit(0)
    time = F.floor(F.unix_micros("event_ts") / (MARGIN * max(seconds, 1) * 1_000_000))
    value = F.floor(F.col("metric_value") / (MARGIN * value_reach)) if value_reach else F.col("metric_value")
    return [time.alias("_time"), value.alias("_value"), around.alias("_around")]


def _nearest(seeking: DataFrame, events: DataFrame, value_reach: float, seconds: float) -> DataFrame:
    """The best partner of each report that has one within reach: ``seq`` and ``match``."""
    wanted = seeking.select("*", *_cells(value_reach, seconds, True)).withColumn("_time", F.col("_time") + F.col("_around"))
    if value_reach:
        wanted = wanted.drop("_around").select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_around"))
        wanted = wanted.withColumn("_value", F.col("_value") + F.col("_around"))
    offered = events.select(
        F.col("event_id").alias("matched_event_id"),
        F.col("source_system").alias("matched_system"),
        F.col("event_ts").alias("_ts"),
        F.col("metric_value").alias("value_b"),
        "reported_by",
        *_cells(value_reach, seconds, False)[:2],
    )
    pairs = wanted.withColumnRenamed("metric_value", "value_a").join(offered, ["_time", "_value"])
    micros = F.abs(F.unix_micros("event_ts") - F.unix_micros("_ts"))
    near = ~apart(value_reach) & (micros <= int(seconds * 1_000_000)) & ~F.array_contains("reported_by", F.col("source_system"))
    difference = F.abs(exact_decimal(F.col("value_a")) - exact_decimal(F.col("value_b")))
    rank = F.struct(
        F.coalesce(difference, F.abs(F.col("value_a") - F.col("value_b")).cast("decimal(38,21)")).alias("difference"),
        micros.alias("micros"),
        "matched_event_id",
        "matched_system",
    )
    return pairs.where(near).groupBy("seq").agg(F.min(rank).alias("match"))


def recover_event_ids(records: DataFrame, store, max_gap: timedelta = timedelta(hours=1), limit: float = VALUE_LIMIT) -> DataFrame:
    """One row per record without a usable event id, with the event of another system that comes closest.

    A partner reports at most ``limit`` more or less, at most ``max_gap`` earlier or later, under an id that
    the record's own system never uses.  The nearest in value wins, then the nearest in time, then the
    first id and system in code-point order.  ``matched_event_id``, ``matched_system``, ``seconds_apart`` and
    ``value_diff`` are NULL without a partner, as for records that lack a time, value or system.

    ``store`` writes a DataFrame to a table and returns it read back; what a step finds is used twice.
    """
    named = records.select("seq", "event_id", normalize_name(F.col("source_system")).alias("source_system"), "metric_value", "event_ts")
    named = store(named.withColumn("usable", has_usable_id(F.col("event_id"))))
    complete = F.col("metric_value").isNotNull() & F.col("event_ts").isNotNull() & (F.col("source_system") != "")

    reported = named.where(F.col("usable") & (F.col("source_system") != ""))
    systems = store(reported.groupBy("event_id").agg(F.collect_set("source_system").alias("reported_by")))
    events = store(reported.where(complete).drop("seq", "usable").distinct().join(systems, "event_id"))

    nameless = named.where(~F.col("usable")).drop("event_id", "usable")
    seeking, found = nameless.where(complete), []
    for value_reach, seconds in _steps(max_gap.total_seconds(), limit):
        found.append(store(_nearest(seeking, events, value_reach, seconds)))
        seeking = seeking.join(found[-1], "seq", "left_anti")
    matches = found[0]
    for step in found[1:]:
        matches = matches.unionByName(step)
    return nameless.join(matches, "seq", "left").select(
        "seq",
        "source_system",
        "match.matched_event_id",
        "match.matched_system",
        (F.col("match.micros") / 1_000_000).alias("seconds_apart"),
        F.col("match.difference").cast("double").alias("value_diff"),
    )
