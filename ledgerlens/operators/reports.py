"""Reports over the silver table: daily health, daily averages and cross-system divergence.

Every report aggregates first (one row per system and event day) and only then
joins or sorts, so the expensive part is one partial/final hash aggregate over
the silver rows; the self-join of the divergence report sees only
systems x days rows.  Averages and percentages are exact (see
``ledgerlens.functions.exact``).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.exact import SUM_SCALE, rounded_mean, rounded_percent, to_units
from ledgerlens.operators.clean import normalize_name
from ledgerlens.operators.rules import Rule, violation_count

OUTLIER_LIMIT = 1_000_000
# Doubles from here on hold no fractions; they are summed as doubles, all others exactly.
EXACT_BELOW = 1e16
WARNING_RATE_PERCENT = 5
DIVERGENCE_LIMIT = 10

#: The characters with the Unicode property White_Space.
UNICODE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

HEALTH_COLUMNS = (
    "source_system",
    "event_date",
    "record_count",
    "avg_value",
    "min_value",
    "max_value",
    "negative_count",
    "outlier_count",
    "issues_pct",
    "health_status",
)
AVERAGE_COLUMNS = ("source_system", "event_date", "avg_value", "record_count")
PAIR_COLUMNS = ("event_date", "system_a", "system_b", "avg_a", "avg_b")
DIVERGENCE_COLUMNS = (*PAIR_COLUMNS, "absolute_diff", "pct_diff")


def on_day(silver: DataFrame, day: date | str | None) -> DataFrame:
    """Rows of one event day, or of every non-NULL event day when ``day`` is None."""
    if day is None:
        return silver.where(F.col("event_date").isNotNull())
    the_day = day if isinstance(day, date) else date.fromisoformat(str(day))
    return silver.where(F.col("event_date") == F.lit(the_day))


def value_sums(silver: DataFrame, by: Sequence[str] = ("source_system", "event_date"), with_health: bool = True) -> DataFrame:
    """Counts and sums per group, from which the figures of any union of groups follow."""
    value = F.col("metric_value")
    aggs = [
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.when(F.abs(value) < EXACT_BELOW, to_units(value, SUM_SCALE))).alias("unit_sum"),
        F.sum(F.when(F.abs(value) >= EXACT_BELOW, value)).alias("large_sum"),
        F.count(value).alias("value_count"),
    ]
    if with_health:
        aggs += [
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count_if(value < 0).alias("negative_count"),
            F.count_if(value > OUTLIER_LIMIT).alias("outlier_count"),
        ]
    return silver.groupBy(*by).agg(*aggs)


def merged_sums(sums: DataFrame) -> DataFrame:
    """The sums of several ingest days put together, one row per system and event day.

    Adds ``ingest_days``, how many ingest days have a share in the row, and ``last_ingest_date``.
    """
    added = ("record_count", "unit_sum", "large_sum", "value_count", "negative_count", "outlier_count")
    return sums.groupBy("source_system", "event_date").agg(
        *[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in added],
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.count_distinct("ingest_date").alias("ingest_days"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def with_average(sums: DataFrame, scale: int = 2) -> DataFrame:
    """Add ``avg_value``, the exactly rounded average of the values behind the sums."""
    exact = rounded_mean(F.col("unit_sum"), F.col("value_count"), scale, SUM_SCALE)
    small_sum = F.coalesce(F.col("unit_sum").cast("double") / 10**SUM_SCALE, F.lit(0.0))
    with_large = F.round((small_sum + F.col("large_sum")) / F.col("value_count"), scale)
    return sums.withColumn("avg_value", F.when(F.col("large_sum").isNull(), exact).otherwise(with_large))


def daily_averages(silver: DataFrame, day: date | str | None = None, scale: int = 2) -> DataFrame:
    """Average (exactly rounded to two places) and row count per system and event day.

    ``record_count`` counts every row, NULL values included; the average skips
    NULLs and is NULL when all values are.  Flagged values count like any other.
    """
    return with_average(value_sums(on_day(silver, day), with_health=False), scale).select(*AVERAGE_COLUMNS)


def health_status(negative_count, record_count):
    """OK with no negatives; WARNING while negatives are under 5% of rows; else CRITICAL."""
    return (
        F.when(negative_count == 0, F.lit("OK"))
        .when(negative_count * F.lit(100) < record_count * F.lit(WARNING_RATE_PERCENT), F.lit("WARNING"))
        .otherwise(F.lit("CRITICAL"))
    )


def with_health_status(stats: DataFrame) -> DataFrame:
    """Add ``issues_pct`` and ``health_status`` from the share of negative values."""
    return stats.withColumns(
        {
            "issues_pct": rounded_percent(F.col("negative_count"), F.col("record_count")),
            "health_status": health_status(F.col("negative_count"), F.col("record_count")),
        }
    )


def daily_health(
    silver: DataFrame,
    day: date | str | None = None,
    scale: int = 2,
    ordered: bool = True,
    worst_first: bool = False,
) -> DataFrame:
    """Health grade of each system per event day from its share of negative values.

    Ordered as text by status descending (WARNING, OK, CRITICAL), then by row
    count descending; ``worst_first`` puts CRITICAL first instead.  Ties fall
    back to event day and system so the order is total.
    """
    report = with_health_status(with_average(value_sums(on_day(silver, day)), scale)).select(*HEALTH_COLUMNS)
    if not ordered:
        return report
    if worst_first:
        rank = F.when(F.col("health_status") == "CRITICAL", 0).when(F.col("health_status") == "WARNING", 1).otherwise(2)
        first = rank.asc()
    else:
        first = F.col("health_status").desc()
    return report.orderBy(
        first,
        F.col("record_count").desc(),
        F.col("event_date").asc_nulls_last(),
        F.col("source_system").asc_nulls_last(),
    )


def system_pairs(averages: DataFrame) -> DataFrame:
    """Every two distinct non-NULL systems reporting on the same event day, once each.

    An equi-join on the day with ``a.system < b.system`` (code-point order) as
    the residual condition, over the small per-day averages table.
    """
    known = averages.where(F.col("source_system").isNotNull() & F.col("event_date").isNotNull())
    a = known.select(
        F.col("event_date"), F.col("source_system").alias("system_a"), F.col("avg_value").alias("avg_a")
    )
    b = known.select(
        F.col("event_date").alias("_day_b"),
        F.col("source_system").alias("system_b"),
        F.col("avg_value").alias("avg_b"),
    )
    joined = a.join(b, (a["event_date"] == b["_day_b"]) & (a["system_a"] < b["system_b"]), "inner")
    return joined.select(*PAIR_COLUMNS)


def divergence(pairs: DataFrame, limit: float = DIVERGENCE_LIMIT, ordered: bool = True) -> DataFrame:
    """Pairs whose rounded daily averages differ by strictly more than ``limit``.

    ``absolute_diff`` is |avg_a - avg_b|; ``pct_diff`` is 100 * absolute_diff /
    avg_a rounded to two places (NULL when avg_a is 0), so it is relative to
    the first system in code-point order.  Computed in exact cents, and in
    doubles where an average is too large to have cents.
    """
    a, b = F.col("avg_a"), F.col("avg_b")
    exact = F.greatest(F.abs(a), F.abs(b)) < EXACT_BELOW
    a_units = to_units(F.when(exact, a))
    diff_units = F.abs(a_units - to_units(F.when(exact, b)))
    large_pct = F.round(100 * F.abs(a - b) / F.nullif(a, F.lit(0.0)), 2)
    out = (
        pairs.withColumns(
            {
                "absolute_diff": F.when(exact, (diff_units / F.lit(100)).cast("double")).otherwise(F.abs(a - b)),
                "pct_diff": F.when(exact, rounded_percent(diff_units, a_units)).otherwise(large_pct),
            }
        )
        .where(F.col("absolute_diff") > float(limit))
        .select(*DIVERGENCE_COLUMNS)
    )
    if not ordered:
        return out
    return out.orderBy(
        F.col("pct_diff").desc_nulls_last(),
        F.col("event_date").asc(),
        F.col("system_a").asc(),
        F.col("system_b").asc(),
    )


def divergence_episodes(apart: DataFrame) -> DataFrame:
    """Each unbroken run of days on which two systems diverge, with its length, peak and earliest peak day.

    ``apart`` is the divergence report of all days.  A pair's days count up with its rows within an episode,
    so the difference of the two names the episode.
    """
    in_order = Window.partitionBy("system_a", "system_b").orderBy("event_date")
    episode = F.date_sub("event_date", F.row_number().over(in_order))
    peak = F.max(F.struct("absolute_diff", (-F.unix_date("event_date")).alias("earlier"), "event_date"))
    return (
        apart.withColumn("episode", episode)
        .groupBy("system_a", "system_b", "episode")
        .agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"), F.count("*").alias("days"), peak.alias("peak"))
        .select(
            "system_a",
            "system_b",
            "first_day",
            "last_day",
            "days",
            F.col("peak.absolute_diff").alias("peak_diff"),
            F.col("peak.event_date").alias("peak_day"),
        )
    )


def value_outliers(clean: DataFrame, factor: float = 100) -> DataFrame:
    """Events above ``factor`` times their own system's typical value, the middle of all its values.

    The middle comes from a mergeable summary and is off by half a percent of the ranks at most.  NULL and ''
    are systems of their own; one whose typical value is not positive has no outliers.
    """
    typical = clean.groupBy("source_system").agg(F.percentile_approx("metric_value", 0.5, 200).alias("typical_value"))
    typical = typical.where("typical_value > 0").withColumnRenamed("source_system", "_system")
    above = F.col("metric_value") > F.lit(float(factor)) * F.col("typical_value")
    return clean.join(typical, F.col("source_system").eqNullSafe(F.col("_system")) & above).select(
        "ingest_date", "event_id", "source_system", "metric_value", "typical_value"
    )


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Names without differences of compatibility, composition, case and surrounding white space."""
    return names.map(lambda name: unicodedata.normalize("NFKC", name).casefold().strip(UNICODE_SPACE))


def unified_systems(records: DataFrame) -> DataFrame:
    """One row per system, whose names may be written with different characters.

    Names are counted first, so only distinct ones are folded.  ``source_system`` is the name with the most
    records, ``names`` are all of them, ``split_records`` the records under another name.
    """
    counted = records.groupBy(normalize_name(F.col("source_system")).alias("name")).agg(F.count("*").alias("n"))
    known = counted.where("name IS NOT NULL").withColumn("system", _folded("name")).where("system <> ''")
    grouped = known.groupBy("system").agg(
        F.min(F.struct((-F.col("n")).alias("order"), "name", "n")).alias("main"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n").alias("records"),
    )
    return grouped.select(
        F.col("main.name").alias("source_system"), "names", "records", (F.col("records") - F.col("main.n")).alias("split_records")
    )


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Cleaned events whose event day differs from their folder day (or is unknown)."""
    off = clean.where(F.col("event_date").isNull() | (F.col("event_date") != F.col("ingest_date")))
    counted = off.groupBy("ingest_date", "event_date").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "ingest_date",
        "event_date",
        F.datediff(F.col("ingest_date"), F.col("event_date")).cast("int").alias("days_late"),
        "rows",
    )


def system_spellings(records: DataFrame) -> DataFrame:
    """Each raw spelling of a system name, its normalized form and how often it occurs."""
    return (
        records.groupBy(F.col("source_system").alias("raw_source_system"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("raw_source_system", normalize_name(F.col("raw_source_system")).alias("source_system"), "records")
    )


def system_scorecard(silver: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per system (NULL is one too) over all event days.

    Counts its days without rows, rows, late rows, days by health status, rule
    violations, and the days on which its average differs from another system's.
    """
    dated = on_day(silver, None)
    rows = dated.groupBy("source_system").agg(
        F.count_if(F.col("ingest_date") > F.col("event_date")).alias("late_records"),
        F.sum(violation_count(rules)).cast("bigint").alias("issues"),
    )
    status = F.col("health_status")
    days = (
        daily_health(dated, ordered=False)
        .groupBy("source_system")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count("*").alias("_days"),
            F.sum("record_count").cast("bigint").alias("records"),
            *[F.count_if(status == name.upper()).alias(f"{name}_days") for name in ("ok", "warning", "critical")],
        )
    )
    apart = divergence(system_pairs(daily_averages(dated)), ordered=False)
    diverging = (
        apart.select("event_date", F.explode(F.array("system_a", "system_b")).alias("_diverging"))
        .groupBy("_diverging")
        .agg(F.count_distinct("event_date").alias("diverging_days"))
    )
    rows = rows.withColumnRenamed("source_system", "_system")
    return (
        days.join(rows, F.col("source_system").eqNullSafe(F.col("_system")))
        .join(diverging, F.col("source_system") == F.col("_diverging"), "left")
        .select(
            "source_system",
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1 - F.col("_days")).cast("bigint").alias("missing_days"),
            "records",
            "late_records",
            "ok_days",
            "warning_days",
            "critical_days",
            "issues",
            F.coalesce("diverging_days", F.lit(0)).cast("bigint").alias("diverging_days"),
        )
    )
