"""Five-minute IssuesCount alarm: window sums, per-dimension alarms, states and transitions.

Windows are 300-second intervals aligned to the Unix epoch.  A period strictly
above the threshold alarms; a period without points is healthy.  State changes
are found with joins on shifted window keys rather than a global ordered window,
so nothing is funnelled through one task however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 300
THRESHOLD = 500
WINDOW_COLUMNS = ("window_start", "window_end", "points", "issues_sum", "alarm")
DIMENSIONS = ("environment", "source_system", "severity")


def _period(ts: Column) -> Column:
    return F.window(ts, f"{PERIOD_SECONDS} seconds")


def alarm_windows(points: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD) -> DataFrame:
    """Sum of points per window (and per ``by`` dimensions), flagged when above ``threshold``."""
    summed = points.groupBy(*by, _period(F.col("ts")).alias("w")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").alias("issues_sum")
    )
    return summed.select(
        *by,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "points",
        F.col("issues_sum").cast("double").alias("issues_sum"),
        F.coalesce(F.col("issues_sum") > F.lit(threshold), F.lit(False)).alias("alarm"),
    )


def _window_key(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / PERIOD_SECONDS).cast("bigint")


def alarm_states(windows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """State of every period from the first to the last window with points, gaps included.

    The period grid is a distributed ``range`` between the two bounds (two
    numbers read from the data), left-joined to the window sums; a period
    without points has a NULL sum and is 'OK'.
    """
    spark = windows.sparkSession
    keyed = windows.select(_window_key(F.col("window_start")).alias("k"), "issues_sum")
    bounds = keyed.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], "window_start timestamp, issues_sum double, state string")
    grid = spark.range(bounds.lo, bounds.hi + 1).withColumnRenamed("id", "k")
    joined = grid.join(keyed, "k", "left")
    return joined.select(
        F.timestamp_seconds(F.col("k") * PERIOD_SECONDS).alias("window_start"),
        F.col("issues_sum"),
        F.when(F.col("issues_sum") > F.lit(threshold), F.lit("ALARM")).otherwise(F.lit("OK")).alias("state"),
    )


#: Periods that one task evaluates at once, or as many as an evaluation looks back on if that is more.
BLOCK_PERIODS = 10_000
STATISTICS = {"sum": F.sum, "average": F.avg, "minimum": F.min, "maximum": F.max, "count": F.count}


def evaluate_alarm(
    points: DataFrame,
    period: int = PERIOD_SECONDS,
    statistic: str = "sum",
    threshold: float = THRESHOLD,
    periods: int = 1,
    breaching: int | None = None,
) -> DataFrame:
    """The alarm's state in every period from the first point's to the last one's.

    A period of ``period`` seconds breaches when the ``statistic`` of its points is above ``threshold``;
    one without points does not.  The state is ALARM while at least ``breaching`` (all by default) of
    the last ``periods`` periods breach.  Returns ``window_start``, ``value``, ``breaching`` and ``state``.

    The series is evaluated in blocks that also hold the end of the block before, so no task
    sees all of it.
    """
    needed = periods if breaching is None else breaching
    if not 1 <= needed <= periods:
        raise ValueError(f"{needed} breaching periods of {periods}: at least one, at most all")
    if period < 1 or int(period) != period:
        raise ValueError(f"a period lasts whole seconds, not {period}")
    if statistic not in STATISTICS:
        raise ValueError(f"statistic must be one of {', '.join(STATISTICS)}")
    key = F.floor(F.unix_seconds("ts") / period).cast("bigint")
    values = points.groupBy(key.alias("k")).agg(STATISTICS[statistic]("value").cast("double").alias("value"))
    bounds = values.agg(F.min("k"), F.max("k")).first()
    if bounds is None or bounds[0] is None:
        return points.sparkSession.createDataFrame([], "window_start timestamp, value double, breaching bigint, state string")
    grid = points.sparkSession.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", "k").join(values, "k", "left")

    length = max(BLOCK_PERIODS, periods)
    block, last = F.floor((F.col("k") - bounds[0]) / length), F.floor((F.col("k") - bounds[0] + periods - 1) / length)
    blocks = grid.select("*", block.alias("own"), F.explode(F.sequence(block, last)).alias("block"))
    looked_at = Window.partitionBy("block").orderBy("k").rowsBetween(1 - periods, 0)
    counted = blocks.withColumn("breaching", F.count_if(F.col("value") > float(threshold)).over(looked_at))
    return counted.where("own = block").select(
        F.timestamp_seconds(F.col("k") * period).alias("window_start"),
        "value",
        "breaching",
        F.when(F.col("breaching") >= needed, "ALARM").otherwise("OK").alias("state"),
    )


def alarm_transitions(windows: DataFrame) -> DataFrame:
    """Periods where the alarm state changes, the series starting healthy.

    Entering: a period in alarm whose previous period is not.  Leaving: the
    period right after an alarm period, when it is not in alarm itself and
    still lies within the observed range.  Both come from anti-joins on the
    window key shifted by one period; the last observed period is one number
    read from the data.
    """
    keyed = windows.select(_window_key(F.col("window_start")).alias("k"), "issues_sum", "alarm")
    last = keyed.agg(F.max("k").alias("hi")).first()
    hi = last.hi if last is not None and last.hi is not None else -1
    alarmed = keyed.where(F.col("alarm")).select("k")
    previous = alarmed.select((F.col("k") + 1).alias("k"))
    entering = alarmed.join(previous, "k", "left_anti").select(
        "k", F.lit("OK").alias("old_state"), F.lit("ALARM").alias("new_state")
    )
    leaving = (
        previous.join(alarmed, "k", "left_anti")
        .where(F.col("k") <= F.lit(hi))
        .select("k", F.lit("ALARM").alias("old_state"), F.lit("OK").alias("new_state"))
    )
    changes = entering.unionByName(leaving)
    sums = keyed.select("k", "issues_sum")
    return changes.join(sums, "k", "left").select(
        F.timestamp_seconds(F.col("k") * PERIOD_SECONDS).alias("window_start"),
        "old_state",
        "new_state",
        "issues_sum",
    )
