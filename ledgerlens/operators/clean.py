"""Cleaning operators: source filter, keep-latest deduplication, name normalization, lineage.

All are ``DataFrame -> DataFrame`` functions that work on many ingest days at
once; one day is just a filter.  The cleaning chain is, in order: keep the
latest version of each event (comparing raw system names), normalize the
system name, then stamp the event day and lineage columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.json_values import utc_date
from ledgerlens.session import instant_literal

PIPELINE_VERSION = "1.0.0"
ALL_SYSTEMS = "all"

CLEAN_COLUMNS = (
    "ingest_date",
    "event_id",
    "source_system",
    "metric_value",
    "event_ts",
    "event_date",
    "processed_at",
    "pipeline_version",
)


def normalize_name(name: Column) -> Column:
    """Strip leading/trailing U+0020 spaces, then lower-case (Unicode rules).

    Tabs and other white space stay; NULL stays NULL; all-space names become ''.
    """
    return F.lower(F.trim(name))


def normalize_source(df: DataFrame, column: str = "source_system") -> DataFrame:
    """Replace the system name with its normalized form."""
    return df.withColumn(column, normalize_name(F.col(column)))


def filter_source(df: DataFrame, system: str | None = ALL_SYSTEMS, exact: bool = False) -> DataFrame:
    """Keep the records of one source system; ``'all'`` (or ``None``) keeps every record.

    By default names compare after normalization on both sides, so ``' CRM '``
    matches ``'crm'``.  ``exact=True`` compares the raw value code point for
    code point.  NULL systems never match a name.
    """
    if system is None or system == ALL_SYSTEMS:
        return df
    col = F.col("source_system")
    if exact:
        return df.where(col == F.lit(system))
    return df.where(normalize_name(col) == normalize_name(F.lit(system)))


def survivor_order(system: Column | None = None, tie_breaker: str | None = "seq") -> list[Column]:
    """Sort keys that put the version to keep first.

    Greatest ``event_ts`` first, NULL last; then greatest ``metric_value``,
    NULL last; then the system name first in code-point order, NULL last; then
    the smallest ``tie_breaker`` (the ingest offset), so the choice never
    depends on input order.
    """
    system = F.col("source_system") if system is None else system
    order = [
        F.col("event_ts").desc_nulls_last(),
        F.col("metric_value").desc_nulls_last(),
        system.asc_nulls_last(),
    ]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc_nulls_last())
    return order


def keep_latest(
    df: DataFrame,
    keys: Sequence[str | Column] = ("ingest_date", "event_id"),
    null_keys: str = "group",
    order: Sequence[Column] | None = None,
    id_column: str = "event_id",
    tie_breaker: str | None = "seq",
) -> DataFrame:
    """Keep one row per key: the latest version of each event.

    ``null_keys='group'`` makes all NULL ids of a key group one key (one
    survivor); ``'keep'`` keeps every NULL-id row untouched.  Expressed as
    ``row_number() == 1`` so Catalyst plans a partial top-1 before the shuffle
    (``WindowGroupLimit``): a hot id sends at most one row per map task.
    """
    if null_keys not in ("group", "keep"):
        raise ValueError("null_keys must be 'group' or 'keep'")
    if tie_breaker and tie_breaker not in df.columns:
        tie_breaker = None
    partition = [F.col(k) if isinstance(k, str) else k for k in keys]
    if null_keys == "keep":
        # A NULL id becomes a key of its own through its unique ingest offset.
        partition.append(F.when(F.col(id_column).isNull(), F.col("seq")))
    ranking = list(order) if order is not None else survivor_order(tie_breaker=tie_breaker)
    window = Window.partitionBy(*partition).orderBy(*ranking)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def stamp_lineage(df: DataFrame, run_ts: datetime | str | None, version: str = PIPELINE_VERSION) -> DataFrame:
    """Add ``event_date`` (UTC day of ``event_ts``), ``processed_at`` and ``pipeline_version``."""
    return df.withColumns(
        {
            "event_date": utc_date(F.col("event_ts")),
            "processed_at": instant_literal(run_ts),
            "pipeline_version": F.lit(version),
        }
    )


def clean_events(
    records: DataFrame,
    run_ts: datetime | str | None,
    keys: Sequence[str] = ("ingest_date", "event_id"),
    null_keys: str = "group",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The cleaning chain: keep latest (raw names), normalize the system, stamp lineage.

    Validation never removes rows; negative, outlier and NULL-field rows stay.
    ``extra_columns`` are carried from the surviving record unchanged.
    """
    latest = keep_latest(records, keys=keys, null_keys=null_keys)
    cleaned = stamp_lineage(normalize_source(latest), run_ts)
    return cleaned.select(*CLEAN_COLUMNS, *extra_columns)
