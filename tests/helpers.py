"""Small DataFrames built by the tests."""

from datetime import date, datetime, timezone

from ledgerlens.sources.raw import LINE_SCHEMA


def lines_df(spark, rows, day=date(2024, 1, 15)):
    """Landed lines from (line) strings or (day, line) pairs; seq and line_no follow list order."""
    out = []
    for i, row in enumerate(rows):
        d, text = (row if isinstance(row, tuple) else (day, row))
        out.append((i + 1, d, f"event_date={d.isoformat()}/part-0000.jsonl", i + 1, text))
    return spark.createDataFrame(out, LINE_SCHEMA)


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def as_utc(value):
    return value.astimezone(timezone.utc) if value is not None else None
