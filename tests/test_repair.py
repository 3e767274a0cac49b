"""Rows wiped by late data come back; what is there stays as it is."""

import os
from datetime import date

from helpers import lines_df

from ledgerlens.operators.clean import clean_events
from ledgerlens.sources import lake, raw, repair

FIRST, SECOND, THIRD = date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 17)


def line(event, system, day):
    return f'{{"event_id": {event}, "source_system": {system}, "metric_value": 1, "event_ts": {day}}}'


def damaged(spark, path):
    """A table loaded day by day, in which each later day has wiped rows of the one before."""
    rows = [
        (FIRST, line('"a"', '"crm"', '"2024-01-15T01:00:00Z"')),
        (FIRST, line('"b"', '"crm"', '"2024-01-15T02:00:00Z"')),
        (FIRST, line('"c"', '"erp"', '"2024-01-15T02:00:00Z"')),
        (FIRST, line("null", '""', "null")),
        (SECOND, line('"a"', '"CRM"', '"2024-01-15T03:00:00Z"')),
        (SECOND, line('"d"', "null", "null")),
        (THIRD, line('"e"', '"crm"', '"2024-01-15T04:00:00Z"')),
    ]
    cleaned = clean_events(raw.records(lines_df(spark, rows)), "2024-01-18T00:00:00Z")
    for day in (FIRST, SECOND, THIRD):
        lake.overwrite_silver(cleaned.where(f"ingest_date = DATE'{day}'"), path)
    return cleaned


def contents(spark, path):
    return sorted(lake.read_overwritten_silver(spark, path).collect(), key=str)


def files(path):
    return {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns
            for folder, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_lost_rows_are_restored_once(spark, workdir):
    path = f"{workdir}/silver"
    cleaned = damaged(spark, path)
    before = files(path)
    report = repair.restore_lost_rows(cleaned, path, f"{workdir}/first")
    assert {tuple(map(str, r)) for r in report.collect()} == {
        ("crm", "2024-01-15", "1", "3", str([FIRST, SECOND])),
        ("None", "None", "1", "1", str([FIRST])),
    }
    assert contents(spark, path) == sorted(cleaned.selectExpr(
        *[f"nullif({c}, '') AS {c}" if c == "source_system" else c for c in lake.SILVER_COLUMNS]).collect(), key=str)
    after = files(path)
    assert before.items() <= after.items() and not any("erp" in name for name in after.keys() - before.keys())
    assert repair.restore_lost_rows(cleaned, path, f"{workdir}/second").count() == 0
    assert files(path) == after


def test_a_repair_that_stopped_is_completed(spark, workdir):
    path = f"{workdir}/silver"
    cleaned = damaged(spark, path)
    part = cleaned.where(f"event_id = 'b' AND ingest_date = DATE'{FIRST}'").select(*lake.OVERWRITE_SCHEMA.names)
    part.write.mode("append").partitionBy(*lake.OVERWRITE_PARTITIONS).parquet(path)
    assert repair.restore_lost_rows(cleaned, path, f"{workdir}/rest").count() == 2
    assert len(contents(spark, path)) == cleaned.count() == 7


def test_days_gone_whole_are_not_stored_or_cached_again(spark, workdir, monkeypatch):
    def refuse(*_):
        raise AssertionError("the events were cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    cleaned = damaged(spark, f"{workdir}/silver")
    assert repair.restore_lost_rows(cleaned, f"{workdir}/silver", f"{workdir}/work").count() == 2
    assert spark.read.schema(lake.OVERWRITE_SCHEMA).parquet(f"{workdir}/work/rows").count() == 0
