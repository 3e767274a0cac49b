"""Landed files loaded as a stream, against the daily job on the same lines; all reports are made up."""

import json
import os
import random
from datetime import date

import pytest
from helpers import lines_df

from ledgerlens.operators import clean, rules
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.sources import lake, raw
from ledgerlens.streaming import landed_stream

RUN = "2024-02-01T00:00:00Z"
DAYS = ["2024-01-15", "2024-01-16", "2024-01-17"]


def made_up_lines():
    draw = random.Random(2)
    found = []
    for i in range(240):
        report = {
            "event_id": draw.choice([None, "unassigned", *(f"ord-{k}" for k in range(30))]),
            "source_system": draw.choice(["crm", " CRM", "erp", None]),
            "metric_value": draw.choice([-1, 5, 12.5, 2_000_000]),
            "event_ts": f"2024-01-1{draw.randrange(4, 8)}T0{draw.randrange(9)}:00:00Z",
        }
        found.append((draw.choice(DAYS), "{cut" if i % 40 == 0 else json.dumps(report)))
    found.append((DAYS[0], '{"event_id":"carriage",\r"metric_value":1}'))
    return found


def land(root, files):
    for name, day, rows in files:
        folder = f"{root}/{day if day.startswith('_') else f'event_date={day}'}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.writelines(f"{row}\n" for row in rows)


def in_files(lines, seed):
    """Each day's lines in several files, in any order."""
    draw = random.Random(seed)
    files = {}
    for day, line in draw.sample(lines, len(lines)):
        files.setdefault((f"part-{draw.randrange(3)}.jsonl", day), []).append(line)
    return [(name, day, rows) for (name, day), rows in draw.sample(sorted(files.items()), len(files))]


@pytest.fixture()
def expected(spark):
    table = lines_df(spark, [(date.fromisoformat(day), line) for day, line in made_up_lines()])
    return clean.clean_events(raw.records(table), RUN)


def same_rows(a, b):
    columns = [c for c in a.columns if c != "detected_at"]
    return a.select(columns).exceptAll(b.select(columns)).isEmpty() and b.select(columns).exceptAll(a.select(columns)).isEmpty()


@pytest.mark.parametrize(("seed", "files_per_batch"), [(1, 2), (2, 100)])
def test_any_arrival_gives_the_table_of_the_daily_job(spark, workdir, expected, seed, files_per_batch):
    root = workdir.removeprefix("file:")
    files, paths = in_files(made_up_lines(), seed), LakePaths(f"{workdir}/lake")
    land(f"{root}/raw", [("x.jsonl", "_quarantine", ["{never read"])])
    for some in (files[:5], files[5:]):  # the second half lands after the first was loaded
        land(f"{root}/raw", some)
        landed_stream.stream_landed_ingest(raw.stream_landed_files(spark, f"{workdir}/raw", files_per_batch), paths, run_ts=RUN)
    assert same_rows(lake.read_silver(spark, paths.silver), expected)
    assert same_rows(lake.read_issues(spark, paths.issues), rules.find_issues(expected, None, RUN))
    quarantined = landed_stream.read_quarantine(spark, paths).collect()
    assert [row.line for row in quarantined] == ["{cut"] * 6
    assert len({(row.file_name, row.line_no) for row in quarantined}) == 6


def test_a_restart_neither_loses_nor_doubles_rows(spark, workdir, expected, monkeypatch):
    root = workdir.removeprefix("file:")
    land(f"{root}/raw", in_files(made_up_lines(), 3))
    paths, store, calls = LakePaths(f"{workdir}/lake"), lake.store_issues, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made-up failure after the silver write")
        store(*args)

    monkeypatch.setattr(lake, "store_issues", failing)
    stream = raw.stream_landed_files(spark, f"{workdir}/raw", 3)
    with pytest.raises(Exception, match="made-up failure"):
        landed_stream.stream_landed_ingest(stream, paths, run_ts=RUN)
    landed_stream.stream_landed_ingest(stream, paths, run_ts=RUN)
    assert len(calls) > 3
    assert same_rows(lake.read_silver(spark, paths.silver), expected)
    assert landed_stream.read_quarantine(spark, paths).count() == 6


def test_a_carriage_return_does_not_end_a_line(spark, workdir):
    land(workdir.removeprefix("file:"), [("a.jsonl", DAYS[0], ['{"event_id":"a",\r"metric_value":1}', "{b\r"])])
    lines = raw.read_landed_files(spark, workdir)
    assert [(r.event_id, r.metric_value) for r in raw.records(lines).collect()] == [("a", 1.0)]
    assert [(r.line_no, r.line) for r in raw.quarantine(lines).collect()] == [(2, "{b\r")]
    assert raw.landed_days(spark, workdir)[0].isoformat() == DAYS[0]
