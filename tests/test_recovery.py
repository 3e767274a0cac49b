"""Recovered event ids against a search of all pairs; all reports are made up."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import brute_force
import pytest

from ledgerlens.operators import recovery
from ledgerlens.plans import reconciliation

START = datetime(2024, 1, 15, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def usable(event_id):
    return event_id is not None and event_id.strip() != "" and event_id != "unassigned"


def plain_matches(records, max_gap):
    """{seq: (system, event id, system, seconds, difference)} of the records without an id."""
    named = [{**r, "source_system": brute_force.norm(r["source_system"])} for r in records]
    uses = {(r["source_system"], r["event_id"]) for r in named}
    whole = [r for r in named if r["source_system"] and r["event_ts"] and r["metric_value"] is not None]
    offered = [r for r in whole if usable(r["event_id"])]
    found = {r["seq"]: (r["source_system"], None, None, None, None) for r in named if not usable(r["event_id"])}
    for r in whole:
        if usable(r["event_id"]):
            continue
        best = None
        for other in offered:
            gap = abs(r["event_ts"] - other["event_ts"])
            difference = abs(Decimal(str(r["metric_value"])) - Decimal(str(other["metric_value"])))
            if gap > max_gap or difference > 10 or (r["source_system"], other["event_id"]) in uses:
                continue
            if r["source_system"] != other["source_system"]:
                rank = difference, gap, brute_force.cp_key(other["event_id"]), brute_force.cp_key(other["source_system"])
                best = min(best or (rank, other), (rank, other), key=lambda x: x[0])
        if best:
            (difference, gap, *_), other = best
            found[r["seq"]] = (r["source_system"], other["event_id"], other["source_system"], gap.total_seconds(), float(difference))
    return found


def rows_of(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


@pytest.fixture()
def store(workdir):
    numbers = iter(range(100))

    def write(df):
        df.write.parquet(f"{workdir}/{(n := next(numbers))}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{workdir}/{n}")

    return write


def test_equals_a_search_of_all_pairs(spark, store):
    draw = random.Random(3)
    records = []
    for seq in range(700):
        value = draw.choice([0.0, -0.0, 5.0, 9.99, 10.0, 10.01, 20.0, 20.01, -3.5, round(draw.uniform(0, 90), 2), 3e18, None])
        micros = draw.choice([0, 60_000_000, 3_600_000_000, 3_600_000_001, draw.randrange(9_000_000_000)])
        records.append(
            {
                "seq": seq,
                "event_id": draw.choice([None, "", " \t", "unassigned", *(f"ord-{k}" for k in range(250))]),
                "source_system": draw.choice(["crm", " ERP", "pos", "logística", "", None]),
                "metric_value": value,
                "event_ts": draw.choice([None, *[START + timedelta(microseconds=micros)] * 9]),
            }
        )
    table = spark.createDataFrame(records, "seq bigint, event_id string, source_system string, metric_value double, event_ts timestamp")
    expected = plain_matches(records, HOUR)
    assert sum(row[1] is not None for row in expected.values()) > 5
    assert rows_of(recovery.recover_event_ids(table, store, HOUR)) == expected


def test_whole_table(spark, small_dir):
    records, _ = brute_force.load_records(f"{small_dir}/raw_metric_lines.parquet")
    got = rows_of(reconciliation.recover_event_ids(spark, small_dir))
    assert got == plain_matches(records, HOUR)
    assert any(row[1] for row in got.values())
