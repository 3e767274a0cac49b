"""Event-level reconciliation, line tracing and the scorecard, against plain Python over whole tables."""

import json
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import brute_force
import pyarrow.parquet as pq
import pytest
from helpers import lines_df

from ledgerlens.operators import reconcile, trace
from ledgerlens.plans import reconciliation
from ledgerlens.sources import raw

DAY = date(2024, 3, 5)


@pytest.fixture(scope="module")
def landed(small_dir):
    return brute_force.load_records(f"{small_dir}/raw_metric_lines.parquet")


def latest_values(records):
    """{event id: {system: latest value}}"""
    versions = defaultdict(dict)
    for r in records:
        system, t, v = brute_force.norm(r["source_system"]), r["event_ts"], r["metric_value"]
        if r["event_id"] is not None and system:
            order = (t is not None, t.timestamp() if t else 0, v is not None, v or 0)
            versions[r["event_id"]][system] = max(versions[r["event_id"]].get(system, (order, v)), (order, v), key=lambda x: x[0])
    return {event: {s: v for s, (_, v) in found.items()} for event, found in versions.items()}


def test_event_differences_and_coverage(spark, small_dir, landed):
    events = latest_values(landed[0])
    differences, shared, totals = {}, Counter(), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for event, found in events.items():
        for a, b in combinations(sorted(found, key=brute_force.cp_key), 2):
            shared[a, b] += 1
            if found[a] is None or found[b] is None:
                continue
            x, y = Decimal(str(found[a])), Decimal(str(found[b]))
            totals[a, b][0] += x
            totals[a, b][1] += y
            if abs(x - y) > 10:
                differences[event, a, b] = (found[a], found[b], float(abs(x - y)), brute_force.r2(100 * abs(x - y) / x) if x else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reconciliation.event_reconciliation(spark, small_dir).collect()}
    assert got == differences and got
    reported = Counter(s for found in events.values() for s in found)
    apart = Counter((a, b) for _, a, b in differences)
    expected = {
        (a, b): (n, reported[a] - n, reported[b] - n, apart[a, b], *(map(float, totals[a, b]) if (a, b) in totals else (None, None)))
        for (a, b), n in shared.items()
    }
    assert {tuple(r)[:2]: tuple(r)[2:] for r in reconciliation.reconciliation_coverage(spark, small_dir).collect()} == expected


def test_difference_limits(spark):
    # Made-up values: 10 apart, just over it, a zero, a missing and two huge ones.
    values = {"a": (0.1, 10.1), "b": (0.1, 10.11), "c": (0, -20), "d": (None, 50), "e": (1e30, 2e30)}
    lines = [
        json.dumps({"event_id": i, "source_system": s, "metric_value": v, "event_ts": "2024-03-05T07:00:00Z"})
        for i, pair in values.items()
        for s, v in zip(("Pos", " crm"), reversed(pair))
    ]
    got = {r.event_id: tuple(r)[1:] for r in reconcile.event_differences(raw.records(lines_df(spark, lines, DAY))).collect()}
    assert got == {
        "b": ("crm", "pos", 0.1, 10.11, 10.01, 10010.0),
        "c": ("crm", "pos", 0.0, -20.0, 20.0, None),
        "e": ("crm", "pos", 1e30, 2e30, 1e30, 100.0),
    }


def test_kinds_of_damage(spark):
    # Made-up damaged lines, each with the reason it should be filed under.
    damaged = [
        ("{ 'event_id': 'a'}", "single_quotes"),
        ('{"event_id": "a}', "truncated"),
        ('{"a": "\\"}", "b": {"c": 1}', "truncated"),
        ('{"a": 1}}', "trailing_text"),
        ('{"a": "}"} {"b": 2}', "trailing_text"),
        ('{"a": NaN, "b": "NaN"}', "nan_token"),
        ('{"a": "NaN", "b": }', "missing_value"),
        ('{"a": ":,", b: 1}', "other"),
        ("[1]", "array_or_scalar"),
        ("null", "array_or_scalar"),
        ('"a;b"', "array_or_scalar"),
        ("1,\"b\":2", "other"),
        ("a;b;c", "delimited_text"),
        ("{" + '"' + "\\n" * 20_000, "truncated"),
    ]
    got = trace.quarantine_reasons(raw.quarantine(lines_df(spark, [line for line, _ in damaged], DAY)))
    assert {r.reason: r.lines for r in got.collect()} == Counter(reason for _, reason in damaged)


def test_reasons_add_up_to_the_quarantined_lines(spark, small_dir, landed):
    found = Counter()
    for r in reconciliation.quarantine_reasons(spark, small_dir).collect():
        found[r.ingest_date] += r.lines
    assert found == Counter(day for _, day, kind in landed[1] if kind == "malformed")


def test_line_trace(spark, small_dir, landed):
    records, kinds = landed
    kept = {(r["ingest_date"], r["event_id"]): r["seq"] for r in brute_force.clean(records)}
    broken = defaultdict(list)
    for r in brute_force.clean(records):
        broken[r["seq"]] = [rule_id for rule_id, fails in brute_force.RULES if fails(r)]
    expected = {seq: (None, "blank" if kind == "blank" else "quarantined", None, None) for seq, _, kind in kinds}
    for r in records:
        best = kept[r["ingest_date"], r["event_id"]]
        mine = best == r["seq"]
        expected[r["seq"]] = (r["event_id"], "kept" if mine else "replaced", best, broken[best] if mine else None)
    rows = reconciliation.line_trace(spark, small_dir).collect()
    assert {r.seq: (r.event_id, r.outcome, r.kept_seq, r.rules) for r in rows} == expected and len(rows) == len(kinds)


def test_keys_and_types(spark, small_dir):
    names = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    days = defaultdict(list)
    for row in pq.read_table(f"{small_dir}/raw_metric_lines.parquet").to_pylist():
        for key, value in (brute_force.classify(row["line"])[1] or {}).items():
            days[key, names[type(value)]].append(row["ingest_date"])
    got = {tuple(r)[:2]: tuple(r)[2:5] for r in reconciliation.schema_drift(spark, small_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in days.items()}


def test_scorecard(spark, small_dir, landed):
    cleaned = [c for c in brute_force.clean(landed[0]) if c["event_date"]]
    health = brute_force.health(cleaned)
    apart = brute_force.divergence(health)
    got = {r.source_system: tuple(r)[1:] for r in reconciliation.system_scorecard(spark, small_dir).collect()}
    expected = {}
    for system in {c["source_system"] or None for c in cleaned}:
        own = [c for c in cleaned if (c["source_system"] or None) == system]
        days = {c["event_date"] for c in own}
        grades = Counter(row[-1] for (s, _), row in health.items() if s == system)
        expected[system] = (
            min(days), max(days), (max(days) - min(days)).days + 1 - len(days), len(own),
            sum(c["ingest_date"] > c["event_date"] for c in own), grades["OK"], grades["WARNING"], grades["CRITICAL"],
            len(brute_force.issues(own)), len({day for day, a, b in apart if system in (a, b)}),
        )
    assert got == expected
