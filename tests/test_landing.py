"""Re-delivered lines and revised reports, against brute force."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

import brute_force
from helpers import lines_df
from ledgerlens.operators import landing
from ledgerlens.plans import cleaning

D1, D2, D3 = date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 17)


def test_repeated_lines_small(spark):
    # Made-up landings: one line delivered three times over three days, one blank repeated.
    rows = [(D1, '{"a": 1}'), (D1, '{"a": 1}'), (D2, '{"b": 2}'), (D3, '{"a": 1}'), (D2, ""), (D3, "")]
    got = sorted(tuple(r) for r in landing.repeated_lines(lines_df(spark, rows)).collect())
    assert got == [(D1, 0, 1), (D3, 2, 1)]


def test_repeated_lines_whole_table(spark, small_dir):
    table = pq.read_table(f"{small_dir}/raw_metric_lines.parquet").to_pylist()
    first = {}
    expected = defaultdict(int)
    for r in sorted(table, key=lambda r: r["seq"]):
        if r["line"].strip() == "":
            continue
        if r["line"] in first:
            expected[(r["ingest_date"], (r["ingest_date"] - first[r["line"]]).days)] += 1
        else:
            first[r["line"]] = r["ingest_date"]
    got = {(r.ingest_date, r.days_after_first): r.repeated_lines for r in cleaning.repeated_lines(spark, small_dir).collect()}
    assert got == dict(expected)


def test_report_revisions_whole_table(spark, small_dir):
    recs, _ = brute_force.load_records(f"{small_dir}/raw_metric_lines.parquet")
    groups = defaultdict(list)
    for r in recs:
        if r["event_id"] is not None:
            groups[(r["ingest_date"], brute_force.norm(r["source_system"]), r["event_id"])].append(r)

    def key(r):
        t, v = r["event_ts"], r["metric_value"]
        return (t is not None, t.timestamp() if t else 0, v is not None, v if v is not None else 0, r["seq"])

    per = defaultdict(lambda: [0, 0, []])
    for (day, system, _), rows in groups.items():
        lo, hi = min(rows, key=key), max(rows, key=key)
        agg = per[(day, system)]
        agg[0] += 1
        if (lo["event_ts"], lo["metric_value"]) != (hi["event_ts"], hi["metric_value"]):
            agg[1] += 1
            if lo["metric_value"] is not None and hi["metric_value"] is not None:
                agg[2].append(abs(Decimal(str(hi["metric_value"])) - Decimal(str(lo["metric_value"]))))
    expected = {k: (v[0], v[1], brute_force.r2(sum(v[2]) / len(v[2])) if v[2] else None) for k, v in per.items()}
    got = {(r.ingest_date, r.source_system): (r.events, r.revised_events, r.avg_abs_change)
           for r in cleaning.report_revisions(spark, small_dir).collect()}
    assert got == expected
