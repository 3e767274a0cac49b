"""Episodes, outliers, unified names and affected events, against plain Python over the smallest dataset."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta

import brute_force
import pytest

from ledgerlens.operators import affected, reports
from ledgerlens.plans import reporting


@pytest.fixture(scope="module")
def landed(small_dir):
    return brute_force.load_records(f"{small_dir}/raw_metric_lines.parquet")[0]


def test_episodes(spark):
    # Made-up days of divergence: one pair with a gap, a tie for the peak, and another pair.
    first = date(2024, 2, 27)
    apart = {("a", "b"): {0: 11.0, 1: 30.0, 2: 30.0, 4: 12.0, 9: 13.0, 10: 14.0}, ("a", "c"): {1: 50.0}}
    rows = [(first + timedelta(days=k), a, b, 0.0, 0.0, diff, None) for (a, b), days in apart.items() for k, diff in days.items()]
    schema = "event_date date, system_a string, system_b string, avg_a double, avg_b double, absolute_diff double, pct_diff double"
    day = [first + timedelta(days=k) for k in range(11)]
    assert sorted(map(tuple, reports.divergence_episodes(spark.createDataFrame(rows, schema)).collect())) == [
        ("a", "b", day[0], day[2], 3, 30.0, day[1]),
        ("a", "b", day[4], day[4], 1, 12.0, day[4]),
        ("a", "b", day[9], day[10], 2, 14.0, day[10]),
        ("a", "c", day[1], day[1], 1, 50.0, day[1]),
    ]


def test_episodes_add_up(spark, small_dir):
    episodes = reporting.divergence_episodes(spark, small_dir).collect()
    assert sum(e.days for e in episodes) == reporting.divergence_all_days(spark, small_dir).count() > 0
    assert all(e.days == (e.last_day - e.first_day).days + 1 for e in episodes)


def test_outliers(spark, small_dir, landed):
    values = defaultdict(list)
    for r in brute_force.clean(landed):
        if r["metric_value"] is not None:
            values[r["source_system"]].append((r["metric_value"], r["ingest_date"], r["event_id"]))
    found = reporting.value_outliers(spark, small_dir, factor=5).collect()
    typical = {r.source_system: r.typical_value for r in found}
    assert found and len({(r.source_system, r.typical_value) for r in found}) == len(typical)
    for system, middle in typical.items():
        own = [v for v, *_ in values[system]]
        assert sum(v < middle for v in own) <= 0.51 * len(own) >= sum(v > middle for v in own)
        expected = Counter(row for row in values[system] if row[0] > 5 * middle)
        assert Counter((r.metric_value, r.ingest_date, r.event_id) for r in found if r.source_system == system) == expected


def test_unified_names(spark, small_dir, landed):
    systems = defaultdict(Counter)
    for r in landed:
        name = brute_force.norm(r["source_system"])
        if name and (key := unicodedata.normalize("NFKC", name).casefold().strip()):
            systems[key][name] += 1
    expected = []
    for names in systems.values():
        main = min(names, key=lambda n: (-names[n], brute_force.cp_key(n)))
        expected.append((main, sorted(names, key=brute_force.cp_key), names.total(), names.total() - names[main]))
    found = [tuple(r) for r in reporting.unified_systems(spark, small_dir).collect()]
    assert sorted(found) == sorted(expected) and any(len(r[1]) > 1 for r in found)


def test_affected_events(spark, small_dir, landed):
    issues = brute_force.issues(brute_force.clean(landed))
    days = sorted({r["ingest_date"] for r in landed})
    expected = {}
    for last in (days[0] + timedelta(days=k) for k in range((days[-1] - days[0]).days + 1)):
        ids, total = defaultdict(set), Counter()
        for ingest, event_id, system, *_ in issues:
            if event_id is not None and last - timedelta(days=4) < ingest <= last:
                ids[system].add(event_id)
                total[system] += 1
        expected |= {(system, last): (total[system], float(len(found))) for system, found in ids.items()}
    found = reporting.affected_events(spark, small_dir, days=4)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected and expected


def test_sketches_of_many_events_stay_close(spark):
    day = date(2024, 1, 15)
    ids = spark.range(300_000).selectExpr("CAST(id % 200000 AS STRING) event_id", "'crm' source_system", f"DATE'{day}' + CAST(id % 3 AS INT) ingest_date")
    row = affected.affected_events(affected.daily_summaries(ids), day + timedelta(days=2), 3).orderBy("last_day").collect()[-1]
    assert row.issues == 300_000 and abs(row.events - 200_000) < 4_000
