"""Health and divergence reports: the hand-worked sample day and every boundary."""

from datetime import date

import pytest

from helpers import lines_df
from ledgerlens.operators import clean, reports, rules
from ledgerlens.operators import alerts
from ledgerlens.sources import raw

DAY = date(2024, 3, 5)

# Reports made up for this test: a revised one, a negative and a huge value, one
# without an id and one without a time.
SAMPLE = [
    '{"event_id": "till-17", "source_system": "Shop", "metric_value": 40.10, "event_ts": "2024-03-05T07:05:00Z"}',
    '{"event_id": "till-18", "source_system": "shop", "metric_value": 60.30, "event_ts": "2024-03-05T07:06:00Z"}',
    '{"event_id": "till-18", "source_system": "SHOP ", "metric_value": 59.90, "event_ts": "2024-03-05T07:40:00Z"}',
    '{"event_id": "dock-2", "source_system": "depot", "metric_value": "12.25", "event_ts": "2024-03-05 09:00:00"}',
    '{"event_id": "dock-3", "source_system": "depot", "metric_value": -4, "event_ts": "2024-03-05T09:10:00Z"}',
    '{"event_id": "dock-4", "source_system": "depot", "metric_value": 2000000.5, "event_ts": "2024-03-05T09:20:00Z"}',
    '{"source_system": "lab", "metric_value": 55.55, "event_ts": "2024-03-05T10:00:00Z"}',
    '{"event_id": "lab-9", "source_system": "lab", "metric_value": 30.45, "event_ts": "soon"}',
    '{"event_id": "lab-10", "source_system": "lab", "metric_value": 14.45, "event_ts": "2024-03-05T11:00:00Z"}',
]
STATS = "source_system string, event_date date, metric_value double"


def sample_clean(spark):
    return clean.clean_events(raw.records(lines_df(spark, SAMPLE, DAY)), "2024-03-06T02:00:00Z")


def test_sample_day_issues_and_alert(spark):
    cleaned = sample_clean(spark)
    assert cleaned.count() == 8
    issues = rules.find_issues(cleaned)
    assert sorted(r.rule_id for r in issues.collect()) == ["VAL_001", "VAL_002", "VAL_004", "VAL_005"]
    alert = alerts.raise_alerts(issues).collect()
    assert [(a.source_system, a.issues_count, a.severity, a.execution_date) for a in alert] == [
        ("all", 4, "WARNING", "2024-03-05")
    ]


def test_sample_day_health(spark):
    out = reports.daily_health(sample_clean(spark), DAY).collect()
    got = [(r.source_system, r.record_count, r.avg_value, r.min_value, r.max_value, r.negative_count,
            r.outlier_count, r.issues_pct, r.health_status) for r in out]
    assert got == [
        ("lab", 2, 35.0, 14.45, 55.55, 0, 0, 0.0, "OK"),
        ("shop", 2, 50.0, 40.1, 59.9, 0, 0, 0.0, "OK"),
        ("depot", 3, 666669.58, -4.0, 2000000.5, 1, 1, 33.33, "CRITICAL"),
    ]


def test_sample_day_divergence(spark):
    averages = reports.daily_averages(sample_clean(spark), DAY)
    out = reports.divergence(reports.system_pairs(averages)).collect()
    got = [(r.system_a, r.system_b, r.avg_a, r.avg_b, r.absolute_diff, r.pct_diff) for r in out]
    assert got == [
        ("depot", "lab", 666669.58, 35.0, 666634.58, 99.99),
        ("depot", "shop", 666669.58, 50.0, 666619.58, 99.99),
        ("lab", "shop", 35.0, 50.0, 15.0, 42.86),
    ]


def _group(system, values):
    return [(system, DAY, v) for v in values]


def test_health_status_boundaries(spark):
    rows = _group("ok", [1.0] * 20) + _group("warn", [-1.0] + [1.0] * 20) + _group("crit", [-1.0] + [1.0] * 19)
    df = spark.createDataFrame(rows, STATS)
    got = {r.source_system: (r.health_status, r.issues_pct) for r in reports.daily_health(df, DAY).collect()}
    assert got == {"ok": ("OK", 0.0), "warn": ("WARNING", 4.76), "crit": ("CRITICAL", 5.0)}


def test_health_order_puts_warning_first(spark):
    rows = _group("a", [1.0] * 3) + _group("b", [-1.0] + [1.0] * 30) + _group("c", [-1.0]) + _group("d", [1.0] * 5)
    df = spark.createDataFrame(rows, STATS)
    order = [r.source_system for r in reports.daily_health(df, DAY).collect()]
    assert order == ["b", "d", "a", "c"]


def test_half_cent_averages_round_away_from_zero(spark):
    rows = _group("p", [0.01, 0.02]) + _group("n", [-0.01, -0.02]) + _group("z", [None, None]) + _group("m", [1.005, 1.0])
    df = spark.createDataFrame(rows, STATS)
    got = {r.source_system: (r.avg_value, r.record_count) for r in reports.daily_averages(df).collect()}
    assert got["p"] == (0.02, 2) and got["n"] == (-0.02, 2) and got["z"] == (None, 2)
    assert got["m"] == (1.0, 2)


def test_divergence_boundaries(spark):
    pairs = spark.createDataFrame(
        [
            (DAY, "a", "b", 100.0, 110.0),
            (DAY, "c", "d", 100.0, 110.01),
            (DAY, "e", "f", 0.0, 20.0),
            (DAY, "g", "h", -20.0, 20.0),
            (DAY, "i", "j", None, 20.0),
            (DAY, "k", "l", 700.10, 690.10),
        ],
        "event_date date, system_a string, system_b string, avg_a double, avg_b double",
    )
    got = {r.system_a: (r.absolute_diff, r.pct_diff) for r in reports.divergence(pairs).collect()}
    assert got == {"c": (10.01, 10.01), "e": (20.0, None), "g": (40.0, -200.0)}


def test_pairs_once_per_day_without_null_systems(spark):
    averages = spark.createDataFrame(
        [("a", DAY, 1.0, 1), ("b", DAY, 2.0, 1), (None, DAY, 3.0, 1), ("c", date(2024, 3, 6), 1.0, 1)],
        "source_system string, event_date date, avg_value double, record_count long",
    )
    got = [(r.system_a, r.system_b) for r in reports.system_pairs(averages).collect()]
    assert got == [("a", "b")]


def test_late_arrivals(spark):
    df = spark.createDataFrame(
        [(DAY, date(2024, 3, 3)), (DAY, date(2024, 3, 3)), (DAY, DAY), (DAY, None), (DAY, date(2024, 3, 6))],
        "ingest_date date, event_date date",
    )
    got = sorted(((r.event_date, r.days_late, r.rows) for r in reports.late_arrivals(df).collect()), key=str)
    assert got == sorted([(date(2024, 3, 3), 2, 2), (None, None, 1), (date(2024, 3, 6), -1, 1)], key=str)


def test_huge_values_count_in_full(spark):
    rows = _group("a", [1e25]) + _group("b", [1e30, 1.0]) + _group("c", [1e25, 2e25, None]) + _group("d", [-1e18, 5.0])
    averages = reports.daily_averages(spark.createDataFrame(rows, STATS))
    got = {r.source_system: r.avg_value for r in averages.collect()}
    assert got == pytest.approx({"a": 1e25, "b": 5e29, "c": 1.5e25, "d": -5e17}, rel=1e-15)
    pairs = {(r.system_a, r.system_b): (r.absolute_diff, r.pct_diff) for r in reports.divergence(reports.system_pairs(averages)).collect()}
    assert pairs["a", "c"] == pytest.approx((5e24, 50.0)) and len(pairs) == 6


def test_reports_follow_their_input(spark, workdir):
    from ledgerlens.plans import reporting

    path = f"{workdir}/raw_metric_lines.parquet"
    for lines, shops in ((SAMPLE[:1], 1), (SAMPLE, 2)):
        lines_df(spark, lines, DAY).write.mode("overwrite").parquet(path)
        got = {r.source_system: r.record_count for r in reporting.daily_averages(spark, workdir).where(f"event_date = '{DAY}'").collect()}
        assert got["shop"] == shops
