"""The alert path from a daily run to the alarm, with runs on both sides of the threshold."""

import json
from datetime import date

from helpers import as_utc, lines_df, utc

from ledgerlens.plans import alerting

TABLES = ("outbox", "history", "metric_points", "deliveries", "notifications")


def test_alarm_above_500_issues_and_nothing_twice(spark, small_dir, workdir):
    # Made-up reports: every negative value is one issue; the last day has none.
    issues = {date(2024, 3, 5): 500, date(2024, 3, 6): 501, date(2024, 3, 7): 3, date(2024, 3, 8): 0}
    rows = [
        (day, json.dumps({"event_id": f"till-{i}", "source_system": "pos", "metric_value": -1 if i < n else 1, "event_ts": f"{day}T07:00:00Z"}))
        for day, n in issues.items()
        for i in range(n + 2)
    ]
    lines_df(spark, rows).write.parquet(f"{workdir}/raw_metric_lines.parquet")
    for name in ("validation_rules", "topic_subscriptions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    subscribers = spark.read.parquet(f"{small_dir}/topic_subscriptions.parquet").where("environment = 'prod'").collect()

    def accepting(severity):
        return sorted(s.subscription_id for s in subscribers if not s.severity_filter or severity in s.severity_filter)

    expected = [
        ("2024-03-05", 500, "CRITICAL", accepting("CRITICAL"), utc(2024, 3, 6, 2), False),
        ("2024-03-06", 501, "CRITICAL", accepting("CRITICAL"), utc(2024, 3, 7, 2), True),
        ("2024-03-07", 3, "WARNING", accepting("WARNING"), utc(2024, 3, 8, 2), False),
    ]
    sizes = []
    for _ in range(2):
        found = alerting.daily_run_to_alarm(spark, workdir, root=f"{workdir}/alerts").orderBy("execution_date").collect()
        assert [(*r[:4], as_utc(r.window_start), r.alarm) for r in found] == expected
        sizes.append([spark.read.parquet(f"{workdir}/alerts/{name}").count() for name in TABLES])
    assert sizes[0] == sizes[1] and sizes[0][:3] == [3, 3, 3] and sizes[0][4] == 2
