"""Whole-table queries over the smallest dataset, against a brute-force Python version."""

from collections import Counter
from datetime import timezone

import pytest

import brute_force
from ledgerlens.plans import cleaning, reporting, storage, validation

RUN = "2025-03-03T00:00:00Z"


@pytest.fixture(scope="module")
def expected_chain(small_dir):
    recs, kinds = brute_force.load_records(f"{small_dir}/raw_metric_lines.parquet")
    return recs, kinds, brute_force.clean(recs)


def utc(ts):
    return ts.astimezone(timezone.utc) if ts else None


def test_dedup_latest(spark, small_dir, expected_chain):
    recs, _, _ = expected_chain
    got = {(r.ingest_date, r.event_id): (r.source_system, r.metric_value, utc(r.event_ts))
           for r in cleaning.dedup_latest(spark, small_dir).collect()}
    exp = {(r["ingest_date"], r["event_id"]): (r["source_system"], r["metric_value"], r["event_ts"])
           for r in brute_force.dedup(recs, lambda r: (r["ingest_date"], r["event_id"]))}
    assert got == exp


def test_dedup_keep_null_keys(spark, small_dir, expected_chain):
    recs, _, _ = expected_chain
    got = Counter((r.ingest_date, r.event_id, r.metric_value) for r in cleaning.dedup_keep_null_keys(spark, small_dir).collect())
    kept = brute_force.dedup([r for r in recs if r["event_id"] is not None], lambda r: (r["ingest_date"], r["event_id"]))
    kept += [r for r in recs if r["event_id"] is None]
    assert got == Counter((r["ingest_date"], r["event_id"], r["metric_value"]) for r in kept)


def test_issues_and_counts(spark, small_dir, expected_chain):
    _, kinds, cl = expected_chain
    got = Counter((r.ingest_date, r.event_id, r.source_system, r.event_date, r.rule_id)
                  for r in validation.validate_issues(spark, small_dir, RUN).collect())
    assert got == Counter(brute_force.issues(cl))
    counts = {r.ingest_date: (r.lines, r.blank_lines, r.quarantined, r.records, r.clean_rows, r.issues)
              for r in validation.run_counts(spark, small_dir).collect()}
    exp = {}
    for _, day, kind in kinds:
        e = exp.setdefault(day, [0, 0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += kind == "blank"
        e[2] += kind == "malformed"
        e[3] += kind == "record"
    for c in cl:
        exp[c["ingest_date"]][4] += 1
    for i in brute_force.issues(cl):
        exp[i[0]][5] += 1
    assert counts == {k: tuple(v) for k, v in exp.items()}


def test_reports(spark, small_dir, expected_chain):
    _, _, cl = expected_chain
    health = brute_force.health(cl)
    got = {(r.source_system, r.event_date): (r.record_count, r.avg_value, r.min_value, r.max_value, r.negative_count,
                                             r.outlier_count, r.issues_pct, r.health_status)
           for r in reporting.daily_health_all_days(spark, small_dir).collect()}
    assert got == health
    div = {(r.event_date, r.system_a, r.system_b): (r.avg_a, r.avg_b, r.absolute_diff, r.pct_diff)
           for r in reporting.divergence_all_days(spark, small_dir).collect()}
    assert div == brute_force.divergence(health)


def test_silver_replays(spark, small_dir, expected_chain):
    _, _, cl = expected_chain
    got = Counter((r.ingest_date, r.event_id, r.source_system, r.metric_value, utc(r.event_ts))
                  for r in storage.silver_merge_replay(spark, small_dir, RUN).collect())
    assert got == Counter((c["ingest_date"], c["event_id"], c["source_system"] or None, c["metric_value"], c["event_ts"])
                          for c in cl)
    last = {}
    for c in cl:
        k = (c["source_system"] or None, c["event_date"])
        last[k] = max(last.get(k, c["ingest_date"]), c["ingest_date"])
    got = Counter((r.ingest_date, r.event_id) for r in storage.silver_overwrite_replay(spark, small_dir, RUN).collect())
    assert got == Counter((c["ingest_date"], c["event_id"]) for c in cl
                          if c["ingest_date"] == last[(c["source_system"] or None, c["event_date"])])


def test_reprocess_day_changes_only_processed_at(spark, small_dir):
    loaded = storage.silver_merge_replay(spark, small_dir, "2025-03-03T00:00:00Z")
    rerun = storage.reprocess_day(spark, small_dir, "2025-02-18", "2025-03-03T00:00:00Z", "2025-03-04T00:00:00Z")
    cols = ["ingest_date", "event_id", "source_system", "metric_value", "event_ts", "event_date"]
    assert loaded.select(cols).exceptAll(rerun.select(cols)).count() == 0
    assert rerun.select(cols).exceptAll(loaded.select(cols)).count() == 0
    moved = {(r.ingest_date.isoformat(), r.processed_at.astimezone(timezone.utc).day) for r in rerun.select("ingest_date", "processed_at").distinct().collect()}
    assert ("2025-02-18", 4) in moved and all(day == 3 for d, day in moved if d != "2025-02-18")


def test_alert_redeliveries(spark, data_root):
    from collections import defaultdict

    import pyarrow.parquet as pq

    from ledgerlens.plans import alerting

    seen = defaultdict(list)
    data_dir = f"{data_root}/sf0.01"
    for batch in pq.read_table(f"{data_dir}/alert_envelopes.parquet").to_pylist():
        for record in batch["records"] or []:
            if record["Sns"] is not None and record["Sns"]["MessageId"] is not None:
                seen[record["Sns"]["MessageId"]].append(batch["received_at"])
    expected = {m: (len(t), (max(t) - min(t)).total_seconds()) for m, t in seen.items() if len(t) > 1}
    got = {r.message_id: (r.deliveries, r.delay_seconds) for r in alerting.alert_redeliveries(spark, data_dir).collect()}
    assert got == expected and expected
