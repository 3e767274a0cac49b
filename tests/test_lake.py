"""Silver storage: idempotent merges, late rows, legacy overwrite, catalog and the daily job."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from ledgerlens.operators import clean
from ledgerlens.plans import ingest
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.sources import catalog, lake, raw

D1, D2 = date(2024, 1, 15), date(2024, 1, 16)


def line(i, system, value, ts):
    return f'{{"event_id": "{i}", "source_system": "{system}", "metric_value": {value}, "event_ts": "{ts}"}}'


# Made-up landings: day 2 carries a late report for day 1 and a blank system.
LANDED = [
    (D1, line("a", "crm", 1.0, "2024-01-15T01:00:00Z")),
    (D1, line("b", "crm", 2.0, "2024-01-15T02:00:00Z")),
    (D1, line("c", "erp", -3.0, "2024-01-15T03:00:00Z")),
    (D1, "{broken"),
    (D2, line("d", "crm", 4.0, "2024-01-15T23:00:00Z")),
    (D2, line("e", "  ", 5.0, "2024-01-16T01:00:00Z")),
    (D2, line("a", "crm", 6.0, "2024-01-16T05:00:00Z")),
    (D2, ""),
]


@pytest.fixture()
def landed(spark):
    return lines_df(spark, LANDED)


def silver_keys(df):
    return sorted((r.ingest_date, r.event_id, r.source_system, r.metric_value) for r in df.collect())


def cleaned(landed, days=None, run_ts="2024-01-17T00:00:00Z"):
    return clean.clean_events(raw.records(raw.select_days(landed, days)), run_ts)


def test_merge_keeps_late_rows_and_reruns_are_idempotent(spark, landed, workdir):
    paths = LakePaths(workdir)
    lake.merge_silver(cleaned(landed, [D1]), paths.silver)
    lake.merge_silver(cleaned(landed, [D2]), paths.silver)
    first = silver_keys(lake.read_silver(spark, paths.silver))
    assert first == silver_keys(cleaned(landed).withColumn("source_system", F.expr("nullif(source_system, '')")))
    assert len(first) == 6
    lake.merge_silver(cleaned(landed, [D1], "2024-01-18T00:00:00Z"), paths.silver)
    lake.merge_silver(cleaned(landed), paths.silver)
    assert silver_keys(lake.read_silver(spark, paths.silver)) == first


def test_legacy_overwrite_loses_rows_to_late_data(spark, landed, workdir):
    lake.overwrite_silver(cleaned(landed, [D1]), workdir)
    lake.overwrite_silver(cleaned(landed, [D2]), workdir)
    step_by_step = silver_keys(lake.read_overwritten_silver(spark, workdir))
    assert (D1, "a", "crm", 1.0) not in step_by_step and (D1, "c", "erp", -3.0) in step_by_step
    other = workdir + "-all"
    lake.overwrite_silver(cleaned(landed), other)
    assert silver_keys(lake.read_overwritten_silver(spark, other)) == step_by_step


def test_catalog_sees_partitions_written_after_registration(spark, landed, workdir):
    paths = LakePaths(workdir)
    lake.merge_silver(cleaned(landed, [D1]), paths.silver)
    name = catalog.register_silver(spark, paths.silver, "lake_tests", "silver_catalog_case")
    assert catalog.register_silver(spark, paths.silver, "lake_tests", "silver_catalog_case") == name
    lake.merge_silver(cleaned(landed, [D2]), paths.silver)
    catalog.sync_partitions(spark, name)
    counts = {(r.source_system, r.event_date): r.row_count for r in catalog.partition_row_counts(spark, name).collect()}
    assert counts == {("crm", D1): 3, ("erp", D1): 1, ("crm", D2): 1, (None, D2): 1}


def test_day_scan_prunes_partitions(spark, landed, workdir):
    paths = LakePaths(workdir)
    lake.merge_silver(cleaned(landed), paths.silver)
    df = lake.read_silver(spark, paths.silver).where(F.col("event_date") == F.lit(D1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert df.count() == 4


def test_daily_job_writes_every_table(spark, landed, workdir):
    paths = LakePaths(workdir)
    out = ingest.daily_ingest(landed, "2024-01-16", paths, run_ts="2024-01-17T02:00:00Z")
    assert sorted(r.event_id for r in out.collect()) == ["a", "d", "e"]
    issues = lake.read_issues(spark, paths.issues).collect()
    assert [(r.event_id, r.rule_id) for r in issues] == [("e", "VAL_003")]
    counts = spark.read.parquet(paths.run_counts).collect()
    assert [(r.lines, r.blank_lines, r.quarantined, r.records, r.clean_rows, r.issues) for r in counts] == [
        (4, 1, 0, 3, 3, 1)
    ]
    outbox = spark.read.parquet(paths.outbox).collect()
    assert len(outbox) == 1 and '"issues_count":1' in outbox[0].message
    again = ingest.daily_ingest(landed, "2024-01-16", paths, run_ts="2024-01-17T03:00:00Z")
    assert again.count() == 3 and lake.read_issues(spark, paths.issues).count() == 1


def test_backfill_equals_day_by_day(spark, landed, workdir):
    one_job = LakePaths(workdir + "-range")
    ingest.backfill_days(landed, "2024-01-15", "2024-01-16", one_job, run_ts="2024-01-17T00:00:00Z")
    by_day = LakePaths(workdir + "-days")
    for day in ("2024-01-15", "2024-01-16"):
        ingest.daily_ingest(landed, day, by_day, run_ts="2024-01-17T00:00:00Z")
    for read in (lake.read_silver, lake.read_issues, lake.read_quarantine):
        a = read(spark, one_job.silver if read is lake.read_silver else one_job.issues if read is lake.read_issues else one_job.quarantine)
        b = read(spark, by_day.silver if read is lake.read_silver else by_day.issues if read is lake.read_issues else by_day.quarantine)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_system_rerun_replaces_only_that_system(spark, landed, workdir):
    paths = LakePaths(workdir)
    ingest.backfill_days(landed, "2024-01-15", "2024-01-16", paths, run_ts="2024-01-17T00:00:00Z")
    def rows():
        return sorted(
            (r.ingest_date, r.event_id, r.source_system, r.metric_value, r.processed_at.isoformat())
            for r in lake.read_silver(spark, paths.silver).collect()
        )

    before = rows()
    ingest.daily_ingest(landed, "2024-01-15", paths, source_system="ERP", run_ts="2024-01-18T00:00:00Z")
    after = rows()
    changed = sorted(set(after) - set(before))
    assert [(r[1], r[2]) for r in changed] == [("c", "erp")]
    assert len(after) == len(before)


@pytest.mark.parametrize("bad", [None, "", "${EXECUTION_DATE}", "2024-1-5", "15/01/2024"])
def test_bad_dates_fail_before_any_write(landed, workdir, bad):
    with pytest.raises(ValueError):
        ingest.daily_ingest(landed, bad, LakePaths(workdir))


def test_day_without_lines_fails(landed, workdir):
    with pytest.raises(ValueError, match="no landed lines"):
        ingest.daily_ingest(landed, "2024-01-20", LakePaths(workdir))


def test_issue_store_reads_back_unchanged(spark, workdir):
    from ledgerlens.operators import rules

    df = spark.createDataFrame(
        [(D1, "a", "", None, None), (D1, None, None, -1.0, None), (D2, "b", "crm", -2.0, None)],
        "ingest_date date, event_id string, source_system string, metric_value double, event_ts timestamp",
    )
    issues = rules.find_issues(clean.stamp_lineage(df, "2024-01-17T00:00:00Z"), None, "2024-01-17T00:00:00Z")
    lake.store_issues(issues, workdir)
    stored = lake.read_issues(spark, workdir)
    assert stored.exceptAll(issues).count() == 0 and issues.exceptAll(stored).count() == 0
    assert stored.where(F.col("source_system") == "").count() == 2


def test_system_rerun_keeps_other_systems_issues(spark, landed, workdir):
    paths = LakePaths(workdir)
    ingest.backfill_days(landed, "2024-01-15", "2024-01-16", paths, run_ts="2024-01-17T00:00:00Z")
    before = sorted((r.ingest_date, r.event_id, r.rule_id) for r in lake.read_issues(spark, paths.issues).collect())
    ingest.daily_ingest(landed, "2024-01-16", paths, source_system="crm", run_ts="2024-01-18T00:00:00Z")
    after = sorted((r.ingest_date, r.event_id, r.rule_id) for r in lake.read_issues(spark, paths.issues).collect())
    assert after == before and (D2, "e", "VAL_003") in after


def test_daily_runs_register_their_partitions(spark, landed, workdir):
    paths = LakePaths(workdir)
    name = catalog.register_silver(spark, paths.silver, "lake_tests", "silver_run_partitions", sync=False)
    for day in ("2024-01-15", "2024-01-16"):
        ingest.daily_ingest(landed, day, paths, run_ts="2024-01-17T00:00:00Z", catalog_table=name)
    counts = {(r.source_system, r.event_date): r.row_count for r in catalog.partition_row_counts(spark, name).collect()}
    assert counts == {("crm", D1): 3, ("erp", D1): 1, ("crm", D2): 1, (None, D2): 1}


def test_rerun_over_changed_input_hides_partitions_it_no_longer_writes(spark, landed, workdir):
    paths = LakePaths(workdir)
    name = catalog.register_silver(spark, paths.silver, "lake_tests", "silver_stale_case", sync=False)
    ingest.daily_ingest(landed, "2024-01-15", paths, run_ts="2024-01-17T00:00:00Z", catalog_table=name)
    # The same day landed again without the erp report (made-up correction).
    corrected = lines_df(spark, [row for row in LANDED if '"erp"' not in row[1]])
    ingest.daily_ingest(corrected, "2024-01-15", paths, run_ts="2024-01-18T00:00:00Z", catalog_table=name)
    systems = {r.source_system for r in spark.table(name).where(F.col("ingest_date") == F.lit(D1)).collect()}
    assert systems == {"crm"}


def test_rerun_over_corrected_input_leaves_no_old_row(spark, workdir):
    # Made-up landings; the correction drops every faulty line, with awkward system names among them.
    good = line("a", "crm", 1.0, "2024-01-15T01:00:00Z")
    bad = [line(str(i), s, -1.0, "2024-01-15T02:00:00Z") for i, s in enumerate(["erp", "O'K 100%", "tab\\there", " "])]
    paths = LakePaths(workdir)
    later = (D2, line("z", "erp", -5.0, "2024-01-15T03:00:00Z"))
    ingest.backfill_days(lines_df(spark, [(D1, x) for x in [good, *bad, "{broken"]] + [later]), D1, D2, paths)
    assert lake.read_silver(spark, paths.silver).count() == 6
    ingest.daily_ingest(lines_df(spark, [good]), D1, paths)
    assert sorted(r.event_id for r in lake.read_silver(spark, paths.silver).collect()) == ["a", "z"]
    assert [r.event_id for r in lake.read_issues(spark, paths.issues).collect()] == ["z"]
    assert lake.read_quarantine(spark, paths.quarantine).count() == 0
    assert [r.execution_date for r in spark.read.parquet(paths.outbox).select(F.col("execution_date").cast("string")).collect()] == ["2024-01-16"]


def test_rerun_of_one_system_touches_no_file_of_another(spark, landed, workdir):
    paths = LakePaths(workdir)
    ingest.backfill_days(landed, D1, D2, paths)

    def files():
        return {r[0] for r in spark.read.parquet(paths.issues).where("system IS NULL OR system <> 'erp'").select("_metadata.file_path").collect()}

    before = files()
    fixed = lines_df(spark, [(D1, line("c", "erp", 3.0, "2024-01-15T03:00:00Z"))])
    ingest.daily_ingest(fixed, D1, paths, source_system=" ERP")
    assert files() == before
    assert lake.read_issues(spark, paths.issues).where("source_system = 'erp'").count() == 0


def test_run_partitions_with_awkward_names(spark, workdir):
    # Made-up system names with a quote, a backslash and a tab.
    names = ["O'K", "back\\\\slash", "tab\\there", "  "]
    rows = [(D1, line(str(i), name, 1.0, "2024-01-15T01:00:00Z")) for i, name in enumerate(names)]
    paths = LakePaths(workdir)
    name = catalog.register_silver(spark, paths.silver, "lake_tests", "silver_awkward_names", sync=False)
    ingest.daily_ingest(lines_df(spark, rows), "2024-01-15", paths, run_ts="2024-01-17T00:00:00Z", catalog_table=name)
    got = sorted((r.source_system or "-") for r in spark.table(name).collect())
    assert got == sorted(["o'k", "back\\slash", "tab\there", "-"])
