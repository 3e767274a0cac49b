"""Cleaning chain: basic cases plus ties, NULL ids and per-system keys."""

from datetime import date

from helpers import as_utc, utc
from ledgerlens.operators import clean

TYPED = "seq long, ingest_date date, event_id string, source_system string, metric_value double, event_ts timestamp"
DAY = date(2024, 1, 15)


def typed(spark, rows):
    return spark.createDataFrame(
        [(i + 1, DAY, *r) for i, r in enumerate(rows)], TYPED
    )


def test_latest_time_wins_whatever_the_value(spark):
    versions = [(9.5, utc(2024, 1, 15, 7)), (0.25, utc(2024, 1, 15, 21)), (31.0, utc(2024, 1, 14, 23))]
    out = clean.keep_latest(typed(spark, [("inv-7", "pos", *v) for v in versions] + [("inv-8", "pos", 4.0, None)]))
    assert sorted((r.event_id, r.metric_value) for r in out.collect()) == [("inv-7", 0.25), ("inv-8", 4.0)]


def test_names_lose_outer_spaces_and_case(spark):
    names = {"  Point of SALE ": "point of sale", "LOGÍSTICA": "logística", "pos\t": "pos\t", "   ": "", None: None}
    df = typed(spark, [(str(i), name, 1.0, None) for i, name in enumerate(names)])
    assert [r.source_system for r in clean.normalize_source(df).orderBy("seq").collect()] == list(names.values())


def test_event_day_is_the_utc_day(spark):
    stamped = clean.stamp_lineage(typed(spark, [("a", "pos", 1.0, utc(2024, 2, 29, 23, 59)), ("b", "pos", 1.0, None)]), "2024-03-02T04:05:06Z", "9.9")
    rows = stamped.orderBy("seq").collect()
    assert [r.event_date for r in rows] == [date(2024, 2, 29), None]
    assert {(as_utc(r.processed_at), r.pipeline_version) for r in rows} == {(utc(2024, 3, 2, 4, 5, 6), "9.9")}


def test_ties_resolve_independently_of_input_order(spark):
    rows = [("ev1", "crm", 1.0, utc(2024, 1, 15)), ("ev1", "crm", 2.0, utc(2024, 1, 15)), ("ev1", None, 2.0, utc(2024, 1, 15))]
    for order in (rows, list(reversed(rows))):
        out = clean.keep_latest(typed(spark, order)).collect()
        assert [(r.metric_value, r.source_system) for r in out] == [(2.0, "crm")]


def test_null_times_rank_last(spark):
    rows = [("ev1", "crm", 5.0, None), ("ev1", "crm", 1.0, utc(2024, 1, 1))]
    assert clean.keep_latest(typed(spark, rows)).first().metric_value == 1.0


def test_null_ids_collapse_unless_kept(spark):
    rows = [(None, "crm", float(i), utc(2024, 1, 15, i)) for i in range(3)] + [("ev1", "crm", 1.0, None)]
    df = typed(spark, rows)
    assert clean.keep_latest(df).count() == 2
    assert clean.keep_latest(df, null_keys="keep").count() == 4


def test_same_id_from_two_systems(spark):
    rows = [("ev1", "crm", 1.0, utc(2024, 1, 15)), ("ev1", "ERP ", 2.0, utc(2024, 1, 14))]
    df = clean.normalize_source(typed(spark, rows))
    assert clean.keep_latest(df).count() == 1
    assert clean.keep_latest(df, keys=("ingest_date", "source_system", "event_id")).count() == 2


def test_dedup_is_idempotent(spark, small_dir):
    from ledgerlens.plans import tables

    once = clean.keep_latest(tables.records(spark, small_dir))
    twice = clean.keep_latest(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_normalization_laws(spark):
    names = ["CRM", " crm ", "Crm\t", None, "   ", "LOGÍSTICA", "ｃｒｍ"]
    df = spark.createDataFrame([(n,) for n in names], "source_system string")
    once = clean.normalize_source(df)
    twice = clean.normalize_source(once)
    got = [r.source_system for r in once.collect()]
    assert got == ["crm", "crm", "crm\t", None, "", "logística", "ｃｒｍ"]
    assert got == [r.source_system for r in twice.collect()]


def test_source_filter_normalized_and_exact(spark):
    rows = [("a", "crm", 1.0, None), ("b", "CRM", 1.0, None), ("c", " crm ", 1.0, None), ("d", None, 1.0, None), ("e", "erp", 1.0, None)]
    df = typed(spark, rows)
    assert sorted(r.event_id for r in clean.filter_source(df, " CRM").collect()) == ["a", "b", "c"]
    assert [r.event_id for r in clean.filter_source(df, "crm", exact=True).collect()] == ["a"]
    assert clean.filter_source(df, "all").count() == 5


def test_event_day_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = clean.stamp_lineage(typed(spark, [("ev1", "crm", 1.0, utc(2024, 3, 2, 2, 30))]), None)
        assert df.select("event_date").first().event_date == date(2024, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keep_latest_plans_a_partial_top1(spark, small_dir):
    from ledgerlens.plans import tables

    plan = clean.keep_latest(tables.records(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
