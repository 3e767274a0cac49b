"""Rule engine: thresholds, NULL handling, custom sets, schema and one-pass plans."""

from datetime import date

from helpers import utc
from ledgerlens.operators import rules
from ledgerlens.plans import tables

CLEAN = (
    "ingest_date date, event_id string, source_system string, metric_value double, event_ts timestamp, "
    "event_date date, processed_at timestamp, pipeline_version string"
)
DAY = date(2024, 1, 15)


def clean_rows(spark, rows):
    return spark.createDataFrame(
        [(DAY, i, s, v, t, DAY if t else None, utc(2024, 1, 16), "1.0.0") for i, s, v, t in rows], CLEAN
    )


def ids(df):
    return sorted(((r.event_id, r.rule_id) for r in df.collect()), key=str)


def test_value_thresholds(spark):
    df = clean_rows(spark, [(f"v{i}", "crm", v, utc(2024, 1, 15)) for i, v in enumerate([-0.01, 0.0, 1e6, 1000000.01, None, -0.0])])
    assert ids(rules.find_issues(df)) == [("v0", "VAL_001"), ("v3", "VAL_004")]


def test_one_row_can_break_four_rules(spark):
    df = clean_rows(spark, [(None, "", -1.0, None)])
    assert sorted(r.rule_id for r in rules.find_issues(df).collect()) == ["VAL_001", "VAL_002", "VAL_003", "VAL_005"]


def test_rules_judge_each_row_alone(spark):
    df = clean_rows(spark, [("n-1", "pos", -0.5, None), (None, "pos", 12.0, utc(2024, 1, 15)), ("n-3", "pos", 3.0, utc(2024, 1, 15))])
    assert ids(df := rules.find_issues(df)) == sorted([("n-1", "VAL_001"), ("n-1", "VAL_005"), (None, "VAL_002")], key=str)
    assert {r.source_system for r in df.collect()} == {"pos"}


def test_empty_id_and_tab_name_pass(spark):
    df = clean_rows(spark, [("", "\t", 1.0, utc(2024, 1, 15))])
    assert rules.find_issues(df).count() == 0


def test_clean_input_keeps_full_schema(spark):
    df = clean_rows(spark, [("ord-7731", "warehouse", 0.0, utc(2023, 11, 2, 6)), ("ord-7732", "pos", 1_000_000.0, utc(2023, 11, 2, 7))])
    for rule_set in (None, []):
        out = rules.find_issues(df, rule_set, "2023-11-03T02:00:00Z")
        assert out.count() == 0
        assert out.columns == list(rules.ISSUE_COLUMNS)
        assert dict(out.dtypes)["detected_at"] == "timestamp"


def test_union_law(spark, small_dir):
    from ledgerlens.plans import cleaning

    cleaned = cleaning.clean_events(spark, small_dir, "2025-03-03T00:00:00Z")
    together = rules.find_issues(cleaned, None, "2025-03-03T00:00:00Z")
    apart = None
    for rule in rules.DEFAULT_RULES:
        one = rules.find_issues(cleaned, [rule], "2025-03-03T00:00:00Z")
        apart = one if apart is None else apart.unionByName(one)
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0


def test_custom_rules_replace_defaults(spark, small_dir):
    strict = tables.rule_set(spark, small_dir, "strict")
    assert strict and all(r.rule_id.startswith("CUS_") for r in strict)
    df = clean_rows(spark, [("   ", "crm", 0.0, utc(2030, 1, 1)), ("ok", "crm", None, utc(2024, 1, 15))])
    got = ids(rules.find_issues(df, strict, "2024-01-16T00:00:00Z"))
    assert got == [("   ", "CUS_010"), ("   ", "CUS_011"), ("   ", "CUS_013"), ("ok", "CUS_015")]


def test_default_rules_equal_the_catalogue(spark, small_dir):
    assert tables.rule_set(spark, small_dir, "default") == list(rules.DEFAULT_RULES)


def test_all_rules_in_one_scan(spark, small_dir):
    from ledgerlens.plans import validation

    plan = validation.validate_issues(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan and "BatchEvalPython" not in plan
