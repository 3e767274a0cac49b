"""Strict parsing of landed lines, value typing and the quarantine law."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_force
from helpers import as_utc, lines_df, utc
from ledgerlens.operators import trace
from ledgerlens.sources import raw

# Made-up lines covering every shape of good and bad input.
ODD_LINES = [
    '{"event_id": "ev1", "source_system": "crm", "metric_value": 10.5, "event_ts": "2024-01-15T10:00:00Z"}',
    '  {"event_id": "ev2", "source_system": " CRM ", "metric_value": "12.50", "event_ts": "2024-01-15 10:00:00"}\t',
    '{"event_id": "ev3"}}',
    '{"event_id": "ev4"} trailing',
    '{"event_id": "ev5"}]',
    '{"event_id": "ev6"}, "k": 1',
    '{"event_id": "ev7"}}{',
    '{"event_id": "ev8", "nested": {"a": {"b": 1}}}',
    '[1]',
    '[{"event_id": "x"}]',
    'null',
    '"text"',
    '{}',
    '',
    '   ',
    "{'event_id': 'ev9'}",
    '{"event_id": "ev10", "metric_value": NaN}',
    '{"event_id": }',
    'ord-1;crm;1.0;2024-01-15',
    '{"event_id": null, "event_id": "last", "source_system": "a", "source_system": null}',
    '{"event_id": 12345, "source_system": 7.5, "metric_value": true, "event_ts": 1705312800}',
    '{"event_id": "log\\u00edstica", "source_system": "LOG\\u00cdSTICA", "event_ts": "1705312800"}',
    '{"event_id": "x", "metric_value": "1.234,56", "event_ts": "15/01/2024 10:00:00"}',
    '{"event_id": "x", "metric_value": "12 USD", "event_ts": "2024-02-30T10:00:00Z"}',
    '{"event_id": "x", "metric_value": "", "event_ts": "2024-03-01T23:30:00-03:00"}',
    '{"event_id": "x", "metric_value": "-1e3", "event_ts": 1705312800.25}',
    '{"event_id": "x", "metric_value": "NaN", "event_ts": "2024-01-15T10:00:00.123456+05:30"}',
    '{"event_id": "x", "metric_value": [1], "event_ts": 99999999999999}',
    '{"event_id": "x", "metric_value": 1e2, "event_ts": "2024-01-15T10:00:00.1234567Z"}',
    '{"event_id": "a\\tb", "event_ts": {"s": 1}}',
    '{"event_id": "x"',
]


@pytest.fixture(scope="module")
def odd(spark):
    return lines_df(spark, ODD_LINES)


def _expected_kind(line):
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line, parse_constant=brute_force.bad_const)
    except ValueError:
        return "malformed"
    return "record" if isinstance(obj, dict) else "malformed"


def test_classification_matches_a_strict_json_parser(odd):
    got = {r.seq: r.kind for r in raw.classify(odd).collect()}
    expected = {i + 1: _expected_kind(line) for i, line in enumerate(ODD_LINES)}
    assert got == expected


def test_typed_values_match_brute_force(spark, odd):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {
            r.seq: (r.event_id, r.source_system, r.metric_value, as_utc(r.event_ts))
            for r in raw.records(odd).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {}
    for i, line in enumerate(ODD_LINES):
        if _expected_kind(line) != "record":
            continue
        obj = json.loads(line)
        expected[i + 1] = (
            brute_force.txt(obj.get("event_id")),
            brute_force.txt(obj.get("source_system")),
            brute_force.num(obj.get("metric_value")),
            brute_force.ts(obj.get("event_ts")),
        )
    assert got == expected


def test_specific_values(odd):
    rows = {r.seq: r for r in raw.records(odd).collect()}
    assert rows[2].metric_value == 12.5 and as_utc(rows[2].event_ts) == utc(2024, 1, 15, 10)
    assert rows[20].event_id == "last" and rows[20].source_system is None
    assert rows[21].event_id == "12345" and rows[21].source_system is None and rows[21].metric_value is None
    assert rows[22].source_system == "LOGÍSTICA"
    assert as_utc(rows[25].event_ts) == utc(2024, 3, 2, 2, 30)
    assert rows[26].metric_value == -1000.0
    assert rows[24].event_ts is None
    assert rows[28].event_ts is None
    assert rows[29].event_ts is None and rows[29].metric_value == 100.0


def test_quarantine_keeps_bad_lines_verbatim(odd):
    bad = {r.seq: r.line for r in raw.quarantine(odd).collect()}
    assert bad[3] == '{"event_id": "ev3"}}'
    assert bad[19] == "ord-1;crm;1.0;2024-01-15"
    assert 13 not in bad and 14 not in bad and 15 not in bad


def test_every_line_is_exactly_one_kind(spark, small_dir):
    lines = raw.read_lines(spark, f"{small_dir}/raw_metric_lines.parquet")
    kinds = Counter(r.kind for r in raw.classify(lines).select("kind").collect())
    assert sum(kinds.values()) == lines.count()
    assert kinds["record"] == raw.records(lines).count()
    assert kinds["malformed"] == raw.quarantine(lines).count()


def test_chosen_days_reach_the_scan(spark, small_dir):
    df = raw.read_lines(spark, f"{small_dir}/raw_metric_lines.parquet", ["2025-02-03"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ingest_date,2025-02-03)" in plan
    assert {r.ingest_date.isoformat() for r in df.select("ingest_date").distinct().collect()} == {"2025-02-03"}


def test_records_plan_parses_once(spark, small_dir):
    df = raw.records(raw.read_lines(spark, f"{small_dir}/raw_metric_lines.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "- Filter" not in plan
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_chosen_kinds_of_lines_are_parsed_once(spark, small_dir):
    lines = raw.read_lines(spark, f"{small_dir}/raw_metric_lines.parquet")
    # Reasons parse malformed lines once more, as values of their own.
    parses = {1: [raw.quarantine(lines), trace.key_types(spark, lines)], 2: [trace.quarantine_reasons(raw.quarantine(lines))]}
    for times, results in parses.items():
        for df in results:
            assert df._jdf.queryExecution().executedPlan().toString().count("from_json") == times


def test_reads_landed_day_folders(spark, workdir):
    # Made-up JSON-lines files in two day folders; only the chosen day is read.
    import os

    root = workdir.removeprefix("file:")
    for day, rows in {"2024-01-15": ['{"event_id": "a"}', "{broken", ""], "2024-01-16": ['{"event_id": "b"}']}.items():
        os.makedirs(f"{root}/event_date={day}", exist_ok=True)
        with open(f"{root}/event_date={day}/ingest-000.jsonl", "w", encoding="utf-8") as handle:
            handle.write("\n".join(rows) + "\n")
    lines = raw.read_landed_files(spark, root, ["2024-01-15"])
    kinds = sorted((r.ingest_date.isoformat(), r.file_name, r.kind) for r in raw.classify(lines).collect())
    assert kinds == [
        ("2024-01-15", "event_date=2024-01-15/ingest-000.jsonl", "blank"),
        ("2024-01-15", "event_date=2024-01-15/ingest-000.jsonl", "malformed"),
        ("2024-01-15", "event_date=2024-01-15/ingest-000.jsonl", "record"),
    ]
    assert [r.event_id for r in raw.records(lines).collect()] == ["a"]
    assert [(r.line_no, r.line) for r in raw.quarantine(lines).collect()] == [(2, "{broken")]


def test_lines_of_a_file_read_in_blocks_are_numbered_through(spark, workdir):
    import os

    folder = workdir.removeprefix("file:") + "/event_date=2024-01-15"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as handle:
        handle.writelines(f"{i}\n" for i in range(1, 3001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = raw.read_landed_files(spark, os.path.dirname(folder), ["2024-01-15"])
        assert lines.where("line_no <> CAST(line AS INT)").count() == 0 and lines.count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_instants_at_the_edges_of_the_range(spark):
    # Made-up times just inside and just outside years 1-9999.
    stamps = ["253402300799.999999", "253402300800.0", "-62135596800", "-62135596801", '"9999-12-31T23:59:59.999999Z"',
              '"9999-12-31T23:59:59-01:00"', '"0001-01-01T00:00:00Z"', '"0001-01-01T00:00:00+01:00"']
    lines = [f'{{"event_id": "{i}", "event_ts": {t}}}' for i, t in enumerate(stamps)]
    df = raw.records(lines_df(spark, lines)).select("event_id", F.col("event_ts").isNotNull().alias("known"))
    got = {r.event_id: r.known for r in df.collect()}
    assert got == {"0": True, "1": False, "2": True, "3": False, "4": True, "5": False, "6": True, "7": False}


def test_each_line_is_trimmed_and_its_time_read_once(spark):
    lines = lines_df(spark, ['{"event_id": "a", "event_ts": "2024-01-15T00:00:00Z"}'])
    for typed in (raw.records(lines), raw.with_typed_fields(raw.classify(lines)).select("event_id", "event_ts")):
        plan = typed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("trim(line") == 1
        assert plan.count("as timestamp)") == 1


def test_numbering_landed_lines_does_not_move_them(spark, workdir):
    spark.createDataFrame([("{}",)], "line string").write.text(f"{workdir}/event_date=2024-01-15")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large to be sent to every task
    try:
        plan = raw.read_landed_files(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_malformed_lines_keep_their_text(spark):
    day = utc(2024, 1, 15).date()
    typed = raw.typed_lines(lines_df(spark, [(day, '{"event_id": "a"}'), (day, " "), (day, "{cut")]))
    assert sorted((r.kind, r.event_id, r.line) for r in typed.collect()) == [("blank", None, None), ("malformed", None, "{cut"), ("record", "a", None)]
