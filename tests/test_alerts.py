"""Alert operators: grading, encode/parse round trip, rejects, tallies, rendering and routing."""

import json
from datetime import date

import pytest

from helpers import utc
from ledgerlens.operators import alerts

ENVELOPE = (
    "batch_id long, received_at timestamp, environment string, records array<struct<EventSource: string, "
    "Sns: struct<MessageId: string, TopicArn: string, Subject: string, Message: string, Timestamp: timestamp, "
    "MessageAttributes: struct<severity: struct<Type: string, Value: string>>>>>"
)
SUBS = "subscription_id string, environment string, protocol string, endpoint string, severity_filter array<string>"


def record(message, message_id="m1"):
    if message is None:
        return ("notify", None)
    return ("notify", (message_id, "topic", "subject", message, utc(2025, 2, 2, 2), None))


def body(**over):
    doc = {"event": "INCONSISTENCY_DETECTED", "execution_date": "2025-02-01", "source_system": "all",
           "issues_count": 5, "severity": "WARNING"}
    doc.update(over)
    return json.dumps({k: v for k, v in doc.items() if v is not ...})


@pytest.fixture(scope="module")
def batches(spark):
    # Made-up deliveries: good, absent and null keys, bad counts, broken JSON, alarms.
    rows = [
        (1, utc(2025, 2, 2, 2, 3), "prod", [record(body()), record(body(severity=...), "m2"), record(body(severity=None), "m3")]),
        (2, utc(2025, 2, 2, 2, 4), None, [record(body(issues_count="12")), record(body(issues_count=1.5)), record(body()[:-1])]),
        (3, utc(2025, 2, 2, 2, 5), "staging", [record(body() + "}"), record(None), record('{"AlarmName": "x", "NewStateValue": "OK"}')]),
        (4, utc(2025, 2, 2, 2, 6), "dev", None),
        (5, utc(2025, 2, 2, 2, 7), "dev", []),
        (6, utc(2025, 2, 2, 2, 8), "dev", [record(body(issues_count=101, severity="CRITICAL", run_id="r1"), "m9"),
                                            record(body(issues_count=101, severity="CRITICAL", run_id="r1"), "m9")]),
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_grades(spark):
    issues = spark.createDataFrame(
        [(date(2025, 2, d), "crm") for d, n in [(1, 1), (2, 100), (3, 101)] for _ in range(n)],
        "ingest_date date, source_system string",
    )
    got = {r.execution_date: (r.issues_count, r.severity) for r in alerts.raise_alerts(issues).collect()}
    assert got == {"2025-02-01": (1, "WARNING"), "2025-02-02": (100, "WARNING"), "2025-02-03": (101, "CRITICAL")}


def test_by_system_groups_blank_with_null(spark):
    issues = spark.createDataFrame(
        [(date(2025, 2, 1), s) for s in ["crm", "", None, "crm"]], "ingest_date date, source_system string"
    )
    got = sorted((r.source_system or "-", r.issues_count) for r in alerts.raise_alerts(issues, by_system=True).collect())
    assert got == [("-", 2), ("crm", 2)]


def test_encoded_alerts_parse_back(spark):
    raised = spark.createDataFrame(
        [("INCONSISTENCY_DETECTED", "2025-02-01", "logística", 7, "WARNING")],
        "event string, execution_date string, source_system string, issues_count long, severity string",
    )
    encoded = alerts.encode_alerts(raised).first()
    assert "7" in encoded.subject and "2025-02-01" in encoded.subject and encoded.severity_attribute == "WARNING"
    assert json.loads(encoded.message) == raised.first().asDict()
    batch = spark.createDataFrame([(1, utc(2025, 2, 2), "prod", [record(encoded.message)])], ENVELOPE)
    parsed = alerts.parse_alerts(batch).first()
    assert (parsed.event, parsed.execution_date, parsed.source_system, parsed.issues_count, parsed.severity) == tuple(
        raised.first()
    )


def test_accepted_and_rejected(batches):
    accepted = {(r.batch_id, r.record_index): r for r in alerts.parse_alerts(batches).collect()}
    rejected = {(r.batch_id, r.record_index): (r.reason, r.missing) for r in alerts.rejected_alerts(batches).collect()}
    assert set(accepted) == {(1, 0), (1, 2), (6, 0), (6, 1)}
    assert accepted[(1, 2)].severity is None and accepted[(1, 0)].environment == "prod"
    assert rejected == {
        (1, 1): ("missing_keys", ["severity"]),
        (2, 0): ("bad_count", None),
        (2, 1): ("bad_count", None),
        (2, 2): ("invalid_json", None),
        (3, 0): ("invalid_json", None),
        (3, 1): ("no_message", None),
        (3, 2): ("missing_keys", ["event", "execution_date", "source_system", "issues_count", "severity"]),
    }


def test_values_that_are_no_text_keep_their_characters(spark):
    # Made-up messages with numbers, nested values and a repeated, escaped key where text belongs.
    messages = [
        r'{"event": 1e3 , "execution_date" : true, "source_system": {"a":  1.0, "event": [1,  2]}, "issues_count": 1, "severity": 1.50}',
        r'{"event":"x,}","\u0065vent":12345678901234567890123.10,"execution_date":null,"source_system":[ {"é\"}":"]"} ],'
        r'"issues_count":2,"severity":"a\tb"}',
    ]
    batch = spark.createDataFrame([(1, utc(2025, 2, 2), "prod", [record(m) for m in messages])], ENVELOPE)
    fields = ("event", "execution_date", "source_system", "severity")
    got = {r.record_index: tuple(r[f] for f in fields) for r in alerts.parse_alerts(batch).collect()}
    assert got == {
        0: ("1e3", "true", '{"a":  1.0, "event": [1,  2]}', "1.50"),
        1: ("12345678901234567890123.10", None, r'[ {"é\"}":"]"} ]', "a\tb"),
    }


def test_tally_law(batches):
    got = {r.batch_id: (r.processed, r.errors) for r in alerts.tally(batches).collect()}
    assert got == {1: (2, 1), 2: (0, 3), 3: (0, 3), 4: (0, 0), 5: (0, 0), 6: (2, 0)}


def test_history_metrics_and_summary(batches):
    parsed = alerts.parse_alerts(batches)
    history = {(r.batch_id, r.record_index): r for r in alerts.history(parsed).collect()}
    assert history[(6, 1)].handled_at == history[(6, 0)].handled_at
    points = alerts.metric_points(parsed).collect()
    assert {(p.metric_name, p.unit) for p in points} == {("IssuesCount", "Count")}
    summary = {(r.environment, r.severity): (r.alerts, r.distinct_messages, r.issues)
               for r in alerts.history_summary(parsed).collect()}
    assert summary[("dev", "CRITICAL")] == (2, 1, 202)


def test_render_and_chat(batches):
    parsed = alerts.parse_alerts(batches)
    shown = {(r.batch_id, r.record_index): r for r in alerts.render(parsed).collect()}
    assert shown[(6, 0)].marker == "\U0001F534" and shown[(1, 2)].marker == "\U0001F7E1"
    assert "CRITICAL" in shown[(6, 0)].title and "\n" not in shown[(6, 0)].summary
    assert [f.name for f in shown[(6, 0)].fields] == ["system", "date", "issues", "severity", "environment"]
    assert shown[(6, 0)].fields[2].value == "101"
    chat = {(r.batch_id, r.record_index): r for r in alerts.chat_payload(parsed).collect()}
    payload = json.loads(chat[(6, 0)].payload)
    attachment = payload["attachments"][0]
    assert chat[(6, 0)].color == "#FF0000" and chat[(1, 0)].color == "#FFA500"
    assert attachment["ts"] == chat[(6, 0)].ts == int(utc(2025, 2, 2, 2, 8).timestamp())
    assert all(f["short"] is True for f in attachment["fields"])


def test_route_by_environment_and_filter(spark, batches):
    subs = spark.createDataFrame(
        [("s1", "prod", "email", "a", None), ("s2", "prod", "https", "b", ["CRITICAL"]),
         ("s3", "dev", "email", "c", ["CRITICAL", "WARNING"]), ("s4", "prod", "queue", "d", [])],
        SUBS,
    )
    got = sorted((r.batch_id, r.record_index, r.subscription_id) for r in alerts.route(alerts.parse_alerts(batches), subs).collect())
    assert got == [(1, 0, "s1"), (1, 0, "s4"), (1, 2, "s1"), (1, 2, "s4"), (6, 0, "s3"), (6, 1, "s3")]


def test_handler_job_is_idempotent(spark, batches, workdir):
    from ledgerlens.plans.handler import AlertTables, handle_alerts

    subs = spark.createDataFrame([("s1", "prod", "email", "a", None), ("s3", "dev", "email", "c", ["CRITICAL"])], SUBS)
    out = AlertTables(workdir)
    handle_alerts(batches, subs, out)
    names = ("rejects", "tally", "metric_points", "chat_payloads", "deliveries")

    def sizes():
        return [out.read_history(spark).count()] + [spark.read.parquet(out.path(n)).count() for n in names]

    first = sizes()
    assert first == [4, 7, 6, 4, 4, 4]
    handle_alerts(batches, subs, out)
    assert sizes() == first
    # Another batch of the same day (made up) adds its rows and leaves the earlier ones.
    later = spark.createDataFrame([(9, utc(2025, 2, 2, 9), "prod", [record(body()), record(None)])], ENVELOPE)
    for _ in range(2):
        handle_alerts(later, subs, out)
        assert sizes() == [5, 8, 7, 5, 5, 5]


def test_redeliveries(batches):
    got = sorted((r.message_id, r.deliveries, r.delay_seconds) for r in alerts.redeliveries(batches).collect())
    assert got == [("m1", 6, 120.0), ("m9", 2, 0.0)]
