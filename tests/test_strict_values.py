"""White space, repeated keys, long numbers and trailing newlines in landed lines and messages (all made up)."""

import json

import pytest

from helpers import lines_df
from ledgerlens.operators import alerts, clean
from ledgerlens.sources import raw


@pytest.mark.parametrize("space", ["\u00a0", "\x0b", "\f", "\ufeff", "\u2003 \t"])
def test_white_space_around_a_record_is_ignored(spark, space):
    lines = lines_df(spark, [f'{space}{{"event_id": "a"}}{space}', space])
    assert sorted(r.kind for r in raw.classify(lines).collect()) == ["blank", "record"]
    assert [r.event_id for r in raw.records(lines).collect()] == ["a"]


def test_nested_objects_may_repeat_keys(spark):
    lines = lines_df(spark, ['{"event_id":{"a":1,"a":2}}', '{"event_id":"x","tags":[{"b":1,"b":1}]}'])
    for extras in (False, True):
        assert sorted(str(r.event_id) for r in raw.records(lines, with_extras=extras).collect()) == ["None", "x"]
    assert raw.quarantine(lines).count() == 0


def test_integers_of_any_length_are_ids(spark):
    long = "1234567890" * 4 + "123"
    lines = lines_df(spark, [f'{{"event_id": {long}}}', f'{{"event_id": -{long}}}', f'{{"event_id": {long}.5}}', f'{{"event_id": "{long}"}}', '{"event_id": 1e50}'])
    assert [r.event_id for r in raw.records(lines).orderBy("seq").collect()] == [long, f"-{long}", None, long, None]


def test_text_with_a_trailing_newline_is_no_number_or_time(spark):
    values = ["12.50\n", "1738368000\n", "2025-02-01T00:00:00Z\n"]
    lines = lines_df(spark, [json.dumps({"metric_value": v, "event_ts": v}) for v in values])
    assert {(r.metric_value, r.event_ts) for r in raw.records(lines).collect()} == {(None, None)}


def test_alert_values_keep_their_json_text(spark):
    message = '{"event":{"b":1,"a":2},"execution_date":5.0,"source_system":null,"issues_count":3,"severity":"A\\"B"}'
    schema = "batch_id bigint, received_at timestamp, environment string, records array<struct<EventSource:string,Sns:struct<MessageId:string,Message:string,Timestamp:timestamp>>>"
    batch = spark.createDataFrame([(1, None, None, [(None, ("m", message, None))])], schema)
    row = alerts.parse_alerts(batch).first()
    assert (row.event, row.execution_date, row.source_system, row.severity) == ('{"b":1,"a":2}', "5.0", None, 'A"B')


def test_names_and_extra_fields(spark):
    lines = lines_df(spark, ['{"event_id":"a","source_system":" CRM","unit":"kg","tags":["x",null],"note":7,"schema_version":2}', '{"event_id":"b","source_system":"CRM"}', '{"event_id":"c","source_system":" CRM"}'])
    from ledgerlens.operators import reports

    spelled = reports.system_spellings(raw.records(lines)).collect()
    assert sorted(map(tuple, spelled)) == [(" CRM", "crm", 2), ("CRM", "crm", 1)]
    extras = ["unit", "tags", "note", "schema_version"]
    cleaned = clean.clean_events(raw.records(lines, with_extras=True), None, extra_columns=extras)
    assert [tuple(r) for r in cleaned.where("event_id = 'a'").select("source_system", *extras).collect()] == [("crm", "kg", ["x", None], None, 2)]
