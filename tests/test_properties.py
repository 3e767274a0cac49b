"""Property tests: random (made-up) lines parse like a strict JSON parser would say,
and deduplication does not depend on input order."""

import json
import random
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force
from helpers import lines_df
from ledgerlens.operators import clean
from ledgerlens.sources import raw

KEYS = ["event_id", "source_system", "metric_value", "event_ts", "unit", "tags"]
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=12),
    st.sampled_from(["12.50", "-3", "1e3", "n/a", "1.234,56", "", " 7", "2024-02-29T12:00:00Z",
                     "2024-02-30T12:00:00Z", "2024-01-15 10:00:00", "2024-01-15T10:00:00.5+05:30",
                     "1705312800", "15/01/2024 10:00:00", "CRM", " erp\t", "logística"]),
)
values = st.one_of(scalars, st.lists(st.text(max_size=3), max_size=2), st.dictionaries(st.text(max_size=2), st.integers(), max_size=1))
objects = st.dictionaries(st.sampled_from(KEYS), values, max_size=6)
damage = st.sampled_from(["none", "truncate", "brace", "junk", "array", "single_quotes", "nan", "pad", "dup"])


def render(obj, how, cut):
    text = json.dumps(obj, ensure_ascii=bool(cut % 2))
    if how == "truncate":
        return text[: max(1, cut % max(len(text), 1))]
    if how == "brace":
        return text + "}"
    if how == "junk":
        return text + " x"
    if how == "array":
        return "[" + text + "]"
    if how == "single_quotes":
        return text.replace('"', "'")
    if how == "nan":
        return text[:-1] + (', ' if obj else '') + '"metric_value": NaN}'
    if how == "pad":
        return "  " + text + "\t "
    if how == "dup":
        return text[:-1] + (', ' if obj else '') + '"event_id": "dup"}'
    return text


def expected(line):
    if line.strip() == "":
        return ("blank",)
    try:
        obj = json.loads(line, parse_constant=brute_force.bad_const)
    except ValueError:
        return ("malformed",)
    if not isinstance(obj, dict):
        return ("malformed",)
    instant = brute_force.ts(obj.get("event_ts"))
    micros = None if instant is None else (instant - brute_force.EPOCH) // timedelta(microseconds=1)
    return ("record", brute_force.txt(obj.get("event_id")), brute_force.txt(obj.get("source_system")),
            brute_force.num(obj.get("metric_value")), micros)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(objects, damage, st.integers(min_value=0, max_value=500)), min_size=20, max_size=60))
def test_random_lines_parse_like_a_strict_parser(spark, cases):
    lines = [render(o, how, cut) for o, how, cut in cases]
    df = raw.with_typed_fields(raw.classify(lines_df(spark, lines))).withColumn("micros", F.unix_micros("event_ts"))
    got = {}
    for r in df.select("seq", "kind", "event_id", "source_system", "metric_value", "micros").collect():
        if r.kind == "record":
            got[r.seq] = (r.kind, r.event_id, r.source_system, r.metric_value, r.micros)
        else:
            got[r.seq] = (r.kind,)
    assert got == {i + 1: expected(line) for i, line in enumerate(lines)}


def test_dedup_ignores_input_order(spark, small_dir):
    from ledgerlens.plans import tables

    rows = tables.records(spark, small_dir, ["2025-02-18"]).collect()
    schema = tables.records(spark, small_dir, ["2025-02-18"]).schema
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    a = clean.keep_latest(spark.createDataFrame(rows, schema).repartition(3))
    b = clean.keep_latest(spark.createDataFrame(shuffled, schema).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select("ingest_date", "event_id").distinct().count()
    assert date(2025, 2, 18) in {r.ingest_date for r in a.select("ingest_date").distinct().collect()}
