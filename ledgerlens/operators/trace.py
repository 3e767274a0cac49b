"""Where landed lines end up, what is wrong with the malformed ones, and which keys the others carry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import json_values as J
from ledgerlens.functions.json_values import utc_date
from ledgerlens.operators.clean import normalize_name
from ledgerlens.operators.counts import survivor_key
from ledgerlens.operators.rules import Rule, violated_rules
from ledgerlens.sources import raw

SPACE = f"[{J.WHITE_SPACE}]"
#: A double-quoted string with its escapes, or what there is of one that never ends.
QUOTED = r'(?s)"(?:[^"\\]++|\\.?)*+"?'
#: The declared type of each key of a report.
DECLARED = {"event_id": "string", "source_system": "string", "event_ts": "string", "metric_value": "number"}


def line_outcomes(typed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per landed line: was it blank, quarantined, kept or replaced, and by which line.

    ``typed`` has ``kind``, ``seq``, ``ingest_date`` and the typed report fields.  The
    survivor of each day and event id is found by a partial aggregate and joined
    back, so an id that many lines share is never sorted in one task.
    """
    records = typed.where(F.col("kind") == raw.RECORD)
    survivors = records.groupBy("ingest_date", "event_id").agg(F.min(survivor_key()).alias("best"))
    cleaned = survivors.select(
        "ingest_date",
        "event_id",
        F.col("best.k7").alias("kept_seq"),
        normalize_name(F.col("best.source_system")).alias("source_system"),
        F.col("best.metric_value").alias("metric_value"),
        F.col("best.event_ts").alias("event_ts"),
        utc_date(F.col("best.event_ts")).alias("event_date"),
    )
    judged = cleaned.select(
        F.col("ingest_date").alias("_day"), F.col("event_id").alias("_id"), "kept_seq", violated_rules(rules).alias("_rules")
    )
    same = (F.col("kind") == raw.RECORD) & (F.col("ingest_date") == F.col("_day")) & F.col("event_id").eqNullSafe(F.col("_id"))
    kept = F.col("seq") == F.col("kept_seq")
    outcome = (
        F.when(F.col("kind") == raw.BLANK, "blank")
        .when(F.col("kind") == raw.MALFORMED, "quarantined")
        .when(kept, "kept")
        .otherwise("replaced")
    )
    return typed.join(judged, same, "left").select(
        "seq", "ingest_date", "event_id", outcome.alias("outcome"), "kept_seq", F.when(kept, F.col("_rules")).alias("rules")
    )


def _braces(outside: Column) -> Column:
    """How many braces stay open, and whether anything follows the one that closes the first."""
    pieces = F.regexp_extract_all(outside, F.lit(r"[{}]|[^{}]+"), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        change = F.when(piece == "{", 1).when(piece == "}", -1).otherwise(0)
        closed = state["open"] == 0
        return F.struct(
            F.when(closed, 0).otherwise(state["open"] + change).alias("open"), (state["more"] | closed).alias("more")
        )

    return F.aggregate(F.slice(pieces, 2, F.size(pieces)), F.struct(F.lit(1).alias("open"), F.lit(False).alias("more")), step)


def _as_member(text: Column) -> Column:
    """The parse of any text as the value of an object: it succeeds if the text is strict JSON."""
    return J.strict_parse(F.concat(F.lit('{"value":'), text, F.lit("}")), ["value"])


def _is_json(text: Column, as_member: Column) -> Column:
    """Whether the text is one strict JSON value of any type."""
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return J.accepted_object(as_member).isNotNull() & F.coalesce(single, F.lit(False))


def quarantine_reasons(malformed: DataFrame) -> DataFrame:
    """Malformed lines per ingest day and kind of damage: lines, files and the first offset."""
    J.accept_repeated_keys(malformed)
    text, outside = F.col("_text"), F.col("_outside")
    staged = malformed.withColumn("_text", J.trimmed(F.col("line"))).withColumn(
        "_outside", F.regexp_replace("_text", QUOTED, '"')
    )
    staged = staged.withColumns(
        {
            "_braces": F.when(text.startswith("{"), _braces(outside)),
            "_value": F.when(~text.startswith("{"), _as_member(text)),
        }
    )
    damage = (
        F.when(text.rlike(rf"^\{{{SPACE}*'"), "single_quotes")
        .when(F.col("_braces.open") > 0, "truncated")
        .when(F.col("_braces.more"), "trailing_text")
        .when(outside.rlike(r"\bNaN\b"), "nan_token")
        .when(outside.rlike(rf":{SPACE}*[,}}]"), "missing_value")
        .otherwise("other")
    )
    others = F.when(_is_json(text, F.col("_value")), "array_or_scalar").when(text.contains(";"), "delimited_text").otherwise("other")
    reason = F.when(text.startswith("{"), damage).otherwise(others)
    return staged.groupBy("ingest_date", reason.alias("reason")).agg(
        F.count("*").alias("lines"), F.count_distinct("file_name").alias("files"), F.min("seq").alias("first_seq")
    )


def key_types(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The top-level keys of all records by the type of their value: how many records, and since when."""
    objects = raw.of_kind(lines.select("ingest_date", "line"), raw.RECORD).select("ingest_date", F.try_parse_json(J.trimmed(F.col("line"))).alias("object"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
    kind = J.json_kind(F.col("value"))
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    counted = fields.groupBy("key", json_type.alias("json_type")).agg(
        F.count("*").alias("records"), F.min("ingest_date").alias("first_day"), F.max("ingest_date").alias("last_day")
    )
    declared = [(F.col("key") == key) & (F.col("json_type") == kind) for key, kind in DECLARED.items()]
    return counted.withColumn("declared", F.greatest(*declared))
