"""Alert operators: raise, encode, unpack and check, then history, metric points,
rendering, chat payloads and routing.

The alert side is re-expressed as table operators over many alerts at once.
Checking a delivery batch's records uses higher-order array functions
(``filter``/``transform``), so per-batch tallies need no explode and no
shuffle; the per-record tables explode with the record's position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import json_values as J

EVENT_NAME = "INCONSISTENCY_DETECTED"
CRITICAL_ABOVE = 100
DEFAULT_ENVIRONMENT = "dev"
ALERT_KEYS = ("event", "execution_date", "source_system", "issues_count", "severity")
METRIC_NAME = "IssuesCount"
METRIC_UNIT = "Count"
CRITICAL_MARKER = "\U0001F534"  # red circle
OTHER_MARKER = "\U0001F7E1"  # yellow circle
CRITICAL_COLOR = "#FF0000"
OTHER_COLOR = "#FFA500"
CHAT_FOOTER = "Metric quality monitor"

REJECT_NO_MESSAGE = "no_message"
REJECT_INVALID_JSON = "invalid_json"
REJECT_MISSING_KEYS = "missing_keys"
REJECT_BAD_COUNT = "bad_count"


def alert_severity(count: Column) -> Column:
    """CRITICAL above 100 issues, otherwise WARNING (rule severities play no part)."""
    return F.when(count > CRITICAL_ABOVE, F.lit("CRITICAL")).otherwise(F.lit("WARNING"))


def raise_alerts(issues: DataFrame, source_system: str = "all", by_system: bool = False) -> DataFrame:
    """One alert per ingest day (or per day and system) that has any issue row.

    ``by_system`` groups by the issue rows' system, '' and NULL together as NULL.
    """
    keys = [F.col("ingest_date")]
    if by_system:
        keys.append(F.when(F.col("source_system") != "", F.col("source_system")).alias("_system"))
    counted = issues.groupBy(*keys).agg(F.count(F.lit(1)).alias("issues_count"))
    system = F.col("_system") if by_system else F.lit(source_system)
    return counted.select(
        F.lit(EVENT_NAME).alias("event"),
        F.date_format(F.col("ingest_date"), "yyyy-MM-dd").alias("execution_date"),
        system.cast("string").alias("source_system"),
        F.col("issues_count").cast("bigint").alias("issues_count"),
        alert_severity(F.col("issues_count")).alias("severity"),
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """The published form of each alert: JSON body, one-line subject, severity attribute."""
    body = F.to_json(F.struct(*[F.col(k) for k in ALERT_KEYS]), {"ignoreNullFields": "false"})
    subject = F.format_string(
        "Metric check: %s issues on %s", F.col("issues_count").cast("string"), F.col("execution_date")
    )
    return alerts.select(
        "execution_date",
        "source_system",
        body.alias("message"),
        subject.alias("subject"),
        F.col("severity").alias("severity_attribute"),
    )


def delivered(published: DataFrame, environment: str) -> DataFrame:
    """Published alerts as delivery batches of one record, received at 02:00 UTC the day after their date."""
    day = F.unix_date(F.to_date("execution_date"))
    received = F.timestamp_seconds((day + 1).cast("bigint") * 86_400 + 7_200)
    severity = F.struct(F.lit("String").alias("Type"), F.col("severity_attribute").alias("Value"))
    envelope = F.struct(
        F.concat_ws("/", "execution_date", "source_system").alias("MessageId"),
        F.lit(EVENT_NAME).alias("TopicArn"),
        F.col("subject").alias("Subject"),
        F.col("message").alias("Message"),
        received.alias("Timestamp"),
        F.struct(severity.alias("severity")).alias("MessageAttributes"),
    )
    record = F.struct(F.lit(EVENT_NAME).alias("EventSource"), envelope.alias("Sns"))
    return published.select(
        day.cast("bigint").alias("batch_id"),
        received.alias("received_at"),
        F.lit(environment).alias("environment"),
        F.array(record).alias("records"),
    )


# -- checking delivered records -------------------------------------------------
#
# Each record's message is parsed once, inside a ``transform`` over the batch's
# record array, before any explode: checks then read fields of that parse, and
# filters on the check result cannot be pushed below the explode (which would
# copy the parse into the filter).


def _staged(record: Column) -> Column:
    """A delivered record with its message parsed (once) and its delivery fields."""
    sns = record["Sns"]
    return F.struct(
        sns["MessageId"].alias("message_id"),
        sns["Timestamp"].alias("published_at"),
        (sns.isNull() | sns["Message"].isNull()).alias("no_message"),
        J.strict_parse(sns["Message"], ALERT_KEYS).alias("stage"),
        sns["Message"].alias("message"),
    )


def _doc(staged: Column) -> Column:
    return J.accepted_object(staged["stage"])


def _missing_keys(doc: Column) -> Column:
    return F.array_compact(F.array(*[F.when(doc[k].isNull(), F.lit(k)) for k in ALERT_KEYS]))


def _count(doc: Column) -> Column:
    value = doc["issues_count"]
    return J.json_bigint(value, J.json_kind(value))


def _written() -> Column:
    """The members of the message as written, where a text field holds neither a string nor null."""
    kinds = [J.json_kind(F.col("doc")[key]) for key in ALERT_KEYS if key != "issues_count"]
    return F.when(reduce(or_, [~kind.isin("STRING", "VOID") for kind in kinds]), J.written_members(F.col("message")))


def _text(key: str) -> Column:
    """A string's content, NULL for null, and any other value as it is written; the last one of a repeated key."""
    value = F.col("doc")[key]
    kind = J.json_kind(value)
    same = F.filter("written", lambda member: member["name"] == key)
    other = F.when(kind != "VOID", F.try_element_at(same, F.lit(-1))["value"])
    return F.when(J.is_json_string(kind), J.json_string(value, kind)).otherwise(other).alias(key)


def _reason(staged: Column) -> Column:
    """The first failing check of a staged record, or NULL when it is a valid alert."""
    doc = _doc(staged)
    return (
        F.when(staged["no_message"], F.lit(REJECT_NO_MESSAGE))
        .when(doc.isNull(), F.lit(REJECT_INVALID_JSON))
        .when(F.size(_missing_keys(doc)) > 0, F.lit(REJECT_MISSING_KEYS))
        .when(_count(doc).isNull(), F.lit(REJECT_BAD_COUNT))
    )


def with_checked_messages(envelopes: DataFrame) -> DataFrame:
    """Delivery batches with their messages parsed; persist them to derive several tables from one parse."""
    if "_staged" in envelopes.columns:
        return envelopes
    J.accept_repeated_keys(envelopes)
    return envelopes.withColumn("_staged", F.transform(F.col("records"), _staged))


def unpack(envelopes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per delivered record, with its 0-based position, check result and parsed message.

    ``carry`` names batch columns to keep on every record row.
    """
    # The outer form keeps Catalyst from inferring a non-empty-array filter
    # below the explode, which would re-run the parse; batches without records
    # give one all-NULL row, dropped right after.
    exploded = (
        with_checked_messages(envelopes)
        .select(
            "batch_id",
            "received_at",
            F.coalesce(F.col("environment"), F.lit(DEFAULT_ENVIRONMENT)).alias("environment"),
            *carry,
            F.posexplode_outer("_staged").alias("record_index", "s"),
        )
        .where(F.col("record_index").isNotNull())
    )
    staged = F.col("s")
    return exploded.select(
        "batch_id",
        F.col("record_index").cast("int").alias("record_index"),
        "received_at",
        "environment",
        staged["message_id"].alias("message_id"),
        staged["published_at"].alias("published_at"),
        _reason(staged).alias("reason"),
        _doc(staged).alias("doc"),
        staged["message"].alias("message"),
        *carry,
    )


def parse_alerts(envelopes: DataFrame) -> DataFrame:
    """Accepted records: complete, well-formed alerts with their delivery context."""
    records = unpack(envelopes).where(F.col("reason").isNull()).withColumn("written", _written())
    return records.select(
        "batch_id",
        "record_index",
        "message_id",
        "published_at",
        "received_at",
        "environment",
        _text("event"),
        _text("execution_date"),
        _text("source_system"),
        _count(F.col("doc")).alias("issues_count"),
        _text("severity"),
    )


def rejected_alerts(envelopes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Records that cannot be handled, with the first failing check and any missing keys."""
    records = unpack(envelopes, carry).where(F.col("reason").isNotNull())
    missing = F.when(F.col("reason") == REJECT_MISSING_KEYS, _missing_keys(F.col("doc")))
    return records.select("batch_id", "record_index", "message_id", "reason", missing.alias("missing"), *carry)


def tally(envelopes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per delivery batch: records processed and records failed, without exploding or shuffling."""
    staged = F.col("_staged")
    processed = F.size(F.filter(staged, lambda s: _reason(s).isNull()))
    total = F.size(staged)
    has_records = staged.isNotNull()
    return with_checked_messages(envelopes).select(
        "batch_id",
        F.when(has_records, processed).otherwise(F.lit(0)).cast("bigint").alias("processed"),
        F.when(has_records, total - processed).otherwise(F.lit(0)).cast("bigint").alias("errors"),
        *carry,
    )


# -- reactions to accepted alerts -------------------------------------------------


def history(parsed: DataFrame) -> DataFrame:
    """Alert history rows: the alert values, environment and handling time.

    ``handled_at`` is the batch's receipt time, so re-running gives equal rows.
    """
    return parsed.select(
        "batch_id",
        "record_index",
        *ALERT_KEYS,
        "environment",
        F.col("received_at").alias("handled_at"),
    )


def metric_points(parsed: DataFrame) -> DataFrame:
    """One IssuesCount point per alert, by system, severity and environment."""
    return parsed.select(
        "batch_id",
        "record_index",
        F.col("received_at").alias("ts"),
        F.lit(METRIC_NAME).alias("metric_name"),
        F.col("issues_count").cast("double").alias("value"),
        F.lit(METRIC_UNIT).alias("unit"),
        "source_system",
        "severity",
        "environment",
    )


def _is_critical(severity: Column) -> Column:
    return F.coalesce(severity == F.lit("CRITICAL"), F.lit(False))


def _fields(name_key: str) -> Column:
    labelled = [
        ("system", F.col("source_system")),
        ("date", F.col("execution_date")),
        ("issues", F.col("issues_count").cast("string")),
        ("severity", F.col("severity")),
        ("environment", F.col("environment")),
    ]
    return F.array(*[F.struct(F.lit(n).alias(name_key), v.alias("value")) for n, v in labelled])


def _marker() -> Column:
    return F.when(_is_critical(F.col("severity")), F.lit(CRITICAL_MARKER)).otherwise(F.lit(OTHER_MARKER))


def _title() -> Column:
    return F.format_string("%s Metric quality: %s", _marker(), F.coalesce(F.col("severity"), F.lit("null")))


def _summary() -> Column:
    text = F.format_string(
        "%s / %s: data rules were broken %s times",
        F.coalesce(F.col("execution_date"), F.lit("null")),
        F.coalesce(F.col("source_system"), F.lit("null")),
        F.coalesce(F.col("issues_count").cast("string"), F.lit("null")),
    )
    return F.regexp_replace(text, r"[\r\n]+", " ")


def render(parsed: DataFrame) -> DataFrame:
    """A human-readable alert: marker, title, one-line summary and five labelled fields."""
    return parsed.select(
        "batch_id",
        "record_index",
        _marker().alias("marker"),
        _title().alias("title"),
        _summary().alias("summary"),
        _fields("name").alias("fields"),
    )


def chat_payload(parsed: DataFrame) -> DataFrame:
    """Chat message body for each alert (built, never sent).

    Colour by severity, the rendered fields as (title, value, short), the
    receipt time in whole epoch seconds, and the JSON body holding one
    attachment.
    """
    color = F.when(_is_critical(F.col("severity")), F.lit(CRITICAL_COLOR)).otherwise(F.lit(OTHER_COLOR))
    fields = F.transform(
        _fields("title"),
        lambda f: F.struct(f["title"].alias("title"), f["value"].alias("value"), F.lit(True).alias("short")),
    )
    ts = F.unix_seconds(F.col("received_at"))
    shaped = parsed.select(
        "batch_id",
        "record_index",
        color.alias("color"),
        fields.alias("fields"),
        ts.alias("ts"),
        _title().alias("_title"),
        _summary().alias("_text"),
    )
    attachment = F.struct(
        F.col("color"),
        F.col("_title").alias("title"),
        F.col("_text").alias("text"),
        F.col("fields"),
        F.lit(CHAT_FOOTER).alias("footer"),
        F.col("ts"),
    )
    body = F.to_json(F.struct(F.array(attachment).alias("attachments")), {"ignoreNullFields": "false"})
    return shaped.select("batch_id", "record_index", "color", "fields", "ts", body.alias("payload"))


def route(parsed: DataFrame, subscriptions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each alert to every subscriber of its environment whose severity filter lets it through.

    A NULL or empty filter accepts everything; otherwise the alert's severity
    must be in the filter exactly.  The subscription table is small and the
    join is left to adaptive execution, which broadcasts it once its measured
    size is under the broadcast threshold.
    """
    subs = subscriptions.select(
        F.col("subscription_id"),
        F.col("environment").alias("_sub_environment"),
        "protocol",
        "endpoint",
        "severity_filter",
    )
    passes = (
        F.col("severity_filter").isNull()
        | (F.size("severity_filter") == 0)
        | F.coalesce(F.array_contains("severity_filter", F.col("severity")), F.lit(False))
    )
    joined = parsed.join(subs, parsed["environment"] == subs["_sub_environment"], "inner").where(passes)
    return joined.select(
        "batch_id", "record_index", "subscription_id", "protocol", "endpoint", "severity", *carry
    )


def history_summary(parsed: DataFrame) -> DataFrame:
    """Alerts, distinct messages and issues per environment, execution date and severity."""
    return parsed.groupBy("environment", "execution_date", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("message_id").alias("distinct_messages"),
        F.sum("issues_count").cast("bigint").alias("issues"),
    )


def redeliveries(envelopes: DataFrame) -> DataFrame:
    """Messages delivered more than once: how often, and how far apart the deliveries came.

    Every delivered record with a message id counts, accepted or not.  One row
    per such message id: ``deliveries``, the first and last receipt time and
    the seconds between them.
    """
    records = unpack(envelopes).where(F.col("message_id").isNotNull())
    counted = records.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return counted.where(F.col("deliveries") > 1).select(
        "message_id",
        "deliveries",
        "first_received_at",
        "last_received_at",
        (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")).alias("_micros"),
    ).select(
        "message_id",
        "deliveries",
        "first_received_at",
        "last_received_at",
        (F.col("_micros") / F.lit(1_000_000)).alias("delay_seconds"),
    )

