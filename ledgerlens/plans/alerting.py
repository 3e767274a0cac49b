"""Alert-handling queries over delivery batches, and the five-minute alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.json_values import utc_date
from ledgerlens.operators import alarms
from ledgerlens.operators import alerts as alert_ops
from ledgerlens.plans import tables, validation
from ledgerlens.plans.handler import AlertTables, handle_alerts, store_history
from ledgerlens.session import scratch_folder
from ledgerlens.sources import lake


# SQL stating the expected result (DuckDB dialect) of the record checks, over a view named
# ``alert_envelopes`` (and ``topic_subscriptions`` for routing).  DuckDB's JSON
# reader accepts NaN/Infinity tokens and trailing commas, so those are rejected
# explicitly on the message text with its string literals blanked out.
CHECKED_RECORDS_SQL = r"""
WITH recs AS (
    SELECT e.batch_id, e.received_at, coalesce(e.environment, 'dev') AS environment,
           CAST(i - 1 AS INTEGER) AS record_index, e.records[i] AS rec
    FROM alert_envelopes e, range(1, coalesce(len(e.records), 0) + 1) AS t(i)
),
texts AS (
    SELECT *, rec.Sns.Message AS msg,
           regexp_replace(rec.Sns.Message, '"(\\.|[^"\\])*"', '""', 'g') AS bare
    FROM recs
),
checked AS (
    SELECT *,
        CASE
            WHEN rec.Sns IS NULL OR msg IS NULL THEN 'no_message'
            WHEN NOT json_valid(msg) OR json_type(msg) <> 'OBJECT'
                 OR regexp_matches(bare, '(NaN|Infinity)') OR regexp_matches(bare, ',\s*[}\]]') THEN 'invalid_json'
            WHEN NOT (json_exists(msg, '$.event') AND json_exists(msg, '$.execution_date')
                      AND json_exists(msg, '$.source_system') AND json_exists(msg, '$.issues_count')
                      AND json_exists(msg, '$.severity')) THEN 'missing_keys'
            WHEN json_type(msg, '$.issues_count') NOT IN ('BIGINT', 'UBIGINT')
                 OR TRY_CAST(json_extract_string(msg, '$.issues_count') AS BIGINT) IS NULL THEN 'bad_count'
        END AS reason
    FROM texts
),
accepted AS (
    SELECT batch_id, record_index, environment, rec.Sns.MessageId AS message_id,
           CASE json_type(msg, '$.execution_date') WHEN 'VARCHAR' THEN json_extract_string(msg, '$.execution_date')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(msg, '$.execution_date') AS VARCHAR) END AS execution_date,
           CASE json_type(msg, '$.severity') WHEN 'VARCHAR' THEN json_extract_string(msg, '$.severity')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(msg, '$.severity') AS VARCHAR) END AS severity,
           CAST(json_extract_string(msg, '$.issues_count') AS BIGINT) AS issues_count
    FROM checked WHERE reason IS NULL
)
"""

BATCH_TALLY_SQL = CHECKED_RECORDS_SQL + """
SELECT e.batch_id,
       CAST(count(c.record_index) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS processed,
       CAST(count(c.record_index) FILTER (WHERE c.reason IS NOT NULL) AS BIGINT) AS errors
FROM alert_envelopes e LEFT JOIN checked c ON c.batch_id = e.batch_id
GROUP BY e.batch_id
"""

REJECTED_RECORDS_SQL = CHECKED_RECORDS_SQL + """
SELECT batch_id, record_index, rec.Sns.MessageId AS message_id, reason,
       CASE WHEN reason = 'missing_keys' THEN
           list_filter(['event', 'execution_date', 'source_system', 'issues_count', 'severity'],
                       lambda k: NOT json_exists(msg, '$.' || k)) END AS missing
FROM checked WHERE reason IS NOT NULL
"""

ALERT_SUMMARY_SQL = CHECKED_RECORDS_SQL + """
SELECT environment, execution_date, severity,
       CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(DISTINCT message_id) AS BIGINT) AS distinct_messages,
       CAST(sum(issues_count) AS BIGINT) AS issues
FROM accepted
GROUP BY environment, execution_date, severity
"""

ALERT_DELIVERIES_SQL = CHECKED_RECORDS_SQL + """
SELECT a.batch_id, a.record_index, s.subscription_id, s.protocol, s.endpoint, a.severity
FROM accepted a JOIN topic_subscriptions s ON s.environment = a.environment
WHERE s.severity_filter IS NULL OR len(s.severity_filter) = 0
   OR coalesce(list_contains(s.severity_filter, a.severity), false)
"""

OUTBOX_SCHEMA = "message string, subject string, severity_attribute string, execution_date string, source_system string"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.parse_alerts(tables.envelopes(spark, data_dir))


def alerts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted alert records with their delivery context."""
    return _parsed(spark, data_dir)


def alerts_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be handled, with the reason."""
    return alert_ops.rejected_alerts(tables.envelopes(spark, data_dir))


def alerts_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed and failed records per delivery batch."""
    return alert_ops.tally(tables.envelopes(spark, data_dir))


def alerts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert history: accepted alerts with environment and handling time, stored by handling day."""
    out = AlertTables(scratch_folder(spark, "alert-history"))
    store_history(alert_ops.history(_parsed(spark, data_dir)), out)
    return out.read_history(spark)


def alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One IssuesCount metric point per accepted alert."""
    return alert_ops.metric_points(_parsed(spark, data_dir))


def alerts_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted alert rendered for people."""
    return alert_ops.render(_parsed(spark, data_dir))


def alerts_chat_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat message body of each accepted alert."""
    return alert_ops.chat_payload(_parsed(spark, data_dir))


def alerts_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of each accepted alert to the subscribers that accept it."""
    return alert_ops.route(_parsed(spark, data_dir), tables.subscriptions(spark, data_dir))


def alert_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, distinct messages and issues per environment, execution date and severity."""
    return alert_ops.history_summary(_parsed(spark, data_dir))


def alert_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, with the spread of their deliveries."""
    return alert_ops.redeliveries(tables.envelopes(spark, data_dir))


def alert_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch alert consumer job into fresh tables; its history read back."""
    out = AlertTables(scratch_folder(spark, "alert-handler"))
    handle_alerts(tables.envelopes(spark, data_dir), tables.subscriptions(spark, data_dir), out)
    return out.read_history(spark)


def alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """IssuesCount sums per five-minute window, flagged above the threshold."""
    return alarms.alarm_windows(alert_ops.metric_points(_parsed(spark, data_dir)))


def alarm_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute alarm per environment, system and severity."""
    return alarms.alarm_windows(alert_ops.metric_points(_parsed(spark, data_dir)), by=alarms.DIMENSIONS)


def alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm state of every five-minute period, missing data healthy."""
    return alarms.alarm_states(alarm_windows(spark, data_dir))


def alarm_evaluations(
    spark: SparkSession,
    data_dir: str,
    period: int = alarms.PERIOD_SECONDS,
    statistic: str = "sum",
    threshold: float = alarms.THRESHOLD,
    periods: int = 2,
    breaching: int | None = None,
) -> DataFrame:
    """The alarm's state in every period, with all of its settings; two periods in a row must breach by default."""
    return alarms.evaluate_alarm(alert_metrics(spark, data_dir), period, statistic, threshold, periods, breaching)


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods where the alarm state changes, each stored once as a notification and read back."""
    path = scratch_folder(spark, "alarm-notifications")
    return _stored_notifications(alarm_windows(spark, data_dir), path)


def _stored_notifications(windows: DataFrame, path: str) -> DataFrame:
    """Add the state changes that the table at ``path`` does not hold yet; the table read back."""
    changes = alarms.alarm_transitions(windows)
    rows = changes.withColumn("window_date", utc_date(F.col("window_start")))
    lake.append_new(rows, path, "window_date", ("window_start", "new_state"))
    return lake.read_partitioned(windows.sparkSession, path, rows.schema).select(*changes.columns)


def daily_run_to_alarm(
    spark: SparkSession, data_dir: str, environment: str = "prod", root: str | None = None
) -> DataFrame:
    """What becomes of every daily run's alert: its subscribers, and the alarm window of its metric point.

    Alerts are published to the outbox and received at 02:00 UTC on the day after their
    execution date.  All tables lie under ``root`` (a new folder by default); running
    again over the same input adds nothing to them.
    """
    out = AlertTables(root or scratch_folder(spark, "run-to-alarm"))
    lake.store_by_day(
        alert_ops.encode_alerts(validation.alerts_raise(spark, data_dir)), out.path("outbox"), ("execution_date", "source_system")
    )
    outbox = lake.read_partitioned(spark, out.path("outbox"), OUTBOX_SCHEMA)
    handle_alerts(alert_ops.delivered(outbox, environment), tables.subscriptions(spark, data_dir), out)

    points = lake.read_partitioned(spark, out.path("metric_points"), "ts timestamp, value double, received_date date")
    windows = alarms.alarm_windows(points)
    _stored_notifications(windows, out.path("notifications"))
    deliveries = lake.read_partitioned(spark, out.path("deliveries"), "batch_id bigint, subscription_id string, received_date date")
    subscribers = deliveries.groupBy("batch_id").agg(F.sort_array(F.collect_list("subscription_id")).alias("subscriptions"))
    handled = out.read_history(spark)
    in_window = (F.col("handled_at") >= F.col("window_start")) & (F.col("handled_at") < F.col("window_end"))
    same_day = utc_date(F.col("handled_at")) == utc_date(F.col("window_start"))
    return (
        handled.join(subscribers, "batch_id", "left")
        .join(windows, same_day & in_window)
        .select(
            "execution_date",
            "issues_count",
            "severity",
            F.coalesce("subscriptions", F.array().cast("array<string>")).alias("subscriptions"),
            "window_start",
            "alarm",
        )
    )
