"""Declarative validation rules, evaluated in one pass.

A rule is a Spark SQL predicate over cleaned columns; true means violated and
NULL passes.  All rules are compiled into one projection: each row yields an
array holding one issue struct per violated rule, which is then exploded.  The
whole rule set is therefore a single scan inside whole-stage code generation,
whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import instant_literal


@dataclass(frozen=True)
class Rule:
    rule_id: str
    severity: str
    condition: str
    description: str


# The five standard rules: id, severity, SQL condition (true = violated), description.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("VAL_001", "CRITICAL", "metric_value < 0", "metric value must not be negative"),
    Rule("VAL_002", "CRITICAL", "event_id IS NULL", "event id is required"),
    Rule("VAL_003", "CRITICAL", "source_system IS NULL OR source_system = ''", "source system is required"),
    Rule("VAL_004", "WARNING", "metric_value > 1000000", "metric value above one million is suspicious"),
    Rule("VAL_005", "WARNING", "event_ts IS NULL", "event time missing, lineage weakened"),
)

ISSUE_KEYS = ("ingest_date", "event_id", "source_system", "event_date")
ISSUE_COLUMNS = (*ISSUE_KEYS, "rule_id", "severity", "description", "detected_at")

_ISSUE_STRUCT = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def rules_from_table(catalog: DataFrame, rule_set: str) -> list[Rule]:
    """Load one rule set from a rule catalogue table.

    The catalogue is configuration (a handful of rows), and its conditions must
    become expressions of the plan, so it is read on the driver.
    """
    rows = (
        catalog.where(F.col("rule_set") == rule_set)
        .select("rule_id", "severity", "condition", "description")
        .orderBy("rule_id")
        .collect()
    )
    return [Rule(r.rule_id, r.severity, r.condition, r.description) for r in rows]


def _violations(rules: Sequence[Rule]) -> Column:
    hits = [
        F.when(
            F.expr(rule.condition),
            F.struct(
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.severity).alias("severity"),
                F.lit(rule.description).alias("description"),
            ),
        )
        for rule in rules
    ]
    if not hits:
        return F.array().cast(T.ArrayType(_ISSUE_STRUCT))
    return F.filter(F.array(*hits), lambda issue: issue.isNotNull())


def violation_count(rules: Sequence[Rule]) -> Column:
    """Number of rules a row violates (NULL conditions pass)."""
    return F.size(_violations(rules))


def violated_rules(rules: Sequence[Rule]) -> Column:
    """The ids of the rules a row violates, in ascending order."""
    return F.array_sort(F.transform(_violations(rules), lambda issue: issue["rule_id"]))


def find_issues(
    clean: DataFrame,
    rules: Iterable[Rule] | None = None,
    run_ts: datetime | str | None = None,
    carry: Sequence[str] = ISSUE_KEYS,
) -> DataFrame:
    """One row per (row, violated rule), in one pass over ``clean``.

    ``rules=None`` means the five default rules; an empty list means no rules
    and gives an empty result that still has every issue column.
    """
    chosen = tuple(DEFAULT_RULES if rules is None else rules)
    return clean.select(
        *[F.col(c) for c in carry],
        F.inline(_violations(chosen)),
    ).withColumn("detected_at", instant_literal(run_ts))


def rule_counts(issues: DataFrame, by: Sequence[str] = ("ingest_date",)) -> DataFrame:
    """Violations per rule (and per ``by`` keys); rules without hits are absent."""
    return issues.groupBy(*by, "rule_id", "severity").agg(F.count(F.lit(1)).alias("issues"))


def issues_by_system_day(issues: DataFrame) -> DataFrame:
    """Violations per (system, event day, rule); NULL system or day is its own group."""
    return issues.groupBy("source_system", "event_date", "rule_id", "severity").agg(
        F.count(F.lit(1)).alias("issues")
    )
