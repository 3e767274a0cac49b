"""Plain-Python, row-by-row versions of parsing, cleaning, rules and reports.

They follow the written rules directly (Python's json module, Decimal arithmetic)
and are slow on purpose; tests compare the Spark queries with them.
"""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

DECIMAL_LITERAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
ISO_INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
RULES = [
    ("VAL_001", lambda c: c["metric_value"] is not None and c["metric_value"] < 0),
    ("VAL_002", lambda c: c["event_id"] is None),
    ("VAL_003", lambda c: c["source_system"] is None or c["source_system"] == ""),
    ("VAL_004", lambda c: c["metric_value"] is not None and c["metric_value"] > 1000000),
    ("VAL_005", lambda c: c["event_ts"] is None),
]


def bad_const(token):
    """Reject NaN and Infinity tokens, which strict JSON does not have."""
    raise ValueError(token)


def txt(value):
    """String content, or an integer's digits; anything else is None."""
    if isinstance(value, str):
        return value
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    return None


def num(value):
    """A JSON number, or a string that is a whole decimal literal, as float."""
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL_LITERAL.fullmatch(value):
        return float(value)
    return None


def ts(value):
    """Epoch seconds (number or digit string) or an ISO instant, as an aware UTC datetime."""
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        seconds = Decimal(str(value))
    elif isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
        seconds = Decimal(value)
    elif isinstance(value, str) and ISO_INSTANT.fullmatch(value):
        text = value.replace(" ", "T", 1)
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        try:
            parsed = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        try:
            return parsed.astimezone(dt.timezone.utc)
        except OverflowError:
            return None
    else:
        return None
    try:
        return EPOCH + dt.timedelta(microseconds=int((seconds * 1000000).to_integral_value()))
    except OverflowError:
        return None


def classify(line):
    """('record', obj), ('blank', None) or ('malformed', None)."""
    if line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line, parse_constant=bad_const)
    except ValueError:
        return "malformed", None
    return ("record", obj) if isinstance(obj, dict) else ("malformed", None)


def load_records(path):
    """Typed records and the kind of every line of a landed-lines Parquet file."""
    records, kinds = [], []
    for row in pq.read_table(path).to_pylist():
        kind, obj = classify(row["line"])
        kinds.append((row["seq"], row["ingest_date"], kind))
        if obj is not None:
            records.append(
                {
                    "seq": row["seq"],
                    "ingest_date": row["ingest_date"],
                    "file_name": row["file_name"],
                    "event_id": txt(obj.get("event_id")),
                    "source_system": txt(obj.get("source_system")),
                    "metric_value": num(obj.get("metric_value")),
                    "event_ts": ts(obj.get("event_ts")),
                }
            )
    return records, kinds


def norm(name):
    return None if name is None else name.strip(" ").lower()


def cp_key(text):
    """Code-point order."""
    return [ord(c) for c in text]


def survivor_key(r):
    """Smallest for the version to keep: latest time, then largest value, then system, then offset."""
    t, v, s = r["event_ts"], r["metric_value"], r["source_system"]
    return (
        t is None,
        -((t - EPOCH) // dt.timedelta(microseconds=1)) if t else 0,
        v is None,
        -v if v is not None else 0,
        s is None,
        cp_key(s) if s is not None else [],
        r["seq"],
    )


def dedup(records, key):
    groups = defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    return [min(group, key=survivor_key) for group in groups.values()]


def clean(records):
    out = []
    for r in dedup(records, lambda r: (r["ingest_date"], r["event_id"])):
        c = dict(r)
        c["source_system"] = norm(r["source_system"])
        c["event_date"] = c["event_ts"].date() if c["event_ts"] else None
        out.append(c)
    return out


def issues(cleaned):
    return [
        (c["ingest_date"], c["event_id"], c["source_system"], c["event_date"], rule_id)
        for c in cleaned
        for rule_id, broken in RULES
        if broken(c)
    ]


def r2(value):
    """Round a Decimal to two places, half away from zero, as a float."""
    magnitude = abs(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(magnitude) if value >= 0 else -float(magnitude)


def health(cleaned):
    groups = defaultdict(list)
    for c in cleaned:
        if c["event_date"] is not None:
            groups[(c["source_system"] or None, c["event_date"])].append(c["metric_value"])
    out = {}
    for key, values in groups.items():
        known = [v for v in values if v is not None]
        average = r2(sum(Decimal(str(v)) for v in known) / len(known)) if known else None
        negatives = sum(1 for v in known if v < 0)
        outliers = sum(1 for v in known if v > 1e6)
        rows = len(values)
        status = "OK" if negatives == 0 else ("WARNING" if 100 * negatives < 5 * rows else "CRITICAL")
        out[key] = (
            rows,
            average,
            min(known) if known else None,
            max(known) if known else None,
            negatives,
            outliers,
            r2(Decimal(100 * negatives) / rows),
            status,
        )
    return out


def divergence(health_rows):
    by_day = defaultdict(list)
    for (system, day), row in health_rows.items():
        if system is not None:
            by_day[day].append((system, row[1]))
    out = {}
    for day, systems in by_day.items():
        for a, avg_a in systems:
            for b, avg_b in systems:
                if cp_key(a) >= cp_key(b) or avg_a is None or avg_b is None:
                    continue
                diff = abs(Decimal(str(avg_a)) - Decimal(str(avg_b)))
                if diff > 10:
                    pct = None if avg_a == 0 else r2(100 * diff / Decimal(str(avg_a)))
                    out[(day, a, b)] = (avg_a, avg_b, float(diff), pct)
    return out
