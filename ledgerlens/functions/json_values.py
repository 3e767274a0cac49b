"""Strict JSON parsing and JSON-value typing as Spark column expressions.

Everything here is built from JVM-side built-ins (``from_json`` with VARIANT
fields, ``schema_of_variant``, regular expressions, casts), so it stays inside
whole-stage code generation and never leaves the executor's JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Jackson options that turn Spark's lenient JSON reader into an RFC 8259 one:
# no single quotes and no NaN/Infinity tokens (unquoted names, leading zeros,
# comments and raw control characters are already rejected by default).
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

# A VARIANT holds numbers of over 38 digits as DOUBLE.  Objects keep their text in this
# field, so that such ids can be read in full.
TEXT = "_text"

# Earliest and latest instant a TIMESTAMP column may hold here, in epoch seconds
# (0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z), kept as exact decimals.
MIN_EPOCH_SECONDS = Decimal("-62135596800")
MAX_EPOCH_SECONDS = Decimal("253402300799.999999")
MIN_EPOCH_MICROS = -62135596800 * 1_000_000
MAX_EPOCH_MICROS = 253402300799 * 1_000_000 + 999_999

# White space that may surround a landed line: Java's, Unicode's separators and the byte order mark.
WHITE_SPACE = (
    " \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# \z, unlike $, does not match before a final newline.
_DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DIGITS = r"^[0-9]+\z"
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_JSON_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
# An integer literal is stored as an integer type, or as DECIMAL(p,0) with
# p >= 19 when it does not fit in 64 bits.  A literal with a zero fraction
# (12.0) is stored as DECIMAL(p,0) too, but with fewer digits, so it is not an
# integer here (only one at or beyond 10^18 written with ".0" would be).
_JSON_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((19|[2-3][0-9]),0\))$"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# JSON text in parts: strings, signs that open, close or separate, and what lies between.
_JSON_PARTS = rf'{_JSON_STRING}|[{{}}\[\],]|[^"{{}}\[\],]++'


def trimmed(text: Column) -> Column:
    """The text without white space around it; most lines are a bare object, which needs no search for any."""
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return F.coalesce(trimmed(text) == "", F.lit(False))


def accept_repeated_keys(df: DataFrame) -> None:
    """Let nested JSON objects repeat a key, as RFC 8259 does; the last value stays.

    Spark reads this setting from the session when the query runs.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _single_json_value(text: Column) -> Column:
    """True when nothing but white space follows the first JSON object in ``text``, which must parse.

    Jackson stops after the first value, so trailing text is detected by
    wrapping the line.  As the value of a one-key object, any trailing text
    either fails to parse or adds keys, unless it starts by closing that object
    with ``}``.  As the only element of an array, a trailing ``}`` fails to
    parse.  The array wrapper is only needed when a ``}`` follows a ``}``.

    An object that ends at the only ``}`` of the text has nothing after it, so most
    lines need no second parse.
    """
    as_member = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    may_close_twice = text.rlike(r"\}\s*\}")
    single = (F.size(as_member) == 1) & (~may_close_twice | (as_array == 1))
    return F.when(F.instr(text, "}") == F.length(text), True).otherwise(F.coalesce(single, F.lit(False)))


def strict_parse(text: Column, keys: Sequence[str]) -> Column:
    """First stage of ``strict_object``: the lenient parse plus the strictness checks.

    Returns a struct ``(parsed, single)``; project it once as a column, then
    pass that column to ``accepted_object`` so the text is parsed only once.
    """
    fields = [T.StructField(k, T.VariantType()) for k in keys]
    schema = T.StructType(fields + [T.StructField("_malformed", T.StringType())])
    return F.struct(
        F.from_json(text, schema, STRICT_JSON_OPTIONS).alias("parsed"),
        _single_json_value(text).alias("single"),
        text.alias("text"),
    )


def accepted_object(stage: Column) -> Column:
    """Second stage of ``strict_object``: the object, or NULL when the text was not one."""
    parsed = stage["parsed"]
    ok = parsed.isNotNull() & parsed["_malformed"].isNull() & stage["single"]
    return F.when(ok, parsed.dropFields("_malformed").withField(TEXT, stage["text"]))


def strict_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` as exactly one strict JSON object.

    Returns a struct with one VARIANT field per requested key (SQL NULL when the
    key is absent, a variant null when it holds JSON ``null``), or SQL NULL when
    the text is not one RFC 8259 object.  A key given twice keeps its last
    value; ``\\u`` escapes are decoded.  For large inputs prefer the two-stage
    form (``strict_parse`` then ``accepted_object``), which parses once.
    """
    return accepted_object(strict_parse(text, keys))


def written_members(text: Column) -> Column:
    """The members of the JSON object ``text``: each ``name``, and its ``value`` character by character as written.

    Parsers give ``1e3`` back as ``1000.0`` and drop the spaces inside nested values.  Here the object is
    cut at the commas between its own members instead.  ``text`` must have passed ``strict_object``.
    """

    def step(state: Column, part: Column) -> Column:
        depth = state["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        between = (part == ",") & (depth == 1)
        outermost = (depth != state["depth"]) & (F.least(depth, state["depth"]) == 0)
        cuts = F.when(between | outermost, F.array_append(state["cuts"], state["at"])).otherwise(state["cuts"])
        return F.struct(depth.alias("depth"), (state["at"] + F.length(part)).alias("at"), cuts.alias("cuts"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(1).alias("at"), F.array().cast("array<int>").alias("cuts"))
    cuts = F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0)), start, step, lambda state: state["cuts"])
    spans = F.arrays_zip(F.slice(cuts, 1, F.size(cuts) - 1).alias("a"), F.slice(cuts, 2, F.size(cuts) - 1).alias("b"))

    def member(span: Column) -> Column:
        whole = F.substring(text, span["a"] + 1, span["b"] - span["a"] - 1)
        name = F.from_json(F.concat(F.lit("["), F.regexp_extract(whole, _JSON_STRING, 0), F.lit("]")), "array<string>")[0]
        value = F.regexp_replace(whole, rf"^\s*{_JSON_STRING}\s*:", "")
        return F.struct(name.alias("name"), F.btrim(value, F.lit(" \t\r\n")).alias("value"))

    return F.transform(spans, member)


def json_kind(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ...

    Computing it is the costly part of typing a value, so the typing functions
    below take it as an argument: project it once per value, then reuse it.
    """
    return F.schema_of_variant(value)


def is_json_number(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_JSON_NUMBER_TYPES), F.lit(False))


def is_json_integer(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_JSON_INTEGER_TYPES), F.lit(False))


def is_json_string(kind: Column) -> Column:
    return F.coalesce(kind == "STRING", F.lit(False))


def text_or_integer(doc: Column, key: str, kind: Column) -> Column:
    """A JSON string's content, or an integer JSON number's digits, however many; else NULL."""
    digits = F.get_json_object(doc[TEXT], f"$.{key}")
    return F.when(is_json_string(kind) | is_json_integer(kind), F.try_variant_get(doc[key], "$", "string")).when(
        (kind == "DOUBLE") & digits.rlike(r"^-?[0-9]+\z"), digits
    )


def json_string(value: Column, kind: Column) -> Column:
    """A JSON string's content; NULL for any other JSON type."""
    return F.when(is_json_string(kind), F.try_variant_get(value, "$", "string"))


def json_bigint(value: Column, kind: Column) -> Column:
    """An integer JSON number within BIGINT range; NULL for anything else."""
    return F.when(is_json_integer(kind), F.try_variant_get(value, "$", "bigint"))


def json_string_array(value: Column, kind: Column) -> Column:
    """A JSON array whose elements are all strings (or null), else NULL."""
    return F.when(
        kind.rlike(r"^ARRAY<(STRING|VOID)>$") | (kind == "ARRAY<>"),
        F.try_variant_get(value, "$", "array<string>"),
    )


def metric_number(value: Column, kind: Column, text: Column | None = None) -> Column:
    """A JSON number as DOUBLE, or a JSON string that is a whole decimal literal.

    Text such as ``"12.50"`` becomes 12.5; ``"n/a"``, ``"1.234,56"``,
    ``"12 USD"``, ``""`` and ``"NaN"`` become NULL, as does any other JSON type.
    ``text`` may be the value's string form, projected once beforehand.
    """
    text = F.try_variant_get(value, "$", "string") if text is None else text
    return (
        F.when(is_json_number(kind), F.try_variant_get(value, "$", "double"))
        .when(is_json_string(kind) & text.rlike(_DECIMAL_LITERAL), text.try_cast("double"))
    )


def _seconds_to_instant(seconds: Column) -> Column:
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def written_instant(text: Column) -> Column:
    """The instant that ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`` names, with no zone meaning UTC; else NULL."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def event_instant(value: Column, kind: Column, text: Column | None = None, written: Column | None = None) -> Column:
    """Interpret a JSON value as a UTC instant, independent of the session time zone.

    * a JSON number, or a string of digits only: epoch seconds (fractions kept
      to the microsecond);
    * a string that ``written_instant`` reads: that instant;
    * anything else, impossible calendar dates and instants outside years
      1-9999: NULL.

    ``text`` may be the value's string form and ``written`` its ``written_instant``,
    projected once beforehand.
    """
    text = F.try_variant_get(value, "$", "string") if text is None else text
    written = written_instant(text) if written is None else written
    numeric_seconds = F.try_variant_get(value, "$", "decimal(38,6)")
    digit_seconds = text.try_cast("decimal(38,6)")
    in_range = F.unix_micros(written).between(F.lit(MIN_EPOCH_MICROS), F.lit(MAX_EPOCH_MICROS))
    return (
        F.when(is_json_string(kind) & in_range, written)
        .when(is_json_number(kind), _seconds_to_instant(numeric_seconds))
        .when(is_json_string(kind) & text.rlike(_DIGITS), _seconds_to_instant(digit_seconds))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
