"""Landed raw metric lines: reading, classifying, typing and quarantining.

A landed line is one line of a JSON-lines file in a day folder
``event_date=<day>/``.  Lines arrive either as a table of lines
(``seq, ingest_date, file_name, line_no, line``) or straight from the folders.
Each line is exactly one of:

* ``record``  - one strict RFC 8259 JSON object (after trimming white space);
* ``blank``   - empty or only white space, skipped;
* ``malformed`` - anything else, set aside in the quarantine.

Parsing is done once, JVM-side, with an explicit schema (no inference pass).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import json_values as J

LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The four fields every metric report carries, and the optional extras some add.
REPORT_KEYS = ("event_id", "source_system", "metric_value", "event_ts")
EXTRA_KEYS = ("unit", "tags", "note", "schema_version")

RECORD_COLUMNS = ("seq", "ingest_date", "file_name", *REPORT_KEYS)
QUARANTINE_COLUMNS = ("seq", "ingest_date", "file_name", "line_no", "line")

RECORD = "record"
BLANK = "blank"
MALFORMED = "malformed"


def _day_list(days: Iterable[date | str] | None) -> list[date] | None:
    if days is None:
        return None
    out = []
    for d in days:
        out.append(d if isinstance(d, date) else date.fromisoformat(str(d)))
    return sorted(set(out))


def select_days(lines: DataFrame, days: Iterable[date | str] | None = None) -> DataFrame:
    """Keep only the lines of the chosen ingest days (all days when ``None``).

    The predicate is a plain ``IN`` on ``ingest_date`` so it reaches the Parquet
    scan as a pushed filter (and prunes folders when the table is partitioned).
    """
    chosen = _day_list(days)
    if chosen is None:
        return lines
    return lines.where(F.col("ingest_date").isin(chosen))


def read_lines(spark: SparkSession, path: str, days: Iterable[date | str] | None = None) -> DataFrame:
    """Read a Parquet table of landed lines, restricted to the chosen ingest days."""
    return select_days(spark.read.schema(LINE_SCHEMA).parquet(path), days)


#: The folders of landed files, as a glob and with their day.
DAY_FOLDERS = "event_date=????-??-??"
DAY_FOLDER = r"event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def landed_days(spark: SparkSession, raw_root: str) -> list[date]:
    """The ingest days that have a folder ``event_date=<day>`` with files under ``raw_root``.

    Files are listed, not read.
    """
    files = spark.read.format("binaryFile").load(f"{raw_root.rstrip('/')}/{DAY_FOLDERS}").select("path")
    days = files.select(F.to_date(F.regexp_extract("path", DAY_FOLDER, 1)).alias("day")).where("day IS NOT NULL")
    return sorted(row.day for row in days.distinct().collect())


def _with_source(text: DataFrame) -> DataFrame:
    """Lines of text files with their file and the block that they were read in."""
    path, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return text.select(F.col("value").alias("line"), path.alias("_path"), block.alias("_block"))


def numbered_lines(text: DataFrame) -> DataFrame:
    """Landed lines with ``seq``, day, file and line number, from text with its file and block.

    ``seq`` is the line's position in the scan, which is stable for unchanged files.  A large file
    is read in several blocks; ``line_no`` is the line's place in its block plus the lines of the
    blocks before it.
    """
    rows = text.select(
        F.monotonically_increasing_id().alias("seq"),
        "_block",
        F.to_date(F.regexp_extract("_path", DAY_FOLDER, 1)).alias("ingest_date"),
        F.regexp_extract("_path", r"(event_date=[^/]+/.*)$", 1).alias("file_name"),
        "line",
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("file_name", "_block")
        .agg(F.min("seq").alias("_first"), F.count("*").alias("_lines"))
        .select("file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    )
    numbered = rows.join(F.broadcast(blocks), ["file_name", "_block"])  # so the text itself is not moved
    line_no = (F.col("_before") + F.col("seq") - F.col("_first") + 1).cast("int").alias("line_no")
    return numbered.select("seq", "ingest_date", "file_name", line_no, "line")


def read_landed_files(spark: SparkSession, raw_root: str, days: Iterable[date | str] | None = None) -> DataFrame:
    """Read JSON-lines files straight from their ``event_date=<day>`` folders (every folder by default).

    Only the chosen day folders are listed and read; one that does not exist is an error.  Lines end
    at a line feed only.
    """
    root = raw_root.rstrip("/")
    folders = [DAY_FOLDERS] if days is None else [f"event_date={day.isoformat()}" for day in _day_list(days)]
    text = spark.read.option("basePath", root).option("lineSep", "\n").text([f"{root}/{folder}" for folder in folders])
    return numbered_lines(_with_source(text))


def stream_landed_files(spark: SparkSession, raw_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the day folders as a stream, as ``numbered_lines`` takes them batch by batch.

    Every file is read once, whenever it lands and whichever day's folder it is in.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_source(reader.text(f"{raw_root.rstrip('/')}/{DAY_FOLDERS}"))


def _parsed_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines with their parsed object ``doc`` (NULL unless the line is one strict object).

    The parse is projected once as its own column, and the object is taken from
    that column, so each line is tokenized once however often ``doc`` is used.
    """
    J.accept_repeated_keys(lines)
    text = lines.select("*", J.trimmed(F.col("line")).alias("_text"))
    staged = text.select("*", J.strict_parse(F.col("_text"), keys).alias("_stage"))
    return staged.select(*lines.columns, J.accepted_object(F.col("_stage")).alias("doc"))


def classify(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``kind`` (record, blank or malformed) and the parsed object ``doc``.

    ``doc`` holds the report keys (and any requested extras) as VARIANT values;
    it is NULL for blank and malformed lines.
    """
    parsed = _parsed_lines(lines, (*REPORT_KEYS, *extra_keys))
    return parsed.withColumn(
        "kind",
        F.when(F.col("doc").isNotNull(), F.lit(RECORD))
        .when(J.is_blank(F.col("line")), F.lit(BLANK))
        .otherwise(F.lit(MALFORMED)),
    )


def of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """The landed lines of one kind.

    They are selected with a generator: a filter on ``kind`` would be pushed below
    the parse, with a copy of the parse for each of its tests.
    """
    row = F.struct(*[F.col(c) for c in lines.columns])
    chosen = F.explode(F.when(F.col("kind") == kind, F.array(row))).alias("row")
    return classify(lines).select(chosen).select("row.*")


def _kinds(doc: Column, keys) -> list[Column]:
    return [J.json_kind(doc[k]).alias(f"_kind_{k}") for k in keys]


def with_typed_fields(parsed: DataFrame, with_extras: bool = False, doc: str = "doc") -> DataFrame:
    """Add the typed report fields (and extras) of the parsed object ``doc``.

    The JSON type of each value, and the text and instant of the event time, are
    projected once and reused by every test; these helper columns are dropped
    afterwards.
    """
    keys = (*REPORT_KEYS, *(EXTRA_KEYS if with_extras else ()))
    d = F.col(doc)
    time = F.try_variant_get(d["event_ts"], "$", "string").alias("_time")
    staged = parsed.select("*", *_kinds(d, keys), time)
    staged = staged.select("*", J.written_instant(F.col("_time")).alias("_instant"))

    def kind(k: str) -> Column:
        return F.col(f"_kind_{k}")

    typed = {
        "event_id": J.text_or_integer(d, "event_id", kind("event_id")),
        "source_system": J.text_or_integer(d, "source_system", kind("source_system")),
        "metric_value": J.metric_number(d["metric_value"], kind("metric_value")),
        "event_ts": J.event_instant(d["event_ts"], kind("event_ts"), F.col("_time"), F.col("_instant")),
    }
    if with_extras:
        typed.update(
            {
                "unit": J.json_string(d["unit"], kind("unit")),
                "tags": J.json_string_array(d["tags"], kind("tags")),
                "note": J.json_string(d["note"], kind("note")),
                "schema_version": J.json_bigint(d["schema_version"], kind("schema_version")),
            }
        )
    return staged.withColumns(typed).drop(*[f"_kind_{k}" for k in keys], "_time", "_instant")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its kind and typed report fields; only malformed lines keep their text.

    Nothing else needs the text again, and it is most of what a line takes up when it is cached.
    """
    text = F.when(F.col("kind") == MALFORMED, F.col("line"))
    return with_typed_fields(classify(lines)).withColumn("line", text).select("kind", *RECORD_COLUMNS, "line_no", "line")


def records(lines: DataFrame, with_extras: bool = False) -> DataFrame:
    """Typed raw records: one row per record line, with a fixed explicit schema.

    Columns ``seq, ingest_date, file_name, event_id, source_system,
    metric_value, event_ts`` and, with ``with_extras``, ``unit, tags, note,
    schema_version``.  Malformed and blank lines are absent and never fail the
    read.
    """
    J.accept_repeated_keys(lines)
    extras = EXTRA_KEYS if with_extras else ()
    text = lines.select("seq", "ingest_date", "file_name", J.trimmed(F.col("line")).alias("_text"))
    staged = text.select("*", J.strict_parse(F.col("_text"), (*REPORT_KEYS, *extras)).alias("_stage"))
    doc = J.accepted_object(F.col("_stage"))
    # Selecting records with a generator rather than a filter keeps the parse
    # in one place: a filter on the parsed object would be pushed below the
    # projection with the parse copied into it, so each line would be parsed
    # twice (and before any exchange that spreads the scan).
    parsed = staged.select(
        "seq", "ingest_date", "file_name", F.explode(F.when(doc.isNotNull(), F.array(doc))).alias("doc")
    )
    cols = [*RECORD_COLUMNS, *extras]
    return with_typed_fields(parsed, with_extras).select(*cols)


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines, exactly as landed, with their position."""
    return of_kind(lines.select(*QUARANTINE_COLUMNS), MALFORMED)


def read_records(
    spark: SparkSession,
    path: str,
    days: Iterable[date | str] | None = None,
    with_extras: bool = False,
) -> DataFrame:
    """Typed records of the chosen ingest days of a landed-lines table."""
    return records(read_lines(spark, path, days), with_extras=with_extras)
