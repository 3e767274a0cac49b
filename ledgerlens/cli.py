"""Command line for the scheduled jobs, for use with ``spark-submit`` or ``python -m ledgerlens``.

    python -m ledgerlens daily    --lines L --lake DIR --date 2025-02-18 [--rules R] [--system all] [--run-ts T]
    python -m ledgerlens backfill --lines L --lake DIR --first D1 --last D2 [--rules R] [--system all]
    python -m ledgerlens alerts   --envelopes E --subscriptions S --out DIR
    python -m ledgerlens report   --lake DIR --date 2025-02-18

``--lines`` is a Parquet table of landed lines (``seq, ingest_date, file_name,
line_no, line``); ``--landed`` in its place names a folder of JSON-lines files
in ``event_date=<day>`` folders.  ``--rules`` a rule catalogue table, whose ``default`` set
is used unless ``--rule-set`` names another; without it the built-in rules
apply.  Any failure exits non-zero after Spark has logged it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.operators import reports
from ledgerlens.operators import rules as rule_ops
from ledgerlens.plans import ingest
from ledgerlens.plans.handler import AlertTables, handle_alerts
from ledgerlens.plans.ingest import LakePaths
from ledgerlens.sources import lake, raw


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Metric quality jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    def landing(sub: argparse.ArgumentParser) -> None:
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--lines", help="Parquet table of landed lines")
        source.add_argument("--landed", help="folder of landed JSON-lines files, in event_date=<day> folders")
        sub.add_argument("--lake", required=True, help="root folder of the lake tables")
        sub.add_argument("--rules", help="rule catalogue table (Parquet)")
        sub.add_argument("--rule-set", default="default", help="rule set to use from the catalogue")
        sub.add_argument("--system", default="all", help="source system to process, or 'all'")
        sub.add_argument("--run-ts", help="run instant (ISO-8601); now by default")
        sub.add_argument("--catalog-table", help="registered silver table to add the run's partitions to")

    daily = jobs.add_parser("daily", help="run the daily job for one ingest day")
    landing(daily)
    daily.add_argument("--date", required=True, help="ingest day, yyyy-mm-dd")

    backfill = jobs.add_parser("backfill", help="run the daily job over a range of ingest days, as one job")
    landing(backfill)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)

    alerts = jobs.add_parser("alerts", help="run the alert consumer over delivery batches")
    alerts.add_argument("--envelopes", required=True)
    alerts.add_argument("--subscriptions", required=True)
    alerts.add_argument("--out", required=True)

    report = jobs.add_parser("report", help="print the health and divergence reports of one event day")
    report.add_argument("--lake", required=True)
    report.add_argument("--date", required=True)
    return parser


def _rules(spark: SparkSession, args: argparse.Namespace) -> list[rule_ops.Rule] | None:
    if not args.rules:
        return None
    return rule_ops.rules_from_table(spark.read.parquet(args.rules), args.rule_set)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    if args.job in ("daily", "backfill"):
        days = ingest.day_range(args.date, args.date) if args.job == "daily" else ingest.day_range(args.first, args.last)
        lines = raw.read_landed_files(spark, args.landed, days) if args.landed else raw.read_lines(spark, args.lines)
        paths = LakePaths(args.lake.rstrip("/"))
        if args.job == "daily":
            written = ingest.daily_ingest(
                lines, args.date, paths, _rules(spark, args), args.system, args.run_ts, args.catalog_table
            )
        else:
            written = ingest.backfill_days(
                lines, args.first, args.last, paths, _rules(spark, args), args.system, args.run_ts, args.catalog_table
            )
        print(f"silver rows written: {written.count()}")
    elif args.job == "alerts":
        out = AlertTables(args.out.rstrip("/"))
        handle_alerts(spark.read.parquet(args.envelopes), spark.read.parquet(args.subscriptions), out)
        print(f"alerts handled: {out.read_history(spark).count()}")
    else:
        silver = lake.read_silver(spark, LakePaths(args.lake.rstrip("/")).silver)
        reports.daily_health(silver, args.date).show(truncate=False)
        averages = reports.daily_averages(silver, args.date)
        reports.divergence(reports.system_pairs(averages)).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
