"""ledgerlens: metric quality checks and cross-system reconciliation on Spark.

Daily JSON metric reports from several source systems are parsed strictly,
deduplicated to their latest version, validated against declarative SQL rules,
stored as a partitioned Parquet "silver" table that is safe to reprocess, and
summarised into health and divergence reports.  Rule violations become alerts,
and the alert side (parsing, history, metric points, alarms) runs as batch or
Structured Streaming jobs over the same DataFrame operators.
"""

__version__ = "0.1.0"
