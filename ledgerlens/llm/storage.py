"""Intermediate tables of the corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Its rows are then computed once, and a lost executor costs no more than
    reading the files again.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
