"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``; rows with a null or with
    two equal nodes are ignored.  Returns ``node`` and ``component``, one row per
    node that has a link (none for an empty table).

    Each round points every node's larger neighbours at its smallest neighbour,
    then its smaller ones, until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the longest chain.
    Minima are taken apart from the join that hands them out, so that a node
    with very many links is combined before the shuffle and split in the join.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = (
            both.join(_smallest(both), "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        )
        larger = stored(larger.distinct(), "links")
        low = _smallest(larger)
        smaller = larger.join(low, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = stored(low.select("node", F.col("low").alias("near")).unionByName(smaller).distinct(), "links")
    centres = edges.select(F.col("near").alias("node")).distinct()
    return edges.select("node", F.col("near").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return stored(edges.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("low")), "links")


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links; one row, whatever their number."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
