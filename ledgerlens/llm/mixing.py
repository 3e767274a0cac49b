"""Mixing the sources of a corpus to target weights by Pareto order sampling.

A document's size is its number of words.  The sources, in code point order with
null last, have weights 1, 2, 3, 1, 2, 3 and so on, and share the size of the whole
corpus by weight.  No target exceeds three times what its source holds; the excess
goes to the other sources by weight.

Every document is taken as many whole times as its source's target holds the
source.  The rest of the target goes to a sample of unequal chances.  Documents are
ranked by their random odds divided by their inclusion odds, and the first ones are
taken once more, until their sizes fill the rest; one further document that fits
the last gap best closes it.  Inclusion odds grow with a document's size, from a
quarter to four times those of one of ``USUAL_WORDS``; where the sample ends scales
the odds of a whole source, so they need no further factor.

No source is ever sorted as a whole.  Its documents fall into buckets of about a
thousand by their rank; sums per bucket show where the target is reached,
and only that bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

MOST_COPIES = 3
BUCKET_ROWS = 1000
USUAL_WORDS = 400
MOST_ODDS = 4.0


def _words() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("bigint")


def inclusion_odds(size: Column) -> Column:
    """How much likelier a document is taken than a usual one, as odds."""
    return F.greatest(F.lit(1 / MOST_ODDS), F.least(F.lit(MOST_ODDS), size / USUAL_WORDS))


def _lot(seed: int) -> Column:
    """A document's rank between 0 and 1, which depends on its id and text only.

    The rank is the quotient q of random and inclusion odds, as q / (1 + q).
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(2**53)
    return chance / (chance + (1 - chance) * inclusion_odds(_words()))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source (columns ``source``, ``size``): ``source_size``, ``target`` and the number of ``documents``."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # From here on there is one row per source.  Sources that reach their limit are
    # those that hold least for their weight; the others share what is left.
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = Window.partitionBy()
    full = F.sum(MOST_COPIES * F.col("source_size")).over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(full, F.lit(0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    enough = F.col("level") * F.col("weight") <= MOST_COPIES * F.col("source_size")
    return (
        sources.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("level", level)
        .withColumn("shared", F.min(F.when(enough, F.struct(F.col("source_size") / F.col("weight"), "place", "level"))).over(everything))
        .withColumn("target", F.least(F.col("shared.level") * F.col("weight"), MOST_COPIES * F.col("source_size").cast("double")))
        .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "documents")
    )


def _plans(sizes: DataFrame) -> DataFrame:
    """Per source: whole copies, and the lots of the documents that are taken once more."""
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = stored(
        source_targets(sizes)
        .withColumn("whole", F.floor(share).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.col("documents") / BUCKET_ROWS)),
        "mix-targets",
    )
    drawn = _with_source(sizes, targets).withColumn("bucket", F.floor(F.col("lot") * F.col("buckets")))
    so_far = Window.partitionBy("source").orderBy("bucket")
    crossed = (
        drawn.groupBy("source", "rest", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(so_far))
        .where("through >= rest")
        .groupBy("source")
        .agg(F.min(F.struct("bucket", (F.col("through") - F.col("words")).alias("before"))).alias("last"))
    )
    ranked = Window.partitionBy("source").orderBy("lot", "doc_id", "size")
    of_source = Window.partitionBy("source")
    last = (
        _with_source(drawn.where("rest > 0"), crossed)
        .where("bucket = last.bucket")
        .withColumn("through", F.col("last.before") + F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("taken", F.col("through") <= F.col("rest"))
        .withColumn("gap", F.col("rest") - F.coalesce(F.max(F.when(F.col("taken"), F.col("through"))).over(of_source), "last.before"))
    )
    misses = F.abs(F.col("gap") - F.col("size"))
    cuts = last.groupBy("source").agg(
        F.max(F.when(F.col("taken"), F.col("lot"))).alias("up_to"),
        F.min(F.col("last.bucket") / F.col("buckets")).alias("bucket_start"),
        F.min(F.when(~F.col("taken") & (misses < F.col("gap")), F.struct(misses, "lot"))).alias("closing"),
    )
    cuts = cuts.select("source", F.coalesce("up_to", "bucket_start").alias("up_to"), F.col("closing.lot").alias("closing"))
    return stored(
        _with_source(targets, cuts, "left").select("source", "source_size", "target", "whole", "up_to", "closing"), "mix-plans"
    )


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table that has one row per source; null is a source too."""
    named = sources.withColumnRenamed("source", "named")
    return rows.join(named, F.col("source").eqNullSafe(F.col("named")), how).drop("named")


def _copies() -> Column:
    again = (F.col("lot") <= F.col("up_to")) | F.col("lot").eqNullSafe(F.col("closing"))
    return F.col("whole") + F.when(again, 1).otherwise(0)


def mix_sizes(docs: DataFrame, seed: int = 11) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns one
    row per row: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``
    (words, repeats counted).  A null text has no words.  Rows with equal id and text
    are taken equally often.  The same documents always give the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", _words().alias("size"), _lot(seed).alias("lot")), "mix-sizes")
    return _with_source(sizes, _plans(sizes)).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).cast("bigint").alias("taken")
    )


def mix(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with the columns of ``docs``.

    Documents without words are kept once where their source is taken whole at least once.
    """
    sizes = stored(docs.select("doc_id", "source", _words().alias("size"), _lot(seed).alias("lot")), "mix-sizes")
    plans = _plans(sizes).select(*(F.col(c).alias(f"mix_{c}") for c in ("source", "whole", "up_to", "closing")))
    lot = _lot(seed)
    again = (lot <= F.col("mix_up_to")) | lot.eqNullSafe(F.col("mix_closing"))
    copies = F.col("mix_whole") + F.when(again, 1).otherwise(0)
    planned = docs.join(plans, docs.source.eqNullSafe(plans.mix_source))
    return planned.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), copies)).alias("mix_copy")).drop("mix_copy")
