"""Removing lines that repeat an earlier line of the corpus, word for word or with one word edited.

Equal lines are found by their hashes.  For lines one edit apart (a word replaced,
added or left out), every variant of a line with a hole in place of one word, or
between two words, is a hashed key.  Lines that share a key differ in nothing but
the hole, so all lines of a key are one edit apart from each other.  Each line is
compared with the earliest of its keys only, and the edit distance of the two is
verified.

Most lines have no such neighbour.  One edit leaves the first or the second half of
a line as it is, so only lines that share a half with another line get variants.
The text of lines and documents is shuffled once each; everything else is hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Below this many words, one edit changes too much of a line to call it a copy.
LEAST_WORDS = 5
#: A prime; sums of hashes stay below it and so never overflow.
PRIME = 2305843009213693951
#: Keys are also sorted into so many slots, which bounds what is broadcast to skip rows without a partner.
SLOTS = 1 << 20


def _words(line: str) -> Column:
    return F.filter(F.split(line, r"[ \t-\r]+"), lambda word: word != "")


def _halves() -> Column:
    """Hashes of the first and last words of a line, up to half of it and half of a line one word shorter."""
    return F.expr(
        """array_distinct(flatten(transform(array(size(words) div 2, (size(words) - 1) div 2), h -> array(
             xxhash64('first', h, slice(words, 1, h)), xxhash64('last', h, slice(words, size(words) - h + 1, h))))))"""
    )


def _let(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _running(values: Column) -> Column:
    """Sums of the values up to each place, in as many passes as the length has binary digits."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), lambda i: F.pow(F.lit(2), i).cast("int"))

    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: (x + F.coalesce(F.get(sums, i - step), F.lit(0).cast("bigint"))) % PRIME)

    return F.aggregate(steps, values, add)


def _holed(words: Column) -> Column:
    """One key per line and hole, from the words before and after the hole in their order.

    The hole takes the place of a word, or stands between two words.  Words before it are
    hashed with their distance from the start of the line, words after it with that from
    the end, so that a word more or less in the hole changes neither.
    """
    n = F.size(words)

    def hashed(side: str, place: Column, word: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(side), place, word), F.lit(PRIME))

    def keys(after: Column, before: Column) -> Column:
        """``after``: hashes from the end; ``before``: what the sum of those gains when the words up to a place count from the start."""
        whole = F.aggregate(after, F.lit(0).cast("bigint"), lambda a, x: (a + x) % PRIME)

        def key(size: Column, i: Column, rest: Column) -> Column:
            return F.xxhash64(size, i, F.pmod(rest, F.lit(PRIME)))

        def with_whole(total: Column) -> Column:
            def gained(i: Column) -> Column:
                return F.coalesce(F.get(before, i - 1), F.lit(0).cast("bigint"))

            replaced = F.transform(F.sequence(F.lit(0), n - 1), lambda i: key(n, i, total + gained(i) - F.get(after, i)))
            between = F.transform(F.sequence(F.lit(0), n), lambda i: key(n + 1, i, total + gained(i)))
            return F.concat(replaced, between)

        return _let(whole, with_whole)

    def with_after(after: Column) -> Column:
        gains = F.transform(words, lambda word, i: F.pmod(hashed("before", i, word) - F.get(after, i), F.lit(PRIME)))
        return _let(gains, lambda found: _let(_running(found), lambda before: keys(after, before)))

    return _let(F.transform(words, lambda word, i: hashed("after", n - i, word)), with_after)


def one_edit_apart(left: Column, right: Column) -> Column:
    """Whether two arrays of words are equal but for one word replaced, added or left out."""
    longest = F.greatest(F.size(left), F.size(right))

    def alike(a: Column, b: Column) -> Column:
        """How many words both begin with."""
        same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, longest)

    return alike(left, right) + alike(F.reverse(left), F.reverse(right)) >= longest - 1


def _in_slots(rows: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be in ``partners``.

    Slots of the keys go to every task first, at most ``SLOTS`` numbers however large
    ``partners`` is, so that most rows without a partner are never shuffled.
    """
    slot = F.pmod(F.col(key), F.lit(SLOTS))
    slots = F.broadcast(partners.select(slot.alias("slot")).distinct())
    return rows.join(slots, slot == F.col("slot"), "left_semi")


def _with_partner(rows: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``partners``."""
    return _in_slots(rows, partners, key).join(partners.select(key), key, "left_semi")


def _near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes (``line_id``) of lines one edit apart from an earlier line."""
    halves = firsts.select("line_id", F.explode("halves").alias("half"))
    shared = stored(
        halves.groupBy("half").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low <> high").select("half"),
        "line-halves",
    )
    candidates = stored(_with_partner(halves, shared, "half").select("line_id").distinct(), "line-candidates")
    # One text per line is left before any text is shuffled, so a frequent line costs a row per task.
    texts = _in_slots(lines.select("line_id", "line"), candidates, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = stored(
        texts.join(candidates, "line_id", "left_semi").join(firsts.select("line_id", "place"), "line_id").select("line_id", "place", _words("line").alias("words")),
        "line-texts",
    )
    variants = texts.select("line_id", "place", F.explode(_holed(F.col("words"))).alias("key"))
    earliest = stored(
        variants.groupBy("key")
        .agg(F.min(F.struct("place", "line_id")).alias("earliest"), F.max("line_id").alias("high"), F.min("line_id").alias("low"))
        .where("low <> high")
        .select("key", "earliest"),
        "line-variants",
    )
    pairs = (
        _with_partner(variants, earliest, "key")
        .join(earliest, "key")
        .where("earliest.place < place")
        .groupBy("line_id")
        .agg(F.min("earliest").alias("earliest"))
        .select("line_id", F.col("earliest.line_id").alias("earlier_id"))
    )
    earlier = texts.select(F.col("line_id").alias("earlier_id"), F.col("words").alias("earlier_words"))
    return (
        pairs.join(texts.select("line_id", "words"), "line_id")
        .join(earlier, "earlier_id")
        .where(one_edit_apart(F.col("words"), F.col("earlier_words")))
        .select("line_id")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from every text the lines that occurred earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``.  Lines come in the order of ``doc_id`` (null first) and
    then of the text; a line goes if an earlier one is equal, or one word edit apart
    where both have at least five words.  Blank lines stay.

    Returns one row per row with all columns of ``docs``, ``text`` without those lines, and two
    new columns (which replace any of the same names): ``n_lines``, lines with a word
    before, and ``n_removed``.  A null text stays null and has no lines.  Rows equal in id
    and text count as one document and lose the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    text_id = F.xxhash64("text")
    lines = (
        docs.select("doc_id", text_id.alias("text_id"), "text")  # hashed here, or every line would carry its whole text
        .select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"[^ \t-\r]"))
        .withColumn("line_id", F.xxhash64("line"))
        .withColumn("place", F.struct("doc_id", "text_id", "at"))
    )
    words = lines.withColumn("words", _words("line"))
    halves = F.when(F.size("words") >= LEAST_WORDS, _halves())
    firsts = stored(
        words.select("line_id", "place", halves.alias("halves"))
        .groupBy("line_id")
        .agg(F.min(F.struct("place", "halves")).alias("first"), F.count("*").alias("times"))
        .select("line_id", "first.place", "first.halves", "times"),
        "lines",
    )
    near = stored(_near_repeats(lines, firsts), "line-repeats").withColumn("near", F.lit(True))
    repeated = stored(
        firsts.select("line_id", F.col("place").alias("first"), "times")
        .join(near, "line_id", "left")
        .where("times > 1 OR near")
        .select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")),
        "line-repeated",
    )
    removed = (
        lines.select("line_id", "place")
        .join(repeated, "line_id")
        .where("near OR place <> first")
        .groupBy(F.col("place.doc_id").alias("of_doc"), F.col("place.text_id").alias("of_text"))
        .agg(F.collect_set("place.at").alias("removed"))
    )

    def left(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed"))
        return F.array_join(F.transform(kept, lambda at: F.get(all_lines, at)), "\n")

    text = F.when(F.col("removed").isNull(), docs.text).otherwise(_let(F.split("text", "\n"), left))
    counted = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    return (
        docs.join(removed, docs.doc_id.eqNullSafe(F.col("of_doc")) & (text_id == F.col("of_text")), "left")
        .select(
            *(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
            F.greatest(F.coalesce(counted, F.lit(0)), F.lit(0)).alias("n_lines"),
            F.greatest(F.coalesce(F.size("removed"), F.lit(0)), F.lit(0)).alias("n_removed"),
        )
    )
