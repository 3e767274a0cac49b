"""Repeated lines against a comparison of every line with all earlier ones."""

import random

from corpus_rows import documents, odd_texts, rows_of, sentence

from ledgerlens.llm.line_dedup import drop_repeated_lines


def words(line):
    return line.encode().split()


def one_edit(a, b):
    if len(a) < 5 or len(b) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts: list[tuple]) -> list[tuple]:
    """(doc_id, text left, lines, removed) for rows with distinct ids, in the order of the ids."""
    earlier: dict[str, list[bytes]] = {}
    found = []
    for doc_id, text, _ in sorted(texts, key=lambda r: r[0]):
        kept, lines, removed = [], 0, 0
        for line in [] if text is None else text.split("\n"):
            if not words(line):
                kept.append(line)
                continue
            lines += 1
            repeated = line in earlier or any(one_edit(words(line), other) for other in earlier.values())
            earlier.setdefault(line, words(line))
            removed += repeated
            kept += [] if repeated else [line]
        found.append((doc_id, None if text is None else "\n".join(kept), lines, removed))
    return sorted(found, key=repr)


def edited(line: str, draw: random.Random) -> str:
    parts = line.split(" ")
    at = draw.randrange(len(parts))
    for _ in range(draw.choice([0, 1, 1, 1, 2])):
        at = draw.randrange(len(parts))
        parts[at : at + draw.choice([0, 1])] = draw.choice([[], ["new"], ["new"]])
    return " ".join(parts)


def test_lines_go_if_an_earlier_one_is_equal_or_one_edit_away(spark):
    draw = random.Random(2)
    lines = [sentence(i, 3 + i % 9) for i in range(40)]
    texts = [(i, "\n".join(edited(draw.choice(lines), draw) for _ in range(6)), "web") for i in range(1, 60)]
    texts += [(100, None, "web"), (101, "", "web"), (102, " \n\n\t", "web"), (103, lines[8] + " \n" + lines[8], None)]
    result = drop_repeated_lines(documents(spark, texts)).select("doc_id", "text", "n_lines", "n_removed")
    assert rows_of(result) == plain(texts)


def test_a_reordered_line_does_not_hide_a_near_copy(spark):
    lines = ["| red | blue | green | 5 |", "| blue | red | green | 5 |", "| blue | red | green | 7 |"]
    texts = [(i, line, "web") for i, line in enumerate(lines)]
    result = drop_repeated_lines(documents(spark, texts)).select("doc_id", "text", "n_lines", "n_removed")
    assert rows_of(result) == plain(texts) == [(0, lines[0], 1, 0), (1, lines[1], 1, 0), (2, "", 1, 1)]


def test_odd_rows_keep_their_columns_and_number(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "'old' AS n_lines")
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.drop("n_lines").columns, "n_lines", "n_removed"]
    found = {(r.doc_id, r.text): r for r in result.collect()}
    assert result.count() == docs.count()
    # The row without an id comes first, so that all copies of its line go elsewhere.
    assert found[None, sentence(1, 60)].n_removed == 0
    assert [r.n_removed for r in result.where("doc_id = 5").collect()] == [1, 1]
    assert result.where("doc_id = 9").first().n_lines == 4_000


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
