"""Small corpora for the tests; every text, name and credential here is made up."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string, size string, component string, print string, place string, line_id string, lot string, score string"
WORDS = ["amber", "boat", "cedar", "drum", "ember", "fern", "gate", "harbour", "iris", "jetty", "kiln", "lark", "moss", "north", "oak", "pond"]


def sentence(seed: int, words: int = 12) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(words))


def odd_texts() -> list[tuple]:
    """(doc_id, text, source) with nulls, empty and very long texts, ties and repeated rows."""
    long_text = "\n".join(sentence(i % 700) for i in range(4_000))
    return [
        (1, sentence(1, 60), "news"),
        (2, None, "news"),
        (3, "", None),
        (4, " \t\n\x0b ", "web"),
        (5, sentence(1, 60), "news"),
        (5, sentence(1, 60), "news"),
        (None, sentence(1, 60), None),
        (None, None, None),
        (7, "one", "web"),
        (8, "Été «ça» ÀÉ\u00a0x \u2028 İß Σας 😀😀 #$% <a> | &", "web"),
        (9, long_text, "books"),
        (10, "\n".join([sentence(3), sentence(4), sentence(3)]), "books"),
        (11, sentence(5, 30) + "\n\n" + sentence(3), "web"),
        (-4, sentence(6, 80), "web"),
    ]


def documents(spark, texts: list[tuple]):
    """A ``documents`` table whose further columns have names that an operator may use itself."""
    rows = [(i, t, "xx", s, None if t is None else len(t), *["kept"] * 8) for i, t, s in texts]
    return spark.createDataFrame(rows, COLUMNS)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
