"""The highest inner products against a comparison with all rows."""

import numpy as np
from corpus_rows import rows_of

from ledgerlens.llm.vector_search import nearest_by_product


def plain(rows, queries, k):
    found = []
    for query, asked in queries:
        scores = sorted((-int(np.dot(asked, v)), i) for i, v in rows if i != query and len(v) == len(asked))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found, key=repr)


def test_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(-200, 200, (12, 8))
    vectors = [(i, (centres[i % 12] + draw.integers(-6, 7, 8)).astype(float).tolist()) for i in range(1_500)]
    vectors += [(2_000 + i, vectors[7][1]) for i in range(90)]  # many equal vectors: ties by id
    vectors += [(5_000, [1.0, 2.0]), (5_050, [3.0, 4.0]), (5_100, [0.0] * 8)]
    odd = [(None, [1.0] * 8), (6_000, None), (6_050, [None] + [1.0] * 7), (6_100, [float("nan")] + [1.0] * 7), (6_150, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in [*vectors, *odd, vectors[0]]], "vec_id bigint, vector array<double>, query_block string")
    asked = [(i, v) for i, v in vectors if i % 50 == 0]
    for sizes in ({}, {"data_rows": 300, "query_rows": 11}):
        result = nearest_by_product(table, table.where("vec_id % 50 = 0"), 5, **sizes)
        assert result.columns == ["query_id", "rank", "vec_id", "score"]
        assert rows_of(result) == plain(vectors, asked, 5)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(50, [1.0, 1.0]), (51, [2.0, 0.0])], "vec_id bigint, vector array<double>")
    assert rows_of(nearest_by_product(table, table, 5)) == [(50, 1, 51, 2), (51, 1, 50, 2)]
    assert nearest_by_product(table.limit(0), table.limit(0)).count() == 0


def test_scores_of_large_coordinates_are_exact(spark):
    draw = np.random.default_rng(4)
    for size in (100_000, 10**8):  # the products of the second kind exceed what a double holds exactly
        vectors = [(i, draw.integers(-size, size, 16).tolist()) for i in range(300)]
        vectors += [(1_000 + i, [x + (j == i) for j, x in enumerate(vectors[3][1])]) for i in range(16)]
        table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors], "vec_id bigint, vector array<double>")
        assert rows_of(nearest_by_product(table, table.where("vec_id % 50 = 0"), 5)) == plain(vectors, [(i, v) for i, v in vectors if i % 50 == 0], 5)
