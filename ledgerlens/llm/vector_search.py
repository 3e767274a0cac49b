"""Exact search for the highest inner products, with two cover trees.

Data and queries are dealt into blocks of bounded size, and every pair of blocks
is one group.  There, both sides are indexed by a cover tree: a node's points lie
within its radius of its centre, and its children's centres are farther apart than
half that radius.  Walking both trees together, a pair of nodes is skipped when the
highest product that their centres and radii allow is below the worst of the best
scores found so far for any query of the node.  Coordinates are whole numbers, so
scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

LEAF = 64
LOWEST = np.iinfo(np.int64).min
#: Below any key of whole numbers without a bound; doubles and their products stay far below 2^4096.
UNBOUNDED_LOWEST = -(1 << 4096)
as_whole_numbers = np.frompyfunc(int, 1, 1)


@dataclass
class Node:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Index ``points`` by nested covers.

    A node stays a leaf when it is small, when all its points are equal, or when
    they are so far apart that a cover would need a centre for every few of them.
    """
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    centre = own[0]
    distances = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(members, centre, float(distances.max()))
    if len(members) <= LEAF or node.radius == 0:
        return node
    left, groups = np.arange(len(members)), []
    while len(left):
        if len(groups) > len(members) // 16 + 2:
            return node
        near = ((own[left] - own[left[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        groups.append(members[left[near]])
        left = left[~near]
    if len(groups) > 1:
        node.children = [cover_tree(points, group) for group in groups]
    return node


class BestScores:
    """The ``k`` best candidates of each query, as keys of score and position, so that no two are equal.

    Where the lengths of the vectors allow products that doubles or 64-bit keys can't hold
    exactly, Python's whole numbers take their place.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids = queries, query_ids, data, data_ids
        self.base = len(data) + 1  # data come by rising id: an earlier position wins a tie
        longest = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        self.bounded = bool(longest < 2**53 and longest * self.base < 2**62)
        self.lowest = LOWEST if self.bounded else UNBOUNDED_LOWEST
        self.factors = (queries, data) if self.bounded else (as_whole_numbers(queries), as_whole_numbers(data))
        self.best = np.full((len(queries), k), self.lowest, np.int64 if self.bounded else object)

    def worst(self, node: Node) -> float:
        lowest = self.best[node.members].min()
        return -math.inf if lowest == self.lowest else lowest // self.base

    def compare(self, some: np.ndarray, others: np.ndarray) -> None:
        scores = (self.factors[0][some] @ self.factors[1][others].T).astype(self.best.dtype)
        keys = scores * self.base + (self.base - 1 - others).astype(self.best.dtype)
        keys[self.query_ids[some][:, None] == self.data_ids[others]] = self.lowest
        k = self.best.shape[1]
        both = np.concatenate([self.best[some], keys], axis=1)
        self.best[some] = np.partition(both, -k, axis=1)[:, -k:]

    def search(self, one: Node, other: Node) -> None:
        if self.most(one, other) < self.worst(one):
            return
        if not one.children and not other.children:
            self.compare(one.members, other.members)
            return
        if other.children and (not one.children or other.radius >= one.radius):
            pairs = [(one, child) for child in other.children]
        else:
            pairs = [(child, other) for child in one.children]
        for pair in sorted(pairs, key=lambda p: -self.most(*p)):
            self.search(*pair)

    @staticmethod
    def most(one: Node, other: Node) -> float:
        """The highest product that two points of the nodes can have."""
        lengths = np.linalg.norm(one.centre) * other.radius + np.linalg.norm(other.centre) * one.radius
        bound = float(one.centre @ other.centre + lengths + one.radius * other.radius)
        return bound + 1e-3 + 1e-9 * float(np.linalg.norm(one.centre) * np.linalg.norm(other.centre) + lengths)  # for rounding


def search_blocks(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of the best ``k`` rows of ``data`` for each query, by vectors of the same length."""
    data = data.sort_values("vec_id")
    for size, asked in queries.groupby(queries["vector"].str.len()):
        given = data[data["vector"].str.len() == size]
        if given.empty:
            continue
        points, wanted = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (given, asked))
        ids, query_ids = given["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        found = BestScores(wanted, query_ids, points, ids, k)
        found.search(cover_tree(wanted), cover_tree(points))
        rows, columns = np.nonzero(found.best != found.lowest)
        keys = found.best[rows, columns]
        yield from zip(query_ids[rows], ids[(found.base - 1 - keys % found.base).astype(np.int64)], keys // found.base)


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, k: int = 5, data_rows: int = 8192, query_rows: int = 2048
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` (BIGINT) and ``vector`` (an array of whole numbers as DOUBLE);
    other columns are ignored.  Rows with a null id or vector, or with a null or non-finite
    coordinate, take no part; of rows that repeat an id, the one with the smallest vector
    does.  A row is no candidate for the query with its own id.  Vectors of different
    lengths are not compared.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    of equal scores, the smaller id comes first.  Scores are exact; one that exceeds a BIGINT is an error.
    """
    data, asked = stored(_usable(vectors), "vectors"), stored(_usable(queries), "vector-queries")
    data_blocks, query_blocks = (max(1, -(-t.count() // n)) for t, n in ((data, data_rows), (asked, query_rows)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return rows.select("*", mine.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search_blocks(queries, data, k), columns=["query_id", "vec_id", "score"], dtype="int64")

    pairs = dealt(asked, "query_block", query_blocks, "data_block", data_blocks).groupBy("data_block", "query_block")
    found = pairs.cogroup(
        dealt(data, "data_block", data_blocks, "query_block", query_blocks).groupBy("data_block", "query_block")
    ).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    finite = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    return rows.where(finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))
