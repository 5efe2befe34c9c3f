"""Exact search for the largest inner products, with ball trees.

Vectors are dealt by a hash to shards of bounded size, and each shard holds its
vectors in a ball tree: every node knows a centre and a radius that enclose its
vectors, so ``q.centre + |q| * radius`` is the most that any of them can score
with a query ``q``. A search goes down the tree, drops the nodes that cannot
reach the query's current worst result, and compares the rest in full, highest
bound first, so that the worst result rises early.

That score is shared: all queries search the first shard before the others and
take their worst result along, and a task that goes through several shards
carries it from one to the next. Queries travel in blocks, so a pair of a query
and a vector never becomes a row unless it may be among the results.

Of equal vectors, only the smallest ids can be results, and only those are
searched; a vector that very many rows share costs no more than any other.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reccraft.llm.vectors import is_complete, stacked
from reccraft.session import checkpoint

LEAF = 128
BLOCK_BYTES = 4 << 20

_FOUND = "query long, id long, score double"
_PACKED = "number int, data binary"
_NO_ID = np.iinfo(np.int64).max


@dataclass
class BallTree:
    """A balanced tree over the rows of ``vectors``: level by level the nodes'
    centres and radii, and the rows at which the leaves begin and end."""

    ids: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray
    centres: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def over(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> BallTree:
        order, edges = np.arange(len(ids)), np.array([0, len(ids)])
        centres, radii = [], []
        while True:
            parts = [vectors[order[a:b]] for a, b in zip(edges[:-1], edges[1:])]
            centres.append(np.stack([p.mean(axis=0) for p in parts]))
            radii.append(np.array([np.sqrt(((p - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres[-1])]))
            if np.diff(edges).max() <= leaf:
                return cls(ids[order], vectors[order], edges, centres, radii)
            for i, part in enumerate(parts):
                # Halve a node across the line between two of its outermost vectors.
                one = part[((part - centres[-1][i]) ** 2).sum(axis=1).argmax()]
                other = part[((part - one) ** 2).sum(axis=1).argmax()]
                a, b = edges[i], edges[i + 1]
                order[a:b] = order[a:b][np.argsort(part @ (other - one), kind="stable")]
            edges = np.unique(np.r_[edges, (edges[:-1] + edges[1:]) // 2])


@dataclass
class Results:
    """The best ``count`` vectors of each query so far, and what a further one
    has to score: ``least`` starts as the worst of an earlier search's results."""

    queries: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    count: int

    def __post_init__(self):
        self.ids = np.full((len(self.queries), self.count), _NO_ID)
        self.scores = np.full(self.ids.shape, -np.inf)
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(query)
        query = np.r_[query, np.repeat(touched, self.count)]
        ids, scores = np.r_[ids, self.ids[touched].ravel()], np.r_[scores, self.scores[touched].ravel()]
        order = np.lexsort((ids, -scores, query))
        begin = np.searchsorted(query[order], touched)
        best = order[begin[:, None] + np.arange(self.count)]
        self.ids[touched], self.scores[touched] = ids[best], scores[best]
        self.least = np.maximum(self.least, self.scores[:, -1])

    def search(self, tree: BallTree) -> None:
        """Go through one tree, for all queries together."""
        open_ = np.ones((len(self.queries), 1), bool)
        for centres, radii in zip(tree.centres, tree.radii):
            most = self.vectors @ centres.T + np.outer(self.lengths, radii)
            # Rounding must not close a node whose best vector ties with the worst result.
            most += 1e-9 * (1 + np.outer(self.lengths, np.sqrt((centres**2).sum(axis=1)) + radii))
            if open_.shape[1] < len(radii):
                open_ = np.repeat(open_, 2, axis=1)
            open_ = open_ & (most >= self.least[:, None])
        most[~open_] = -np.inf
        order = np.argsort(-most, axis=1, kind="stable")
        at, step = 0, 1
        while at < order.shape[1]:
            turn = order[:, at:at + step]
            query, place = np.nonzero(np.take_along_axis(most, turn, axis=1) >= np.maximum(self.least, -1e300)[:, None])
            if not len(query):
                return
            self._compare(tree, query, turn[query, place])
            at, step = at + step, step * 2

    def _compare(self, tree: BallTree, query: np.ndarray, leaf: np.ndarray) -> None:
        order = np.argsort(leaf, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            rows = slice(tree.edges[leaf[part[0]]], tree.edges[leaf[part[0]] + 1])
            asking, ids = query[part], tree.ids[rows]
            scores = self.vectors[asking] @ tree.vectors[rows].T
            near, at = np.nonzero((scores >= self.least[asking, None]) & (ids != self.queries[asking, None]))
            found.append((asking[near], ids[at], scores[near, at]))
        self.add(*map(np.concatenate, zip(*found)))


def _packed(rows: DataFrame, number: Column, pack, width: int) -> DataFrame:
    """One row for each ``number``: what ``pack`` makes of its ids, vectors and ``least``."""
    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        data = pack(part["id"].to_numpy(), stacked(part["vector"], width), part["least"].to_numpy(float))
        return pd.DataFrame({"number": part["number"].iloc[:1], "data": [pickle.dumps(data)]})

    return rows.select(number.cast("int").alias("number"), "id", "vector", "least").groupBy("number").applyInPandas(packed, _PACKED)


def _search(trees: DataFrame, asked: DataFrame, count: int, blocks: int, lanes: int) -> DataFrame:
    """(query, id, score): every block of queries against every tree.

    The trees are spread over ``lanes``; a task holds one block of queries and
    takes the trees of its lane one after the other.
    """
    queries = asked.select(F.col("number").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
                           F.lit(-1).alias("shard"), "data")
    shards = trees.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          (F.col("number") % lanes).alias("lane"), F.col("number").alias("shard"), "data")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = None
        for batch in batches:
            for shard, data in zip(batch["shard"], batch["data"]):
                if shard >= 0:
                    results.search(BallTree(**pickle.loads(data)))
                    continue
                if results is not None:
                    yield _rows(results)
                results = Results(*pickle.loads(data), count)
        if results is not None:
            yield _rows(results)

    place = ["block", "lane"]
    dealt = queries.unionAll(shards).repartition(blocks * lanes, *place).sortWithinPartitions(*place, "shard")
    return dealt.select("shard", "data").mapInPandas(search, _FOUND)


def _rows(results: Results) -> pd.DataFrame:
    query, place = np.nonzero(results.ids != _NO_ID)
    return pd.DataFrame({"query": results.queries[query], "id": results.ids[query, place], "score": results.scores[query, place]})


def largest_inner_products(vectors: DataFrame, is_query: Column, count: int = 5, key: str = "vec_id",
                           vector: str = "embedding", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(query_id, rank, id, score): for every row that ``is_query`` holds for,
    the ``count`` other rows with the largest inner product.

    The results are exact: scores are computed in doubles (so whole numbers
    below 2^53 stay whole), ties go to smaller ids, and fewer rows come back
    only if there are fewer. Rows without a key and vectors that are null or
    hold null or non-finite entries take no part; zero vectors do. A shorter
    vector counts as one with zeros at its end. Of rows that share a key, the
    one with the greatest vector counts.
    """
    spark = vectors.sparkSession
    rows = checkpoint(
        vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
        .filter(F.col("id").isNotNull() & is_complete(F.col("vector")))
        .groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("least", F.lit(float("-inf"))))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    if not size["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")

    width, per_block = max(1, size["width"]), max(1, block_bytes // (8 * max(1, size["width"])))
    # As many lanes as keep the cluster busy, however many shards there are.
    lanes = 2 * spark.sparkContext.defaultParallelism
    shards, blocks = max(lanes, math.ceil(size["rows"] / per_block)), math.ceil(size["queries"] / per_block)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    held = rows.withColumn("copy", copy).filter(F.col("copy") <= count + 1)
    trees = checkpoint(_packed(held, F.pmod(F.xxhash64("id"), F.lit(shards)), lambda ids, v, _: vars(BallTree.over(ids, v)), width))
    queries = rows.filter("asks")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))

    def ask(asked: DataFrame) -> DataFrame:
        return _packed(asked, block, lambda ids, v, least: (ids, v, least), width)

    first = checkpoint(_search(trees.filter("number = 0"), ask(queries), count, blocks, 1))
    worst = first.groupBy("query").agg(F.when(F.count(F.lit(1)) == count, F.min("score")).alias("worst"))
    informed = queries.join(worst.withColumnRenamed("query", "id"), "id", "left").withColumn("least", F.coalesce("worst", "least"))
    rest = _search(trees.filter("number > 0"), ask(informed), count, blocks, lanes)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (first.unionAll(rest).withColumn("rank", rank).filter(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", "id", "score"))
