"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are clustered into lists around centroids. A query scans the lists
nearest to it, but rarely all dimensions of their vectors: both are rotated
by a random orthogonal matrix, after which any first columns are a fair sample
of a distance. The scan goes through the columns in blocks. After each one it
drops the candidates whose distance so far, scaled up to all columns, is too
large to end below the query's threshold, by a test whose error shrinks with
the columns seen. The first threshold comes from a sample that every query is
compared with in full, later ones from the lists scanned so far.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance. How many lists to scan is measured:
``TRIALS`` queries are compared with all vectors, and enough lists are scanned
to hold ``RECALL`` of what they found.

There are about as many lists as each list has vectors. The driver clusters a
sample of bounded size; where that is too small for so many lists, Spark splits
each of its lists further by a sample of the list's own vectors.

Equal vectors are searched as one that keeps its smallest ids, which is exact.
Lists are cut into parts of at most about ``PART`` vectors and ``PART``
queries, so no task grows with the most popular list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reccraft.llm.shared import Shared
from reccraft.session import checkpoint

SAMPLE = 16384
YARDSTICK = 1024
TRIALS = 100
RECALL = 0.97
PART = 2048

# Sampled vectors for each list.
_DRAWN = 16
# Distances that a task holds at once.
_CELLS = 1 << 22
_COLUMNS = 16
_DOUBT = 2.1
_FOUND = "query long, id long, score double"


@dataclass
class Index:
    """What routing and scanning need. All but the centroids are bounded by the
    sample; their number is the square root of the number of vectors."""
    longest: float
    rotation: np.ndarray
    centroids: np.ndarray
    yardstick_ids: np.ndarray
    yardstick: np.ndarray

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the coordinate that makes them equally long, rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest]) @ self.rotation

    def nearest_lists(self, lifted: np.ndarray, count: int) -> np.ndarray:
        parts = np.array_split(lifted, len(lifted) * len(self.centroids) // _CELLS + 1)
        return np.concatenate([np.argsort(_distances(part, self.centroids), axis=1, kind="stable")[:, :count] for part in parts])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each query's ``count`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, queries))
    first = np.flatnonzero(np.r_[True, np.diff(queries[order]) != 0]) if len(order) else np.empty(0, int)
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[place < count]


def _compare(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """(query number, id, score) of the best by comparing everything."""
    scores = queries @ vectors.T
    keep = min(count, len(ids))
    # All that tie with the last one kept are ranked, so that ties go by id.
    least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
    number, at = np.nonzero(scores >= least[:, None])
    best = _best(number, ids[at], scores[number, at], count)
    return number[best], ids[at][best], scores[number, at][best]


def scan(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that no test dropped, for rotated vectors and
    squared distances ``limits``."""
    width = vectors.shape[1]
    seen = min(_COLUMNS, width)
    so_far = _distances(queries[:, :seen], vectors[:, :seen])
    query, vector = np.nonzero(so_far <= (limits * seen / width * (1 + _DOUBT / np.sqrt(seen)) ** 2)[:, None])
    so_far = so_far[query, vector]
    while seen < width:
        block = slice(seen, seen + _COLUMNS)
        seen = min(seen + _COLUMNS, width)
        so_far = so_far + ((queries[query, block] - vectors[vector, block]) ** 2).sum(axis=1)
        slack = 1 + (_DOUBT / np.sqrt(seen) if seen < width else 1e-6)
        open_ = so_far <= limits[query] * seen / width * slack**2
        query, vector, so_far = query[open_], vector[open_], so_far[open_]
    return query, vector


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's algorithm from evenly drawn starts."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:count]]
    for _ in range(8):
        nearest = np.concatenate([np.argmin(_distances(part, centroids), axis=1)
                                  for part in np.array_split(vectors, len(vectors) * len(centroids) // _CELLS + 1)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _distinct(rows: DataFrame, copies: int) -> DataFrame:
    """(vector, ids): each distinct vector with its smallest ids, at most ``copies``."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("place", place).filter(F.col("place") <= copies).groupBy("vector")
            .agg(F.array_sort(F.collect_list("id")).alias("ids")))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the vectors that can be compared: those with an id,
    non-zero, finite throughout, and as long as most are."""
    whole = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.filter(F.size("vector") == (usual["n"] if usual else 0))


def build_index(distinct: DataFrame, least: int, sample: int = SAMPLE) -> Index:
    """The index of (vector, ids) rows, from ``sample`` of them drawn by a hash.

    ``distinct`` also has the smallest id as ``id``. Queries are compared in
    full with ``least`` vectors or more.
    """
    drawn = (distinct.select("vector", "id").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas())
    total, longest = distinct.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    vectors = np.stack(drawn["vector"]).astype(float)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(vectors.shape[1] + 1,) * 2))[0]
    compared = max(least, min(YARDSTICK, total // 16))
    index = Index(longest, rotation, np.empty(0), drawn["id"].to_numpy()[:compared], vectors[:compared])
    lists = max(1, int(total**0.5))
    index.centroids = _centroids(index.lifted(vectors), max(1, min(lists, len(vectors) // _DRAWN)))
    if lists > len(index.centroids):
        # A share of all vectors, so that large lists are split into more parts.
        share = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(total)) < _DRAWN * lists)
        index.centroids = _split_lists(share, index)
    return index


def _assigned(distinct: DataFrame, shared: Shared[Index]) -> DataFrame:
    """(id, vector, list): each vector with the list whose centroid is nearest."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            if len(batch):
                yield batch.assign(list=index.nearest_lists(index.lifted(np.stack(batch["vector"])), 1)[:, 0])

    return distinct.select("id", "vector").mapInPandas(assign, "id long, vector array<double>, list int")


def _split_lists(drawn: DataFrame, index: Index) -> np.ndarray:
    """Centroids of smaller lists, one for every ``_DRAWN`` vectors of ``drawn``."""
    shared = Shared(drawn.sparkSession, index)

    def split(held: pd.DataFrame) -> pd.DataFrame:
        vectors = shared.value.lifted(np.stack(held.sort_values("id")["vector"]))
        centroids = _centroids(vectors, -(-len(vectors) // _DRAWN))
        return pd.DataFrame({"list": held["list"].iloc[0], "place": range(len(centroids)), "centroid": list(centroids)})

    found = _assigned(drawn, shared).groupBy("list").applyInPandas(split, "list int, place int, centroid array<double>")
    return np.stack(found.toPandas().sort_values(["list", "place"])["centroid"])


def _lists_to_scan(listed: DataFrame, index: Index, trials: pd.DataFrame, count: int, recall: float) -> int:
    """How many lists hold ``recall`` of the trial queries' nearest vectors."""
    queries = np.stack(trials["vector"]).astype(float)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # The place stands in for the id, to find the vector's list again.
                number, at, score = _compare(queries, np.arange(len(batch)), np.stack(batch["vector"]), count)
                yield pd.DataFrame({"query": number, "list": batch["list"].to_numpy()[at], "score": score})

    found = listed.select("vector", "list").mapInPandas(compare, "query long, list int, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    nearest = found.withColumn("place", place).filter(F.col("place") <= count).toPandas()
    order = np.argsort(index.nearest_lists(index.lifted(queries, True), len(index.centroids)), axis=1)
    needed = np.sort(order[nearest["query"], nearest["list"]])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def _turns(probes: int) -> list[int]:
    """Where the turns begin in which a query's lists are scanned: each holds
    four times as many as all before it, whose results narrow its search."""
    return sorted({0, *(-(-probes // part) for part in (64, 16, 4, 1))})


def _in_parts(listed: DataFrame, probing: DataFrame):
    """Vectors and queries that meet in a list, cut into parts of bounded size."""
    # One row for each list, from which both sides learn the parts of the other.
    sizes = (listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
             .join(probing.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("turns")), "list"))
    sizes = F.broadcast(checkpoint(sizes))
    own_part, own_turn = (F.pmod(F.xxhash64(k), F.col(n)).cast("int") for k, n in (("id", "parts"), ("query", "turns")))
    held = listed.join(sizes, "list").select("id", "vector", "list", own_part.alias("part"),
                                             F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    sought = probing.join(sizes, "list").select("query", "vector", "least", "list", own_turn.alias("turn"),
                                                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    place = ["list", "part", "turn"]
    return held.groupBy(*place).cogroup(sought.groupBy(*place))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id",
                       vector: str = "embedding", recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, id, score): for every row that ``is_query`` holds for,
    the ``count`` other rows with the largest inner product.

    Scores are exact, ties go to smaller ids, and fewer rows come back only if
    there are fewer. ``is_query`` is a condition on ``vectors``. Rows with a
    null, zero or incomplete vector, or one of another length than most, take
    no part. Keys should be unique: a query that comes twice has its list
    twice. ``sample`` bounds the vectors that the driver clusters.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    distinct = checkpoint(_distinct(rows, count + 1).withColumn("id", F.col("ids")[0]))
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if distinct.isEmpty():
        return empty
    asked = usable(vectors.filter(is_query), key, vector).join(distinct.select("vector", F.col("id").alias("query")), "vector")
    asked = checkpoint(asked.select("id", "query", "vector"))
    queries = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    trials = queries.orderBy(F.xxhash64("query"), "query").limit(TRIALS).toPandas()
    if trials.empty:
        return empty
    index = build_index(distinct, count + 1, sample)
    shared = Shared(spark, index)

    listed = checkpoint(_assigned(distinct, shared))
    probes = _lists_to_scan(listed, index, trials, count + 1, recall)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                given = np.stack(part["vector"])
                number, ids, scores = _compare(given, index.yardstick_ids, index.yardstick, count + 1)
                seeds = pd.DataFrame({"number": number, "id": ids, "score": scores}).groupby("number")
                yield part.assign(
                    lists=list(index.nearest_lists(index.lifted(given, True), probes)),
                    seed_ids=seeds["id"].agg(list).to_numpy(), seed_scores=seeds["score"].agg(list).to_numpy())

    routed = checkpoint(queries.mapInPandas(
        route, "query long, vector array<double>, lists array<int>, seed_ids array<long>, seed_scores array<double>"))

    def search(candidates: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or given.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        index, ids = shared.value, candidates["id"].to_numpy()
        points, asking = np.stack(candidates["vector"]), np.stack(given["vector"])
        # Distance and inner product: |q - v|^2 = |q|^2 + longest^2 - 2 qv.
        limits = (asking**2).sum(axis=1) + index.longest**2 - 2 * given["least"].to_numpy(float)
        limits = np.where(np.isnan(limits), np.inf, np.maximum(limits, 0) + 1e-9)
        query, at = scan(index.lifted(asking, True), limits, index.lifted(points))
        score = np.einsum("ij,ij->i", asking[query], points[at])
        best = _best(query, ids[at], score, count + 1)
        return pd.DataFrame({"query": given["query"].to_numpy()[query[best]], "id": ids[at][best], "score": score[best]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = routed.select("query", F.explode(F.arrays_zip("seed_ids", "seed_scores")).alias("s")).select(
        "query", F.col("s.seed_ids").alias("id"), F.col("s.seed_scores").alias("score"))
    for begin, end in zip(_turns(probes), _turns(probes)[1:]):
        worst = ranked.groupBy("query").agg(F.when(F.count(F.lit(1)) > count, F.min("score")).alias("least"))
        probing = routed.join(worst, "query", "left").select(
            "query", "vector", F.explode(F.slice("lists", begin + 1, end - begin)).alias("list"), "least")
        found = _in_parts(listed, probing).applyInPandas(search, _FOUND)
        ranked = checkpoint(found.unionAll(ranked).groupBy("query", "id").agg(F.max("score").alias("score"))
                            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count + 1)
                            .select("query", "id", "score"))
    # Back from distinct vectors to rows.
    each = ranked.join(distinct.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    near = (each.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count + 1).groupBy("query")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, count)
    return (asked.select(F.col("id").alias("query_id"), "query").join(near, "query")
            .select("query_id", F.posexplode(others).alias("at", "other"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("id"), F.col("other.score").alias("score")))
