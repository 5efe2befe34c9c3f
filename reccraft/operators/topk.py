"""Exact top-k scoring of every query vector against every candidate vector.

Scoring all pairs as rows would emit |queries| x |candidates| rows, and sending
each block of queries to each block of candidates copies the vectors almost as
often. Instead both sides are hashed into a few large parts, and one task gets
a part of either. A NumPy kernel in that task scores them in chunks that fit the
processor's cache and keeps the ``k`` best of each query as it goes, so that
later scores only have to be compared with the ``k``-th best so far. For that,
single precision and a bound of its error are enough; what may be among the best
is scored again in double precision. Only the best leave the task; a
``row_number()`` window merges them.

Each vector is copied once for each part of the other side. The number of parts
follows the cores and, beyond a few hundred thousand vectors, the size of that
side, so what a task holds is bounded.

Scores are double-precision dot products, rounded to 6 decimals
(``floor(x * 1e6 + 0.5) / 1e6``) before the cut, and ties are broken by candidate
id ascending, so results do not depend on parts or partitioning.

With ``group_col``, candidates belong to groups (an inverted-file list): a
query is scored only against candidates of the groups it is routed to.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "query_id bigint, candidate_id bigint, score double, rank int"

# Scores worked out at once: ROWS queries by COLUMNS candidates. CHUNK queries
# are sorted by group together, so that each group meets enough of them.
ROWS, COLUMNS, CHUNK = 512, 2048, 8192
# Columns whose highest score is compared first; COLUMNS is a multiple.
STRIP = 512
# Rows of a partition packed together.
PACKED = 1 << 17

Route = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Half up to 6 decimals."""
    return np.floor(scores * 1e6 + 0.5) / 1e6


def select_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the ``k`` best finite scores; ties go to the lower column.

    Returns (row, column, rank) arrays ordered by row then rank.
    """
    neg = -scores
    n_rows, n_cols = neg.shape
    if n_cols > k:
        kth = np.partition(neg, k - 1, axis=1)[:, k - 1]
        keep = neg <= kth[:, None]
    else:
        keep = np.ones_like(neg, dtype=bool)
    keep &= np.isfinite(neg)
    rows, cols = np.nonzero(keep)
    order = np.lexsort((cols, neg[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(rows.size) - starts + 1
    sel = rank <= k
    return rows[sel], cols[sel], rank[sel]


class _Best:
    """The ``k`` best candidates so far of each of ``n`` queries."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def promising(self, rows: np.ndarray, scores: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, column) of the ``scores`` that may be among the best of the queries ``rows``.

        Each score is off by ``error`` of its row at most; -inf never counts.
        """
        least = self.scores[rows, -1]
        new = np.flatnonzero(np.isneginf(least))
        if new.size and scores.shape[1] > self.k:
            least[new] = np.partition(scores[new], -self.k, axis=1)[:, -self.k] - error[new]
        # What rounds to the k-th best score may lie a little below it.
        least = np.maximum(least - error - 1e-6, np.finfo(scores.dtype).min).astype(scores.dtype)
        # Few are: the highest score of every strip of columns tells where to look.
        strips = scores.reshape(len(rows), -1, min(STRIP, scores.shape[1]))
        row, strip = np.nonzero(strips.max(axis=2) >= least[:, None])
        at, place = np.divmod(np.flatnonzero(strips[row, strip] >= least[row, None]), strips.shape[2])
        return row[at], strip[at] * strips.shape[2] + place

    def offer(self, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores``: of the queries ``row``, one by one, with the candidates ``ids``, not rounded."""
        found = round_scores(scores)
        better = np.isfinite(found) & (found >= self.scores[row, -1])
        if not better.any():
            return
        row, ids, found = row[better], ids[better], found[better]
        changed = np.unique(row)
        at = np.concatenate([np.repeat(changed, self.k), row])
        named = np.concatenate([self.ids[changed].ravel(), ids])
        found = np.concatenate([self.scores[changed].ravel(), found])
        order = np.lexsort((named, -found, at))
        # Every changed query has k old places, so it has k entries at least.
        starts = np.searchsorted(at[order], changed)
        first = order[starts[:, None] + np.arange(self.k)]
        self.scores[changed], self.ids[changed] = found[first], named[first]

    def rows(self, query_ids: np.ndarray) -> pd.DataFrame:
        row, place = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query_id": query_ids[row], "candidate_id": self.ids[row, place],
                             "score": self.scores[row, place], "rank": (place + 1).astype(np.int32)})


def matches(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in ``wanted``, position in the sorted ``ids``) of all that are equal."""
    low = np.searchsorted(ids, wanted)
    n = np.searchsorted(ids, wanted, side="right") - low
    which = np.repeat(np.arange(wanted.size), n)
    return which, low[which] + np.arange(which.size) - np.repeat(np.cumsum(n) - n, n)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]


def _rough(q: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both sides in single precision, and by how much each query's scores can then be off.

    Vectors too long for that stay in double precision.
    """
    with np.errstate(over="ignore"):
        q_length, c_length = _lengths(q), _lengths(c).max()
    kind = np.float32 if max(q_length.max(), c_length) < 1e15 else np.float64
    with np.errstate(over="ignore"):
        error = 2 * (q.shape[1] + 4) * np.finfo(kind).eps * q_length * c_length
    return q.astype(kind), c.astype(kind), error


def _joined(packs: list) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*packs)]


def _own_group(vectors: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(groups.size), groups


def _excluded(q_ids: np.ndarray, c_ids: np.ndarray, pairs: list, same_id: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the excluded pairs, by chunk of rows, then by column. ``q_ids`` are sorted."""
    pairs = pairs + [[np.unique(q_ids)] * 2] if same_id else pairs
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    queries, candidates = _joined(pairs)
    which, row = matches(q_ids, queries)
    by_id = np.argsort(c_ids, kind="stable")
    pair, at = matches(c_ids[by_id], candidates[which])
    row, col = row[pair], by_id[at]
    order = np.lexsort((col, row // CHUNK))
    return row[order], col[order]


def _score_parts(queries: list, candidates: list, pairs: list, k: int, cosine: bool, same_id: bool,
                 route: Route) -> Iterator[pd.DataFrame]:
    """The ``k`` best candidates of one part for each query of another."""
    q_ids, q_groups, q = _joined(queries)
    c_ids, c_groups, c = _joined(candidates)
    order = np.argsort(q_ids, kind="stable")
    q_ids, q_groups, q = q_ids[order], q_groups[order], q[order]
    order = np.lexsort((c_ids, c_groups))
    c_ids, c_groups, c = c_ids[order], c_groups[order], c[order]
    ex_row, ex_col = _excluded(q_ids, c_ids, pairs, same_id)
    if cosine:
        q, c = _unit(q), _unit(c)
    near_q, near_c, error = _rough(q, c)
    space = np.empty(ROWS * COLUMNS, near_q.dtype)
    for start in range(0, q_ids.size, CHUNK):
        chunk = slice(start, start + CHUNK)
        best = _Best(q_ids[chunk].size, k)
        own = slice(*np.searchsorted(ex_row // CHUNK, [start // CHUNK, start // CHUNK + 1]))
        out_row, out_col = ex_row[own] - start, ex_col[own]
        rows, groups = route(q[chunk], q_groups[chunk])
        order = np.argsort(groups, kind="stable")
        rows, groups = rows[order], groups[order]
        for group, first, end in zip(*np.unique(groups, return_index=True), [*np.flatnonzero(np.diff(groups)) + 1, groups.size]):
            low, high = np.searchsorted(c_groups, [group, group + 1])
            for r in range(first, end, ROWS):
                some = rows[r:min(r + ROWS, end)]
                vectors, place = near_q[start + some], np.full(len(best.ids), -1)
                place[some] = np.arange(some.size)
                waiting, n_waiting, due = [], 0, low
                for left in range(low, high, COLUMNS):
                    right = min(left + COLUMNS, high)
                    width = right - left if right - left < STRIP else math.ceil((right - left) / STRIP) * STRIP
                    scores = space[:some.size * width].reshape(some.size, width)
                    np.matmul(vectors, near_c[left:right].T, out=scores[:, :right - left])
                    scores[:, right - left:] = -np.inf
                    if scores.dtype == np.float64:
                        scores[~np.isfinite(scores)] = -np.inf
                    out = slice(*np.searchsorted(out_col, [left, right]))
                    row, col = place[out_row[out]], out_col[out] - left
                    scores[row[row >= 0], col[row >= 0]] = -np.inf
                    row, col = best.promising(some, scores, error[start + some])
                    waiting.append((some[row], left + col))
                    n_waiting += row.size
                    # The bar has to rise often at first, then ever more rarely.
                    if right >= min(due, high) or n_waiting > space.size // 8:
                        row, col = _joined(waiting)
                        best.offer(row, c_ids[col], np.einsum("ij,ij->i", q[start + row], c[col]))
                        waiting, n_waiting, due = [], 0, 2 * right - low
        yield best.rows(q_ids[chunk])


def _packed(df: DataFrame) -> DataFrame:
    """``place, data``: the rows of a place, packed by column. Vectors become a matrix."""
    def flat(column: pa.ChunkedArray) -> np.ndarray:
        values = pa.concat_arrays(column.chunks)
        if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
            return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        return values.to_numpy(zero_copy_only=False)

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        places, *columns = (flat(column) for column in pa.Table.from_batches(held).columns)
        order = np.argsort(places, kind="stable")
        places, columns = places[order], [x[order] for x in columns]
        own, starts = np.unique(places, return_index=True)
        data = [pickle.dumps([x[a:b] for x in columns]) for a, b in zip(starts, [*starts[1:], places.size])]
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(data, pa.binary())], ["place", "data"])

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= PACKED:
                yield pack(held)
                held, n = [], 0
        if held:
            yield pack(held)

    return df.mapInArrow(packs, "place int, data binary")


def _part(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col).cast("bigint")), F.lit(n)).cast("int")


def block_top_k(queries: DataFrame, candidates: DataFrame, k: int, *,
                exclude: DataFrame | None = None, exclude_same_id: bool = False,
                cosine: bool = False, group_col: str | None = None, route: Route | None = None,
                query_block: int = 1 << 18, candidate_block: int = 1 << 18) -> DataFrame:
    """Top ``k`` candidates per query by rounded dot product (or cosine).

    ``queries`` and ``candidates``: ``id bigint, features array<double>`` with
    vectors of one length and finite values (cosine: zero vectors removed by
    the caller). ``exclude``: ``query_id, candidate_id`` pairs never returned.
    ``exclude_same_id`` drops a candidate with the query's own id.

    ``group_col`` (an integer column on both sides) restricts scoring to
    query and candidate rows of the same group, as in an inverted-file index
    whose groups are clusters; a query may sit in several groups. ``route``
    finds the groups where the scores are worked out instead, so that no query
    travels once for each: it gets some queries' vectors (of length 1 if
    ``cosine``) and their values of ``group_col``, and returns the positions of
    queries and the group for each, no pair twice.

    A part holds about ``query_block`` queries or ``candidate_block`` candidates
    at most. Returns ``query_id, candidate_id, score, rank`` with ranks 1..
    without gaps; lists are shorter when candidates run out.
    """
    spark = queries.sparkSession
    n_q, n_c = queries.count(), candidates.count()
    if not n_q or not n_c:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    c_parts = math.ceil(n_c / candidate_block)
    # At least as many parts as keep the cores busy.
    busy = math.ceil(4 * spark.sparkContext.defaultParallelism / c_parts)
    q_parts = max(math.ceil(n_q / query_block), min(busy, math.ceil(n_q / 128)))

    def vectors(df: DataFrame, parts: int) -> DataFrame:
        group = F.col(group_col) if group_col else F.lit(0)
        return _packed(df.select(_part("id", parts).alias("place"), F.col("id").cast("bigint").alias("id"),
                                 group.cast("bigint").alias("g"), F.col("features").cast("array<double>").alias("features")))

    every_q, every_c = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (q_parts, c_parts))
    sides = [vectors(queries, q_parts).select(F.col("place").alias("q"), every_c.alias("c"), F.lit(0).alias("side"), "data"),
             vectors(candidates, c_parts).select(every_q.alias("q"), F.col("place").alias("c"), F.lit(1).alias("side"), "data")]
    place = F.col("q") * c_parts + F.col("c")
    if exclude is not None:
        pairs = exclude.select((_part("query_id", q_parts) * c_parts + _part("candidate_id", c_parts)).alias("place"),
                               F.col("query_id").cast("bigint"), F.col("candidate_id").cast("bigint")).dropna()
        sides.append(_packed(pairs).select(F.floor(F.col("place") / c_parts).cast("int").alias("q"),
                                           (F.col("place") % c_parts).alias("c"), F.lit(2).alias("side"), "data"))
    dealt = sides[0]
    for side in sides[1:]:
        dealt = dealt.unionAll(side)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[list, list, list]] = {}
        for batch in batches:
            for at, side, data in batch[["place", "side", "data"]].itertuples(index=False):
                held.setdefault(at, ([], [], []))[side].append(pickle.loads(data))
        for own, others, pairs in held.values():
            if own and others:
                yield from _score_parts(own, others, pairs, k, cosine, exclude_same_id, route or _own_group)

    # Each pair of parts is one task's.
    local = (dealt.select(place.alias("place"), "side", "data").repartitionById(q_parts * c_parts, "place")
             .mapInPandas(score, OUTPUT_SCHEMA))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("candidate_id").asc())
    return (local.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", "candidate_id", "score", "rank"))
