"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are indexed in blocks. A block has one bitmap, a slice, for each
position of a Bloom filter, with a bit for each document. The slices of a
term's positions, combined by AND, are the documents that may hold it: every
one that does, and a few that don't. A term that repeats in a document is
entered again for each of the counts in ``_STEPS`` that it reaches, so the
slices also bound how often it occurs. Weighted and summed over a query's terms, they
give the most that each document can score.

A search takes three steps, and every document that they leave out provably
ranks below the results:

1. The documents with the highest bounds, ``FIRST`` times as many as wanted, are
   scored exactly from their texts. The last of each query's best is what
   others have to reach.
2. The index lists all documents whose bound reaches it.
3. Those are scored exactly and ranked.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z are
lower-cased. Its weight falls with the number of documents that hold it, and
repeats count less the longer the document is. All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reccraft.llm.shared import Shared, limit_text_batches
from reccraft.llm.text import scramble
from reccraft.session import checkpoint

COUNT = 50
FIRST = 4
SCALE = 10**9
QUERY_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000

_BITS_PER_KEY = 12
_POSITIONS = 4
_GROUP = 256

# Numbers of occurrences told apart: all small ones, then a quarter more each time.
_STEPS = np.fromiter(accumulate(range(80), lambda n, _: max(n + 1, n * 5 // 4), initial=1), np.int64)
_FOUND = "item int, id long, bound long"

# ASCII letters and digits stay, A-Z in lower case; other ASCII characters part terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Counter:
    """The terms of a text with their numbers of occurrences."""
    return Counter(text.encode("utf-8", "replace").translate(_TERM_BYTES).split()) if text else Counter()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(length: int, documents: int, all_terms: int) -> int:
    """50 for a text without terms, 100 for one of average length."""
    return 50 + 50 * length * documents // all_terms


@dataclass
class Queries:
    """A bounded set of queries: the numbers of their terms and the terms'
    weights. ``documents`` and ``all_terms`` describe the collection."""

    vocabulary: dict[bytes, int]
    items: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    documents: int = 0
    all_terms: int = 0

    def __post_init__(self):
        self.names = list(self.vocabulary)
        self.keys = np.fromiter(map(xxh64_intdigest, self.names), np.uint64, len(self.names))

    def score(self, found: Counter, item: int) -> int:
        factor = 20 * length_factor(found.total(), self.documents, self.all_terms)
        return sum(int(self.weights[t]) * (SCALE * found[self.names[t]] // (1000 * found[self.names[t]] + factor))
                   for t in self.items[item].tolist())


def _positions(keys: np.ndarray, level: np.ndarray | int, rows: int) -> np.ndarray:
    """Where a filter of ``rows`` slices keeps each term for a level of repetition."""
    base = scramble(keys + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, np.uint64))
    step = scramble(base) | np.uint64(1)
    return np.stack([(base + step * np.uint64(i)) % np.uint64(rows) for i in range(_POSITIONS)]).astype(np.int64)


def _signatures(found: list[Counter]) -> tuple[int, bytes]:
    """Number of slices, and the slices of a group of documents."""
    keys = np.fromiter((xxh64_intdigest(t) for f in found for t in f), np.uint64)
    times = np.fromiter((n for f in found for n in f.values()), np.int64, len(keys))
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    levels = np.searchsorted(_STEPS, times, side="right")
    most = int(np.bincount(owner, levels, len(found)).max(initial=1))
    rows = max(64, _BITS_PER_KEY * most)
    bits = np.zeros((rows, -(-len(found) // 8) * 8), bool)
    for level in range(int(levels.max(initial=0))):
        held = levels > level
        bits[_positions(keys[held], level, rows), owner[held]] = True
    return rows, np.packbits(bits, axis=1).tobytes()


def _index(docs: DataFrame, queries: Shared) -> DataFrame:
    """Blocks of signatures, each with its documents' ids and lengths, and how
    many of them hold each term of the queries."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = queries.value.vocabulary
        for batch in batches:
            found = list(map(terms, batch["text"]))
            # Documents of like size share a group, whose filter suits the largest.
            order = sorted(range(len(found)), key=lambda i: len(found[i]))
            for at in range(0, len(order), _GROUP):
                part = order[at:at + _GROUP]
                counts = [found[i] for i in part]
                rows, slices = _signatures(counts)
                holding = Counter(vocabulary[t] for f in counts for t in f.keys() & vocabulary.keys())
                yield pd.DataFrame({
                    "ids": [batch["id"].iloc[part].to_numpy()], "lengths": [[f.total() for f in counts]], "rows": [rows],
                    "slices": [slices], "terms": [list(holding)], "holding": [list(holding.values())]})

    return docs.mapInPandas(index, "ids array<long>, lengths array<long>, rows int, slices binary, terms array<int>, holding array<long>")


def _bounds(queries: Queries, lengths: np.ndarray, rows: int, slices: bytes) -> np.ndarray:
    """The most that each document (column) can score for each query (row)."""
    packed = np.frombuffer(slices, np.uint8).reshape(rows, -1)
    factors = 20.0 * (50 + 50 * lengths * queries.documents // queries.all_terms)
    most = np.zeros((len(queries.keys), len(lengths)), np.float32)
    open_, held, level = np.arange(len(queries.keys)), None, 0
    while len(open_):
        at = _positions(queries.keys[open_], level, rows)
        both = packed[at[0]]
        for one in at[1:]:
            both = both & packed[one]
        held = both if held is None else held & both
        some = held.any(axis=1)
        open_, held, level = open_[some], held[some], level + 1
        # Held at this level and not at the next: fewer times than the next one's.
        times = np.minimum(_STEPS[level] - 1.0, np.maximum(lengths, 1))
        gain = SCALE * times / (1000 * times + factors)
        present = np.unpackbits(held, axis=1, count=len(lengths)).astype(bool)
        most[open_] = np.where(present, queries.weights[open_, None] * gain, most[open_])
    # Single precision is off by less than a hundred-thousandth.
    return np.stack([most[t].sum(axis=0) for t in queries.items]) * np.float32(1.00001) + 1


def _likely(index: DataFrame, queries: Shared, least: dict[int, int] | None, count: int) -> DataFrame:
    """(item, id, bound): all documents whose bound reaches the item's ``least``,
    or without it each task's ``count`` highest bounds."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given = queries.value
        floor = np.array([max(1, (least or {}).get(i, 1)) for i in range(len(given.items))], float)
        best = pd.DataFrame({"item": [], "id": [], "bound": []})
        for batch in batches:
            for ids, lengths, rows, slices in zip(batch["ids"], batch["lengths"], batch["rows"], batch["slices"]):
                bounds = _bounds(given, np.asarray(lengths), rows, slices)
                if least is None and bounds.shape[1] > count:
                    last = np.partition(bounds, -count, axis=1)[:, -count]
                    item, at = np.nonzero(bounds >= np.maximum(floor, last)[:, None])
                else:
                    item, at = np.nonzero(bounds >= floor[:, None])
                found = pd.DataFrame({"item": item, "id": np.asarray(ids)[at], "bound": bounds[item, at].astype(np.int64)})
                if least is not None:
                    yield found
                    continue
                best = pd.concat([best, found]).sort_values(["bound", "id"], ascending=[False, True]).groupby("item").head(count)
                last = best.groupby("item")["bound"].agg(["size", "min"]).query(f"size == {count}")["min"]
                floor[last.index.to_numpy(int)] = last.to_numpy()
        if least is None:
            yield best

    return index.select("ids", "lengths", "rows", "slices").mapInPandas(search, _FOUND)


def _scored(docs: DataFrame, likely: DataFrame, queries: Shared, count: int) -> DataFrame:
    """(item, id, score, rank): the best of the likely documents by exact score."""
    wanted = checkpoint(likely.groupBy("id").agg(F.collect_set("item").alias("items")))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("array<long>")
    def score(texts: pd.Series, items: pd.Series) -> pd.Series:
        given = queries.value
        return pd.Series([[given.score(found, i) for i in some] for found, some in zip(map(terms, texts), items)], dtype=object)

    scored = docs.join(wanted, "id").select("id", "items", score("text", "items").alias("scores"))
    each = scored.select("id", F.explode(F.arrays_zip("items", "scores")).alias("s")).select(
        F.col("s.items").alias("item"), "id", F.col("s.scores").alias("score")).filter("score > 0")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (each.groupBy("item", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= count))


def _rank(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Results for a set of (item, text) that is small enough to send to every task."""
    spark = docs.sparkSession
    given = items.groupBy("item").agg(F.array_sort(F.collect_set("text")).alias("texts")).toPandas()
    found = [terms(" ".join(texts)) for texts in given["texts"]]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for f in found for t in f))}
    queries = Queries(vocabulary, [np.array([vocabulary[t] for t in f], np.int64) for f in found])

    index = checkpoint(_index(docs, Shared(spark, queries)))
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)
    sizes = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("documents"), F.sum(length).alias("terms")).first()
    names = spark.createDataFrame([(i, None if pd.isna(k) else int(k)) for i, k in enumerate(given["item"])], "item int, item_id long")
    if not sizes["terms"] or not vocabulary:
        return names.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    holding = (index.select(F.explode(F.arrays_zip("terms", "holding")).alias("t"))
               .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holding").alias("holding")).toPandas())
    held = np.zeros(len(vocabulary), np.int64)
    held[holding["term"]] = holding["holding"]
    queries.documents, queries.all_terms = sizes["documents"], sizes["terms"]
    queries.weights = np.array([term_weight(queries.documents, int(n)) for n in held], np.int64)
    shared = Shared(spark, queries)

    order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "id"))
    highest = _likely(index, shared, None, FIRST * count).withColumn("place", order).filter(F.col("place") <= FIRST * count)
    last = _scored(docs, highest, shared, count).filter(F.col("rank") == count).select("item", "score").collect()
    best = _scored(docs, _likely(index, shared, {r["item"]: r["score"] for r in last}, count), shared, count)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = COUNT, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the ``count`` documents with the highest scores
    for each row of ``items``, ties to smaller ids; only scores above 0 count.

    Null and empty texts have no terms. Items that share an id are one item with
    the terms of all. Documents without an id, and rows that repeat one, count in
    the statistics; the former are never results, the latter once, with their
    best score. Items are searched in sets of about ``QUERY_BYTES`` of text.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).cast("long").alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + size // QUERY_BYTES
    results = None
    for number in range(sets):
        part = _rank(texts, asked.filter(F.pmod(F.xxhash64("item"), F.lit(sets)) == number), count)
        results = part if results is None else results.unionAll(part)
    return results
