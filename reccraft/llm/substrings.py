"""Remove passages that occurred before, found by difference-cover anchors.

A passage repeats when ``WINDOW`` successive words occur at an earlier place:
in a document with a smaller id, or further up in the same one. The search
hashes short runs of words, anchors, only where a document's word number is in
a difference cover: a set of positions modulo ``PERIOD`` whose differences
give every residue. Wherever two equal windows start, some offset below
``PERIOD`` puts both on cover positions, so the windows share an anchor there.

1. Anchors are dealt out by hash. Those that occur once drop out.
2. Anchors that repeat are extended: every window around one is hashed in full
   and dealt out again, and all but the earliest of equal windows are repeats.
3. Each document drops the words that its repeats cover.

Hashes travel as packed arrays, one for each batch of texts and bucket, which
Spark shuffles as single rows. Within a batch, equal hashes are settled on the
spot and one of them is sent on, so a passage that very many documents share
adds no more than a row's worth to its bucket for each batch. The number of
buckets grows with the texts, so that one bucket fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.llm.text import run_hashes, word_hashes, words

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)

# Bytes of text whose hashes share a bucket; they take about as much memory five times over.
BUCKET_BYTES = 64 << 20

_PACKED = "bucket int, hashes binary, keys binary, places binary, settled binary"
_MARKS = "bucket int, keys binary, places binary"


def _pack(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray, buckets: int,
          earliest_only: bool) -> Iterator[dict]:
    """Split a batch's hashes over buckets, after settling those that repeat in it.

    ``settled`` marks entries known to repeat; they go to the bucket of their
    key, and for each hash the earliest entry goes to the bucket of the hash.
    With ``earliest_only`` that one isn't a repeat as far as the batch tells.
    """
    order = np.lexsort((places, keys, hashes))
    hashes, keys, places = hashes[order], keys[order], places[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    begin = np.flatnonzero(first)
    run = np.cumsum(first) - 1
    # A row that comes twice has the same key and place and isn't its own repeat.
    later = (keys != keys[begin][run]) | (places != places[begin][run])
    several = np.bincount(run, later, len(begin)) > 0
    settled = later if earliest_only else later | several[run]
    sent = first | settled
    bucket = np.where(first, hashes % np.uint64(buckets), keys.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    kept = np.flatnonzero(sent)
    # By bucket, then by key and place, which compresses well.
    kept = kept[np.lexsort((places[kept], keys[kept], bucket[kept]))]
    edges = np.searchsorted(bucket[kept], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(edges)):
        part = kept[edges[number]:edges[number + 1]]
        # An entry away from the bucket of its hash has nothing left to compare.
        yield {"bucket": int(number), "hashes": np.where(first[part], hashes[part], np.uint64(0)).tobytes(),
               "keys": keys[part].tobytes(), "places": places[part].tobytes(),
               "settled": np.packbits(settled[part]).tobytes()}


def _packed(found: Callable[[pd.DataFrame], Iterator[tuple]], buckets: int, earliest_only: bool):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(h, np.full(len(h), key, np.int64), p.astype(np.int32)) for key, h, p in found(batch) if len(h)]
            if parts:
                yield pd.DataFrame(list(_pack(*map(np.concatenate, zip(*parts)), buckets, earliest_only)))

    return pack


def _repeats(buckets: int, earliest_only: bool):
    """Of a bucket's entries, those whose hash occurs again (or did before),
    packed by the bucket of their key."""
    def mark(packed: pd.DataFrame) -> pd.DataFrame:
        def joined(column: str, kind) -> np.ndarray:
            return np.concatenate([np.frombuffer(x, kind) for x in packed[column]])

        hashes, keys, places = joined("hashes", np.uint64), joined("keys", np.int64), joined("places", np.int32)
        settled = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(k) // 8)
                                  for x, k in zip(packed["settled"], packed["keys"])]).astype(bool)
        order = np.lexsort((places, keys, hashes))
        hashes, keys, places, settled = hashes[order], keys[order], places[order], settled[order]
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        begin, run = np.flatnonzero(first), np.cumsum(first) - 1
        later = ((keys != keys[begin][run]) | (places != places[begin][run])) & (hashes != 0)
        marked = settled | later
        if not earliest_only:
            marked |= (np.bincount(run, later, len(begin)) > 0)[run]
        keys, places = keys[marked], places[marked]
        bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        keys, places = keys[order], places[order]
        numbers, starts = np.unique(bucket[order], return_index=True)
        ends = np.r_[starts[1:], len(keys)]
        return pd.DataFrame({"bucket": numbers, "keys": [keys[a:b].tobytes() for a, b in zip(starts, ends)],
                             "places": [places[a:b].tobytes() for a, b in zip(starts, ends)]})

    return mark


def _by_key(marks: DataFrame) -> DataFrame:
    """(key, places): each document's marks in one row."""
    def merge(packed: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(x, np.int64) for x in packed["keys"]])
        places = np.concatenate([np.frombuffer(x, np.int32) for x in packed["places"]])
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        owners, starts = np.unique(keys, return_index=True)
        return pd.DataFrame({"key": owners, "places": [x.tobytes() for x in np.split(places, starts[1:])][:len(owners)]})

    return marks.groupBy("bucket").applyInPandas(merge, "key long, places binary")


def _bucket_count(texts: DataFrame) -> int:
    """One bucket for each ``BUCKET_BYTES`` of text, and one for each shuffle partition at least."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def _places(packed: bytes | None) -> np.ndarray:
    return np.unique(np.frombuffer(packed or b"", np.int32))


def _anchors(window: int) -> Callable[[pd.DataFrame], Iterator[tuple]]:
    length = window - PERIOD + 1

    def found(batch: pd.DataFrame) -> Iterator[tuple]:
        for key, text in zip(batch["key"], batch["text"]):
            known = words(text)
            if len(known) >= window:
                hashes = run_hashes(word_hashes(known), length)
                at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
                yield key, hashes[at], at

    return found


def _windows(window: int) -> Callable[[pd.DataFrame], Iterator[tuple]]:
    def found(batch: pd.DataFrame) -> Iterator[tuple]:
        for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
            hashes = run_hashes(word_hashes(words(text)), window)
            # An anchor lies in the windows that start up to PERIOD - 1 words before it.
            near = np.zeros(len(hashes) + PERIOD, np.int32)
            at = _places(places)
            np.add.at(near, np.minimum(np.maximum(at - PERIOD + 1, 0), len(hashes)), 1)
            np.add.at(near, np.minimum(at + 1, len(hashes)), -1)
            starts = np.flatnonzero(np.cumsum(near)[:len(hashes)])
            yield key, hashes[starts], starts

    return found


def kept_words(text: str | None, starts: np.ndarray, window: int = WINDOW) -> tuple[int, int, str]:
    """Number of words, number removed, and the text without the windows at ``starts``."""
    found = words(text)
    change = np.zeros(len(found) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    covered = np.cumsum(change)[:len(found)] > 0
    kept = b" ".join([w for w, gone in zip(found, covered.tolist()) if not gone])
    return len(found), int(covered.sum()), kept.decode("utf-8")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, n_words, n_removed, kept) for every row of ``docs``.

    ``key`` is an integer that orders the documents. A word goes if a window
    covers it whose words also start earlier; windows are judged on the texts
    as given. ``kept`` joins the other words by single spaces. Null and empty
    texts have no words; texts shorter than a window stay whole. Rows that
    repeat a key and its text count as one document and are all returned. Rows
    without a key are returned whole.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    keyed = texts.filter("key IS NOT NULL")
    buckets = _bucket_count(keyed)
    anchors = keyed.mapInPandas(_packed(_anchors(window), buckets, False), _PACKED)
    shared = anchors.groupBy("bucket").applyInPandas(_repeats(buckets, False), _MARKS)
    near = keyed.join(_by_key(shared), "key")
    windows = near.mapInPandas(_packed(_windows(window), buckets, True), _PACKED)
    repeats = windows.groupBy("bucket").applyInPandas(_repeats(buckets, True), _MARKS)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def without(whole: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_words(t, _places(p), window) for t, p in zip(whole, places)],
                            columns=["n_words", "n_removed", "kept"])

    # Both joins deal out the same rows by key, so Spark shuffles the texts once.
    judged = keyed.join(_by_key(repeats), "key", "left")
    judged = judged.unionAll(texts.filter("key IS NULL").withColumn("places", F.lit(None).cast("binary")))
    return judged.select(F.col("key").alias(key), without("text", "places").alias("result")).select(key, "result.*")
