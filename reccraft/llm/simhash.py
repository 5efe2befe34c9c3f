"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

A bit of the fingerprint is 1 if more than half of the text's shingle hashes
have it. Pairs are found through an inverted index over byte positions. Two
fingerprints that differ in at most ``b`` bits differ in at most ``b`` of
their 8 bytes, so they share at least ``8 - b`` positional bytes. The index
therefore has one list for every ``8 - b`` positions and the bytes found
there: meeting in a list is the count filter, since only pairs that reach the
guaranteed minimum of shared positional bytes do, and single-byte lists, each
of which holds a 256th of all texts, never have to be merged. Bit distances
are then verified on the ``b`` bytes left open.

Equal fingerprints are merged before indexing and a list holds distinct
fingerprints that differ in ``b`` bytes only, so no list outgrows ``256 ** b``
entries, however many copies the corpus has. Within a list each fingerprint is
linked to the least one it reaches there, which keeps every connection
without writing out all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reccraft.llm.components import connected_components
from reccraft.llm.text import words
from reccraft.session import checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_BYTES = 8


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words."""
    found = [w.lower() for w in words(text)]
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    total = len(found) - size + 1
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=_SEED), shingles), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _flips(max_bits: int) -> np.ndarray:
    """Every value of ``max_bits`` bytes with at most ``max_bits`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(max_bits + 1)
                     for bits in combinations(range(8 * max_bits), n)], np.int64)


def least_reached(values: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """For distinct ``values``, the position of the first value that each
    reaches over steps of one flip."""
    order = np.argsort(values)
    ranked = values[order]
    sources, targets = [], []
    for at in range(0, len(ranked), 1 << 14):
        wanted = ranked[at:at + (1 << 14), None] ^ flips[None, :]
        found = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
        rows, cols = np.nonzero(ranked[found] == wanted)
        sources.append(order[rows + at])
        targets.append(order[found[rows, cols]])
    source, target = np.concatenate(sources), np.concatenate(targets)
    root = np.arange(len(values))
    while True:
        lower = root.copy()
        np.minimum.at(lower, source, root[target])
        lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower


def _link_lists(max_bits: int):
    flips = _flips(max_bits)

    @F.pandas_udf("array<struct<a: int, b: int>>")
    def links(open_bytes: pd.Series) -> pd.Series:
        out = []
        for values in open_bytes:
            root = least_reached(np.asarray(values, np.int64), flips)
            out.append([{"a": i, "b": int(r)} for i, r in enumerate(root) if i != r])
        return pd.Series(out, dtype=object)

    return links


def fingerprint_links(distinct: DataFrame, fingerprint: str, node: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between the nodes of ``distinct`` fingerprints that join
    all those within ``max_bits`` bits of each other, directly or over others
    that are."""
    byte = [F.shiftrightunsigned(fingerprint, 8 * i).bitwiseAND(F.lit(255)) for i in range(_BYTES)]

    def packed(positions) -> Column:
        value = F.lit(0).cast("long")
        for i in positions:
            value = F.shiftleft(value, 8).bitwiseOR(byte[i])
        return value

    entries = [F.struct(F.lit(n).alias("positions"),
                        packed(i for i in range(_BYTES) if i not in free).alias("shared"),
                        packed(free).alias("open"))
               for n, free in enumerate(combinations(range(_BYTES), max_bits))]
    index = (distinct.select(F.col(node).alias("node"), F.explode(F.array(*entries)).alias("entry"))
             .select("entry.*", "node").repartition("positions", "shared"))
    lists = (index.groupBy("positions", "shared")
             .agg(F.collect_list(F.struct("open", "node")).alias("held")).filter(F.size("held") > 1)
             .select(F.transform("held", lambda x: x["open"]).alias("open"),
                     F.transform("held", lambda x: x["node"]).alias("nodes")))
    placed = lists.select("nodes", _link_lists(max_bits)("open").alias("links"))
    ends = F.transform("links", lambda x: F.struct(*(F.get("nodes", x[end]).alias(end) for end in ("a", "b"))))
    return placed.select(F.explode(ends).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over fingerprints that
    differ in at most ``max_bits`` bits, the row's own included. Texts
    without words, null ones too, have fingerprint 0 and are linked like any
    other. Repeated rows stay, each with the same component. Rows without a
    key join a component but never name it; one of such rows only has none.
    """
    marked = checkpoint(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    # Nodes without a key come last, so the least node of a component has its
    # smallest key; the fingerprint tells apart nodes that share a key or lack one.
    distinct = checkpoint(marked.groupBy("fingerprint").agg(F.min("key").alias("key")).select(
        "fingerprint", F.struct(F.isnull("key").alias("unnamed"), "key", "fingerprint").alias("node")))
    roots = connected_components(fingerprint_links(distinct, "fingerprint", "node", max_bits), "a", "b")
    named = (distinct.join(roots, "node", "left")
             .select("fingerprint", F.coalesce("component", "node")["key"].alias("component_id")))
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
