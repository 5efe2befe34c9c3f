"""Words of a text, as every operator of this package counts them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words. Working on UTF-8
bytes keeps the rule exact: ``bytes.split`` knows these six separators only,
and ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").split() if text else []


def word_count(text: Column) -> Column:
    """Number of words as a SQL expression; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words (none if fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * _MULTIPLIER + hashes[shift:shift + count]
    return scramble(total)
