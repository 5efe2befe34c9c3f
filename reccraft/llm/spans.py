"""Positions of regular-expression matches, as SQL expressions only.

A span is a struct of ``start`` and ``stop`` (code points, ``stop``
exclusive) and the matched ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, stop: int, value: string>"
BLOCK = 1024


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, such as running sums.

    In every step an element takes in the one that stands twice as far back as
    in the step before, so long arrays take few steps and none grows by copying.
    """
    def reach_back(done: Column, distance: Column) -> Column:
        return F.when(distance < F.size(done), F.transform(done, lambda value, i: F.when(
            i >= distance, combine(F.get(done, i - distance), value)).otherwise(value))).otherwise(done)

    return F.aggregate(F.array(*(F.lit(2**step) for step in range(31))), values, reach_back)


def spans_of(text: Column, pattern: str, found: Column) -> Column:
    """Spans of ``found``, all leftmost non-overlapping matches of ``pattern``.

    Splitting at the matches gives the stretches between them; running sums
    of both lengths are the positions. Texts without a match aren't split.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    stops = running(F.zip_with(found, gaps, lambda value, gap: F.length(gap) + F.length(value)), lambda a, b: a + b)
    spans = F.zip_with(found, stops, lambda value, stop: F.struct(
        (stop - F.length(value)).alias("start"), stop.alias("stop"), value.alias("value")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` code points, for ``cut``."""
    return F.when(F.length(text) <= BLOCK, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))


def cut(blocks: Column, start: Column, stop: Column) -> Column:
    """Code points ``start`` to ``stop`` (exclusive) of a text in blocks.

    A substring of the text itself would count code points from its beginning,
    for every span anew.
    """
    first = F.floor(start / BLOCK).cast("int")
    blocks_over = F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1)
    return F.substr(F.array_join(blocks_over, ""), start - first * BLOCK + 1, stop - start)


def matches(text: Column, pattern: str, hint: str | None = None) -> Column:
    """All leftmost non-overlapping matches; a text without ``hint`` isn't searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(hint)), found).otherwise(F.array().cast("array<string>")) \
        if hint else found


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:stop`` of each span by start, then by the order of
    ``kinds``, joined by commas; an empty string for no span."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place"), s["stop"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
