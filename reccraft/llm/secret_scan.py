"""Secrets in text, with weak candidates linked to their complementary parts.

Strong candidates stand on their own: assignments to names such as
``password``, access identifiers and long hexadecimal strings. Many
credentials come in parts that prove little alone: a 40-character key may be
any checksum, an endpoint any address. Such weak candidates are reported only
where a complementary part lies within the same scope, a stretch of ``SCOPE``
code points from its start and its end. An endpoint needs an access identifier
or an assigned secret; a key needs an access identifier or an endpoint so
confirmed. Two weak candidates never confirm each other.

Linking is an interval join of each document's parts with themselves. Of all
parts of a kind that start before a candidate, the one that ends last is the
nearest, and of those that start after it, the first. Both are running
extremes over the parts in order, so the work grows with the text only.
Everything is DataFrame code that runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reccraft.llm.spans import matches, spans_of

SCOPE = 200

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]+"
_HEX = r"[0-9a-f]{16,}"
_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
_ENDPOINT = r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]{4,}"

STRONG = ["assign", "access", "hex"]
WEAK = ["key", "endpoint"]
KINDS = STRONG + WEAK
_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "hex": _HEX, "key": _KEY, "endpoint": _ENDPOINT}
_HINTS = {"access": "AKIA", "endpoint": "://"}

_CONFIRM = {
    "assign": lambda v: F.length(F.regexp_extract(v, _ASSIGN, 2)) >= 12,
    "access": lambda v: F.length(v) >= 18,
    # A key mixes cases and digits; a long word or a decimal number doesn't.
    "key": lambda v: v.rlike("[a-z]") & v.rlike("[A-Z]") & v.rlike("[0-9]"),
}

# The kinds that a weak candidate needs a confirmed part of in its scope. They
# are settled in this order.
_COMPLEMENTS = {"endpoint": ["access", "assign"], "key": ["access", "endpoint"]}


def _parts_of_kind(text: Column, kind: str) -> Column:
    spans = spans_of(text, _PATTERNS[kind], F.col(f"_found.{kind}"))
    if kind in _CONFIRM:
        spans = F.filter(spans, lambda s: _CONFIRM[kind](s["value"]))
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["stop"]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "secrets") -> DataFrame:
    """(key, into) for every row: ``into`` is an array of (kind, start, stop).

    Spans are in code points, ``stop`` exclusive, in no fixed order. Null and
    empty texts have none. Repeated rows and rows without a key are told apart
    by their place in the input, so each returns its own spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), whole.alias("_text"),
                        F.struct(*(matches(whole, _PATTERNS[k], _HINTS.get(k)).alias(k) for k in KINDS)).alias("_found"))
    parts = found.select("_row", "_key", F.explode_outer(
        F.when(F.greatest(*(F.size(f"_found.{k}") for k in KINDS)) > 0, F.concat(*(_parts_of_kind(F.col("_text"), k) for k in KINDS)))).alias("part"))

    before = Window.partitionBy("_row").orderBy("part.start").rangeBetween(Window.unboundedPreceding, 0)
    # Descending, as a frame up to the partition's end is computed anew for every row.
    after = Window.partitionBy("_row").orderBy(F.desc("part.start")).rangeBetween(Window.unboundedPreceding, 0)

    def within_scope(kind: str) -> Column:
        of_kind = F.col("linked") & (F.col("part.kind") == kind)
        last_stop = F.max(F.when(of_kind, F.col("part.stop"))).over(before)
        next_start = F.min(F.when(of_kind, F.col("part.start"))).over(after)
        return F.coalesce(F.col("part.start") - last_stop <= SCOPE, F.lit(False)) | \
            F.coalesce(next_start - F.col("part.stop") <= SCOPE, F.lit(False))

    parts = parts.withColumn("linked", F.col("part.kind").isin(STRONG))
    for kind, needs in _COMPLEMENTS.items():
        parts = parts.withColumn("linked", F.col("linked") | (
            (F.col("part.kind") == kind) & F.greatest(*map(within_scope, needs))))
    kept = F.when(F.col("linked"), F.col("part"))
    return (parts.withColumn("kept", kept).groupBy("_row").agg(F.first("_key").alias(key), F.collect_list("kept").alias(into))
            .drop("_row"))
