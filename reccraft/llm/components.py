"""Connected components of an edge list, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.session import checkpoint


def _links_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``both_ways``: all neighbours count and the larger ones are linked anew;
    otherwise only smaller neighbours count, and the node is linked as well.
    The least is aggregated before the join, so a node with very many
    neighbours costs no more per edge than any other.
    """
    if both_ways:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        linked = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        linked = moved.unionAll(least.select("a", F.col("root").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list that isn't
    the least node of its component; ``component`` is that least node.

    Nodes without an edge to another node don't appear. Each step contracts
    trees towards their least node, so the number of steps grows with the
    logarithm of a component's size, not with its diameter. Edges with a null
    end are ignored. Every step is checkpointed, so a lost executor costs one
    step at most.
    """
    larger, smaller = F.greatest(a, b), F.least(a, b)
    current = checkpoint(edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                         .select(larger.alias("a"), smaller.alias("b")).distinct())
    state = _digest(current)
    while True:
        after = checkpoint(_links_to_least(_links_to_least(current, True), False))
        after_state = _digest(after)
        if after_state == state:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current, state = after, after_state


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
