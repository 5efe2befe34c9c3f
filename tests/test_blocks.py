"""Blocks of vectors and of ratings: the same answers as brute force, without copies that grow with the table."""

from __future__ import annotations

import numpy as np
import pytest

from reccraft.operators import topk
from reccraft.operators.topk import block_top_k


def _vectors(spark, x: np.ndarray):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id bigint, features array<double>")


def test_top_k_of_many_queries_copies_no_vectors_for_each_block(spark):
    rng = np.random.default_rng(5)
    users, items = rng.integers(-3, 4, (9000, 4)).astype(float), rng.integers(-3, 4, (2500, 4)).astype(float)
    seen = {(int(u), int(i)) for u, i in zip(rng.integers(0, 9000, 4000), rng.integers(0, 2500, 4000))}
    found = block_top_k(_vectors(spark, users), _vectors(spark, items), 5,
                        exclude=spark.createDataFrame(sorted(seen), "query_id bigint, candidate_id bigint"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    scores = users @ items.T
    scores[tuple(np.array(sorted(seen)).T)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    got = {(r.query_id, r.rank): (r.candidate_id, r.score) for r in found.collect()}
    assert got == {(u, n + 1): (int(i), scores[u, i]) for u, row in enumerate(best) for n, i in enumerate(row)}


def test_single_precision_only_sorts_out_what_cannot_be_listed(spark):
    rng = np.random.default_rng(8)
    q, c = rng.normal(size=(40, 6)), rng.normal(size=(3000, 6))
    c[1:] = c[0] + 1e-5 * c[1:]  # scores that single precision can hardly tell apart
    near_q, near_c, error = topk._rough(q, c)
    assert near_q.dtype == near_c.dtype == np.float32
    assert (np.abs(near_q @ near_c.T - q @ c.T) <= error[:, None]).all()
    assert topk._rough(q * 1e30, c)[0].dtype == np.float64
    scores = np.floor(q @ c.T * 1e6 + 0.5) / 1e6
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    found = block_top_k(_vectors(spark, q), _vectors(spark, c), 5).collect()
    assert {(r.query_id, r.rank): r.candidate_id for r in found} == {(u, n + 1): int(i) for u, row in enumerate(best) for n, i in enumerate(row)}
