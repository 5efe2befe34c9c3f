"""Fits on interactions and reproducible fits, against NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from reccraft.plans import model_jobs, reference_sql
from reccraft.sources import model_store
from tests.compare import duckdb_frame
from tests.conftest import data_dir

PAIRS_SQL = """SELECT user_id, item_id, count(DISTINCT event_id) AS n FROM rating_events
WHERE user_id BETWEEN 0 AND 2147483647 AND item_id BETWEEN 0 AND 2147483647 GROUP BY 1, 2"""


def vectors_of(factors, side):
    rows = factors[factors.side == side] if side else factors
    return {i: np.asarray(v, float) for i, v in zip(rows.id, rows.features)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_implicit_vectors_are_optimal_over_all_pairs(spark, scratch_dir, folder):
    factors = model_jobs.train_implicit_model(spark, data_dir(folder), scratch_dir).toPandas()
    users, items = vectors_of(factors, "user"), vectors_of(factors, "item")
    pairs = duckdb_frame(data_dir(folder), PAIRS_SQL)
    assert set(users) == set(pairs.user_id) and set(items) == set(pairs.item_id) and len(factors) == len(users) + len(items)
    w, ids = np.stack(list(items.values())), list(items)
    everywhere, off = w.T @ w, []
    for user, own in pairs.groupby("user_id"):
        y, c = np.stack([items[i] for i in own.item_id]), 1 + own.n.to_numpy(float)
        best = np.linalg.solve(everywhere + (y.T * (c - 1)) @ y + 0.1 * len(own) * np.eye(10), y.T @ c)
        off.append(np.linalg.norm(users[user] - best) / np.linalg.norm(best))
    assert max(off) < 0.01
    known = np.mean([users[u] @ items[i] for u, i in zip(pairs.user_id, pairs.item_id)])
    assert known > np.stack(list(users.values())).mean(axis=0) @ np.stack([items[i] for i in ids]).mean(axis=0)
    assert model_store.load_saved_model(spark, scratch_dir).users.count() == len(users)


def refit(pairs, vectors, key, other):
    found = {}
    for one, rows in pairs.groupby(key):
        y = np.stack([vectors[i] for i in rows[other]])
        found[one] = np.linalg.solve(y.T @ y + 0.1 * len(y) * np.eye(y.shape[1]), y.T @ rows.rating.to_numpy())
    return found


def test_exact_fit_of_a_table(spark):
    factors = model_jobs.fit_als_factors_exact(spark, data_dir("sf0.001")).toPandas()
    r = duckdb_frame(data_dir("sf0.001"), f"WITH {reference_sql.R} SELECT * FROM r")
    users, items = vectors_of(factors, "user"), vectors_of(factors, "item")
    assert set(users) == set(r.user_id) and set(items) == set(r.item_id)
    again = refit(r, items, "user_id", "item_id")
    assert all(np.allclose(users[u], again[u], rtol=1e-8, atol=1e-9) for u in users)
