"""Chances of random walks against a dense solution in NumPy."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from reccraft.plans import list_jobs, reference_sql
from tests.compare import duckdb_frame
from tests.conftest import data_dir


def chances(pairs):
    """(users, items, probability that a walk from a user ends at an item)."""
    users, items = np.unique(pairs.user_id), np.unique(pairs.item_id)
    a = np.zeros((len(users), len(items)))
    a[np.searchsorted(users, pairs.user_id), np.searchsorted(items, pairs.item_id)] = 1
    first, back = a / a.sum(axis=1, keepdims=True), (a / a.sum(axis=0)).T
    return users, items, a > 0, 0.5 * first @ np.linalg.inv(np.eye(len(items)) - 0.5 * back @ first)


def check(got, pairs, asked, k=10):
    users, items, rated, true = chances(pairs)
    assert not got.duplicated(["user_id", "item_id"]).any() and set(got.user_id) <= set(asked)
    for user in asked:
        row = np.searchsorted(users, user)
        open_ = np.where(rated[row] | (true[row] < 1e-12), -1, true[row])
        own = got[got.user_id == user].sort_values("rank")
        at = np.searchsorted(items, own.item_id)
        assert len(own) == min(k, (open_ > 0).sum()) and (open_[at] > 0).all()
        assert np.allclose(own.score, open_[at], rtol=1e-3)
        if len(own):
            assert np.delete(open_, at).max(initial=0) <= own.score.min() * 1.001
        assert list(zip(-own.score, own.item_id)) == sorted(zip(-own.score, own.item_id))


def test_walks_over_a_table(spark):
    d = data_dir("sf0.01")
    r = duckdb_frame(d, f"WITH {reference_sql.R} SELECT * FROM r")
    new = duckdb_frame(d, f"WITH {reference_sql.R}, {reference_sql.MODEL} SELECT DISTINCT user_id FROM r WHERE user_id NOT IN (SELECT id FROM uf)")
    check(list_jobs.graph_walk_user_lists(spark, d).toPandas(), r, sorted(new.user_id))
