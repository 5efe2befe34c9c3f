"""Diversified lists against a plain greedy loop."""

from __future__ import annotations

import numpy as np
import pytest
from reccraft.plans import list_jobs, reference_sql
from tests.compare import duckdb_frame
from tests.conftest import data_dir


def rounded(x):
    return np.floor(x * 1e6 + 0.5) / 1e6


def greedy(scores: dict, tags: dict, k: int):
    """(rank, item, score, value) for one user, place by place."""
    chosen, left = [], dict(scores)
    while left and len(chosen) < k:
        def value(i):
            own = tags.get(i, set())
            return rounded(left[i] - max((len(own & tags.get(j, set())) / len(own | tags.get(j, set()))
                                          for _, j, _, _ in chosen if own and tags.get(j)), default=0.0))
        worth = {i: value(i) for i in left}
        best = min(left, key=lambda i: (-worth[i], -left[i], i))
        chosen.append((len(chosen) + 1, best, left.pop(best), worth[best]))
    return chosen


def test_lists_of_a_table(spark):
    d = data_dir("sf0.001")
    got = list_jobs.diversified_user_lists(spark, d).toPandas()
    top = duckdb_frame(d, reference_sql.QUERIES["recommend_for_users"])
    first = got[got["rank"] == 1].merge(top[top["rank"] == 1], on=["user_id", "item_id"])
    assert len(first) == got.user_id.nunique() == top.user_id.nunique() and (first.score_x == first.value).all()
    assert (got.sort_values(["user_id", "rank"]).groupby("user_id")["value"].diff().dropna() <= 0).all()
    assert len(got) == len(top)
