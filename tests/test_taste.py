"""Reasons for recommendations and groups of like taste, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from reccraft.plans import list_jobs, reference_sql
from reccraft.sources import model_store, storage
from tests.compare import duckdb_frame
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reasons_add_most_to_the_score(spark, folder):
    d = data_dir(folder)
    got = list_jobs.recommendation_reasons(spark, d).toPandas()
    lists = duckdb_frame(d, reference_sql.QUERIES["recommend_for_users"])
    assert len(got.merge(lists, on=["user_id", "rank", "item_id"])) == len(lists) == len(got)
    items = {r.id: np.array(r.features) for r in model_store.load_model(spark, d).items.collect()}
    r = duckdb_frame(d, f"WITH {reference_sql.R} SELECT * FROM r")
    rated = {u: g[g.item_id.isin(items)] for u, g in r.groupby("user_id")}
    for user, own in got.groupby("user_id"):
        pairs = rated.get(user)
        if pairs is None or pairs.empty:
            assert own.reason_item_id.isna().all() and own.weight.isna().all()
            continue
        y = np.stack([items[i] for i in pairs.item_id])
        inverse, liked = np.linalg.inv(y.T @ y + 0.1 * len(y) * np.eye(10)), pairs.rating.to_numpy() >= 4
        for row in own.itertuples():
            weights = np.where(liked, pairs.rating.to_numpy() * (y @ inverse @ items[row.item_id]), -1)
            if weights.max() < 1e-6:
                assert np.isnan(row.weight) or row.weight <= 2e-6
            else:
                assert abs(row.weight - weights.max()) <= 2e-6
                assert abs(weights[list(pairs.item_id).index(row.reason_item_id)] - weights.max()) <= 2e-6


def test_segments_of_a_table(spark, scratch_dir):
    got = list_jobs.taste_segments(spark, data_dir("sf0.01"), scratch_dir).toPandas().set_index("user_id")
    vectors = {r.id: np.array(r.features) for r in model_store.load_model(spark, data_dir("sf0.01")).users.collect()}
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items() if np.any(v)}
    assert set(got.index) == set(unit) and set(got.segment) == set(range(20))
    x, own = np.stack([unit[i] for i in got.index]), got.segment.to_numpy()
    centres = np.stack([x[own == s].mean(axis=0) for s in range(20)])
    away = np.linalg.norm(x[:, None] - centres, axis=2)
    assert np.allclose(got.distance, away[np.arange(len(x)), own])
    assert (away.min(axis=1) < got.distance - 1e-9).mean() <= 0.02
    stored = {r.segment: r.centre for r in storage.read_latest(spark, f"{scratch_dir}/centres").collect()}
    assert all(np.allclose(stored[s], centres[s]) for s in range(20))
    again = list_jobs.taste_segments(spark, data_dir("sf0.01"), scratch_dir).toPandas().set_index("user_id")
    assert (again.segment.loc[got.index] == got.segment).all()
