"""Queries without a fixed answer, checked by their laws, by brute force in
NumPy, by round trips and by held-out accuracy."""

from __future__ import annotations

import dataclasses
import datetime
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from reccraft.operators import ratings as rops
from reccraft.plans import file_jobs, list_jobs, log_jobs, model_jobs, reference_sql
from reccraft.sources import model_store, storage
from tests.compare import duckdb_frame
from tests.conftest import data_dir

R_SQL = f"WITH {reference_sql.R} SELECT * FROM r"


def test_train_model_laws(spark, scratch_dir):
    d = data_dir("sf0.01")
    factors = model_jobs.train_model(spark, d, scratch_dir).toPandas()
    r = duckdb_frame(d, R_SQL)
    for side, col in (("user", "user_id"), ("item", "item_id")):
        got = factors[factors.side == side]
        assert got.id.is_unique
        assert set(got.id) == set(r[col])
        assert all(len(v) == 10 and np.isfinite(v).all() for v in got.features)
    u = {i: np.asarray(v) for i, v in zip(factors[factors.side == "user"].id, factors[factors.side == "user"].features)}
    it = {i: np.asarray(v) for i, v in zip(factors[factors.side == "item"].id, factors[factors.side == "item"].features)}
    pred = np.array([u[a] @ it[b] for a, b in zip(r.user_id, r.item_id)])
    rmse = np.sqrt(np.mean((pred - r.rating) ** 2))
    assert rmse < np.sqrt(np.mean((r.rating - r.rating.mean()) ** 2))
    runs = spark.read.parquet(f"{scratch_dir}/model_runs")
    assert {row.status for row in runs.collect()} == {"failed", "complete"}


def test_stopped_save_is_never_loaded(spark, scratch_dir):
    model = model_store.load_model(spark, data_dir("sf0.001"))
    started = datetime.datetime(2027, 1, 1, tzinfo=datetime.timezone.utc)
    stopping = dataclasses.replace(model, items=model.items.withColumn("features", F.raise_error(F.lit("stopped")).cast("array<double>")))
    with pytest.raises(Exception, match="stopped"):
        model_store.save_model(stopping, scratch_dir, started)
    with pytest.raises(ValueError):
        model_store.load_saved_model(spark, scratch_dir, model.model_id)
    model_store.save_model(model, scratch_dir, started)
    with pytest.raises(Exception, match="stopped"):
        model_store.save_model(dataclasses.replace(stopping, users=model.users.limit(5)), scratch_dir, started)
    loaded = model_store.load_saved_model(spark, scratch_dir)
    assert (loaded.users.count(), loaded.items.count()) == (model.users.count(), model.items.count())
    assert loaded.parameters == model.parameters


def test_nightly_lists(spark, scratch_dir):
    d = data_dir("sf0.001")
    kv = model_jobs.nightly_user_recommendations(spark, d, scratch_dir).toPandas()
    r = duckdb_frame(d, R_SQL)
    items = set(r.item_id)
    seen = r.groupby("user_id").item_id.apply(set).to_dict()
    got = {int(k.split(":")[1]): [int(x) for x in v.split(",")] for k, v in zip(kv.key, kv.value)}
    assert set(got) == {u for u in seen if items - seen[u]}
    for user, lst in got.items():
        assert len(lst) == len(set(lst)) == min(10, len(items - seen[user]))
        assert not set(lst) & seen[user]
    assert storage.read_latest(spark, f"{scratch_dir}/key_value").count() == len(kv)


def test_tune_grid_flags_lowest(spark):
    grid = model_jobs.tune_als_grid(spark, data_dir("sf0.001")).toPandas()
    assert list(zip(grid["rank"], grid.reg)) == [(r, g) for r in (5, 10, 20) for g in (0.01, 0.1, 1.0)]
    assert grid.is_best.sum() == 1
    assert grid.rmse[grid.is_best].iloc[0] == grid.rmse.min()


def test_model_quality_report(spark):
    d = data_dir("sf0.01")
    rep = {r.method: r for r in model_jobs.model_quality_report(spark, d).collect()}
    base = duckdb_frame(d, reference_sql.QUERIES["rating_metrics_baseline"]).iloc[0]
    mean = duckdb_frame(d, reference_sql.QUERIES["rating_metrics_global_mean"]).iloc[0]
    assert rep["baseline"].rmse == pytest.approx(base.rmse, rel=1e-9)
    assert rep["global_mean"].rmse == pytest.approx(mean.rmse, rel=1e-9)
    assert rep["global_mean"].n_scored == mean.n_scored
    assert rep["als"].rmse < rep["global_mean"].rmse


def _solve(pairs, vectors, reg):
    """Brute-force per-id least squares: x = (sum y y^T + reg n I)^-1 sum r y."""
    out = {}
    for key, group in pairs.groupby("key"):
        y = np.stack([vectors[i] for i in group.other])
        a = y.T @ y + reg * len(group) * np.eye(y.shape[1])
        out[key] = np.linalg.solve(a, y.T @ group.rating.to_numpy())
    return out


def _model_frames(d):
    sql = f"WITH {reference_sql.MODEL} SELECT 'user' AS side, id, v FROM uf UNION ALL SELECT 'item', id, v FROM itf"
    m = duckdb_frame(d, sql)
    users = {i: np.asarray(v) for s, i, v in m.itertuples(index=False) if s == "user"}
    items = {i: np.asarray(v) for s, i, v in m.itertuples(index=False) if s == "item"}
    return users, items


def test_fold_in_brute_force(spark):
    d = data_dir("sf0.01")
    users, items = _model_frames(d)
    r = duckdb_frame(d, R_SQL)
    r = r[~r.user_id.isin(list(users)) & r.item_id.isin(list(items))]
    expect = _solve(r.rename(columns={"user_id": "key", "item_id": "other"}), items, 0.1)
    got = {row.user_id: np.asarray(row.features) for row in model_jobs.fold_in_user_factors(spark, d).collect()}
    assert set(got) == set(expect)
    for k in expect:
        assert np.allclose(got[k], expect[k], atol=1e-9)


def test_als_sweeps_brute_force(spark):
    d = data_dir("sf0.001")
    _, items = _model_frames(d)
    r = duckdb_frame(d, R_SQL)
    r = r[r.item_id.isin(list(items))]
    y = {i: items[i] for i in set(r.item_id)}
    for _ in range(2):
        x = _solve(r.rename(columns={"user_id": "key", "item_id": "other"}), y, 0.1)
        y = _solve(r.rename(columns={"item_id": "key", "user_id": "other"}), x, 0.1)
    got = model_jobs.als_sweeps_from_saved_model(spark, d).collect()
    by_side = {(row.side, row.id): np.asarray(row.features) for row in got}
    assert len(by_side) == len(x) + len(y)
    for k, v in x.items():
        assert np.allclose(by_side[("user", k)], v, atol=1e-8)
    for k, v in y.items():
        assert np.allclose(by_side[("item", k)], v, atol=1e-8)


def test_approx_distinct_raters_error(spark):
    d = data_dir("sf0.01")
    got = log_jobs.approx_distinct_raters(spark, d).toPandas().set_index("item_id").n_users_approx
    exact = duckdb_frame(d, """SELECT item_id, count(DISTINCT user_id) AS n FROM rating_events
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1""").set_index("item_id").n
    assert set(got.index) == set(exact.index)
    rel = (got.reindex(exact.index) - exact).abs() / exact
    assert np.sqrt((rel ** 2).mean()) <= 0.05 and rel.max() <= 0.20


def test_approx_median_position(spark):
    d = data_dir("sf0.01")
    got = log_jobs.approx_median_rating(spark, d).toPandas().set_index("item_id").median_approx
    r = duckdb_frame(d, R_SQL)
    for item, vals in r.groupby("item_id").rating:
        v = np.sort(vals.to_numpy())
        n = len(v)
        allowed = set(v[int(np.floor(0.49 * n)):int(np.ceil(0.51 * n))]) | {v[int(np.ceil(n / 2)) - 1]}
        assert got[item] in allowed


def test_upsert_is_idempotent(spark, scratch_dir):
    d = data_dir("sf0.001")
    first = sorted(map(tuple, file_jobs.upsert_ratings(spark, d, scratch_dir).collect()))
    second = sorted(map(tuple, file_jobs.upsert_ratings(spark, d, scratch_dir).collect()))
    assert first == second


def test_upserts_in_steps_equal_one_merge(spark):
    def files(*rows):
        return spark.createDataFrame(rows, "user_id long, item_id long, rating double")

    def events(*rows):
        return spark.createDataFrame(
            [(u, i, r, datetime.datetime(2026, 1, day), e) for u, i, r, day, e in rows],
            "user_id long, item_id long, rating double, rated_at timestamp, event_id long")

    old, new = [(1, 1, 2.0), (1, 2, 3.0)], [(1, 2, 4.0), (5, 5, 1.0)]
    early, tied = [(1, 1, 5.0, 3, 10), (2, 2, 4.0, 3, 11)], [(1, 1, 1.0, 3, 12), (2, 2, 1.0, 2, 13)]
    first = rops.upsert_latest(None, files(*old), events(*early))
    steps = rops.upsert_latest(first, files(*old, *new), events(*tied)).collect()
    whole = rops.upsert_latest(None, files(*old, *new), events(*early, *tied)).collect()
    assert sorted(map(tuple, steps), key=lambda r: r[:2]) == sorted(map(tuple, whole), key=lambda r: r[:2])
    assert {r[:2]: r[2] for r in map(tuple, steps)} == {(1, 1): 1.0, (1, 2): 4.0, (2, 2): 4.0, (5, 5): 1.0}


def test_ingest_writes_ratings_and_quarantine(spark, scratch_dir):
    d = data_dir("odd")
    r = log_jobs.ingest_rating_events(spark, d, scratch_dir)
    q = storage.read_latest(spark, f"{scratch_dir}/quarantine")
    events = spark.read.parquet(f"{d}/rating_events.parquet")
    n_bad = events.filter(~rops.valid_event()).select("event_id").distinct().count()
    assert q.count() == n_bad and q.select("event_id").distinct().count() == n_bad
    assert r.count() == r.select("user_id", "item_id").distinct().count()
    again = log_jobs.ingest_rating_events(spark, d, scratch_dir)
    assert again.count() == r.count()


def test_member_lists_cover_every_member(spark):
    d = data_dir("sf0.01")
    fill = list_jobs.fill_cold_start(spark, d)
    members = spark.read.parquet(f"{d}/members.parquet").select("user_id").distinct().count()
    assert fill.select("user_id").distinct().count() == members


def _recall(approx, exact, key, other):
    got = set(zip(approx[key], approx[other]))
    want = set(zip(exact[key], exact[other]))
    return len(got & want) / len(want)


def test_approx_user_recommendations(spark):
    d = data_dir("sf0.01")
    approx = list_jobs.approx_user_recommendations(spark, d).toPandas()
    exact = duckdb_frame(d, reference_sql.QUERIES["recommend_for_users"])
    assert _recall(approx, exact, "user_id", "item_id") >= 0.9
    users, items = _model_frames(d)
    for row in approx.itertuples(index=False):
        assert row.score == np.floor(users[row.user_id] @ items[row.item_id] * 1e6 + 0.5) / 1e6 or \
            abs(row.score - users[row.user_id] @ items[row.item_id]) <= 1e-6
    r = duckdb_frame(d, R_SQL)
    seen = set(zip(r.user_id, r.item_id))
    assert not set(zip(approx.user_id, approx.item_id)) & seen
    for _, g in approx.groupby("user_id"):
        ordered = g.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, len(g) + 1))
        assert list(zip(-ordered.score, ordered.item_id)) == sorted(zip(-ordered.score, ordered.item_id))


def test_approx_similar_items(spark):
    d = data_dir("sf0.01")
    approx = list_jobs.approx_similar_items(spark, d).toPandas()
    exact = duckdb_frame(d, reference_sql.QUERIES["similar_items_by_factors"])
    assert _recall(approx, exact, "id", "neighbor_id") >= 0.9
    _, items = _model_frames(d)
    for row in approx.itertuples(index=False):
        a, b = items[row.id], items[row.neighbor_id]
        assert row.id != row.neighbor_id
        assert abs(row.similarity - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) <= 1e-6


@pytest.mark.parametrize("approx,exact,key,score", [
    (list_jobs.approx_similar_users, list_jobs.similar_users_by_factors, "id", "similarity"),
    (list_jobs.approx_recommend_for_items, list_jobs.recommend_for_items, "item_id", "score")])
def test_approx_lists_reach_the_exact_ones(spark, approx, exact, key, score):
    """At least nine tenths of the rows are as good as the last exact one."""
    got, best = (job(spark, data_dir("sf0.01")).toPandas() for job in (approx, exact))
    assert (got[score] >= got[key].map(best.groupby(key)[score].min())).sum() >= 0.9 * len(best)
    other = [c for c in got.columns if c not in (key, score, "rank")][0]
    same = got.merge(best, on=[key, other], suffixes=("", "_exact"))
    assert np.allclose(same[score], same[f"{score}_exact"], atol=1e-6) and not got.duplicated([key, other]).any()
    if key == "item_id":
        r = duckdb_frame(data_dir("sf0.01"), R_SQL)
        assert got.merge(r, on=["user_id", "item_id"]).empty
