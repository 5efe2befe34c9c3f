"""Exact vector search, ranked lexical search and whitening against brute force,
on small rows made here, odd ones among them, and on whole tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reccraft.llm import exact_search, jobs, lexical_search, whitening
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def complete(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def best_by_comparing_all(rows, asks, count):
    """(query, rank, id, score) from every pair."""
    found = []
    for q, a in rows.items():
        if asks(q):
            near = sorted((-float(np.dot(a, b)), i) for i, b in rows.items() if i != q)[:count]
            found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_largest_inner_products_on_odd_rows(spark, block_bytes):
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-9, 9, 5).astype(float).tolist() for i in range(0, 120)}
    rows |= {i: [3.0, 1.0, 0.0, 2.0, -1.0] for i in range(200, 240)}  # one vector that many rows share
    rows |= {300: [0.0] * 5, 301: [-1.0] * 5}
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0, 1.0]), (402, [math.nan] * 5), (403, [math.inf, 0.0, 0.0, 0.0, 0.0]), (None, [9.0] * 5)]
    data = [(i, v, "x", i) for i, v in [*rows.items(), *odd, (200, rows[200])]]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, least string, id long")
    got = exact_search.largest_inner_products(table, F.col("vec_id") % 10 == 0, 4, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got)) == best_by_comparing_all(rows, lambda q: q % 10 == 0, 4)


def test_ball_tree_visits_every_vector_that_can_win():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 5
    vectors = np.round(np.repeat(centres, 70, axis=0) + rng.normal(size=(420, 8)), 2)
    tree = exact_search.BallTree.over(np.arange(420), vectors, leaf=8)
    assert sorted(tree.ids) == list(range(420)) and np.diff(tree.edges).max() <= 8
    results = exact_search.Results(np.arange(420), vectors, np.full(420, -np.inf), 3)
    results.search(tree)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert np.allclose(results.scores, -np.sort(-scores, axis=1)[:, :3])


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0])], [(50, None)]])
def test_largest_inner_products_without_neighbours(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert exact_search.largest_inner_products(table, F.col("vec_id") > 0).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_inner_products_of_a_table(spark, folder):
    table = pd.read_parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = {int(i): np.floor(256 * np.asarray(v, float)) for i, v in zip(table["vec_id"], table["embedding"]) if complete(v)}
    got = jobs.top_inner_products(spark, data_dir(folder))
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == best_by_comparing_all(rows, lambda q: q % 50 == 0, 5)


def ranked_by_scoring_all(docs, items, count=50):
    """(item, rank, doc, score) by the scoring rule, for (id, text) pairs."""
    found = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in docs]
    known, all_terms = sum(map(bool, found)), sum(f.total() for f in found)
    held, results = Counter(t for f in found for t in f), []
    for item, text in items:
        scores = {}
        for (doc, _), f in zip(docs, found):
            m = 50 + 50 * f.total() * known // max(1, all_terms)
            scores[doc] = sum(math.floor(1000 * math.log((2 * known + 2) / (2 * held[t] + 1))) * (10**9 * f[t] // (1000 * f[t] + 20 * m))
                              for t in set(TERM.findall((text or "").translate(LOWER))))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:count]
        results += [(item, rank + 1, d, -s) for rank, (s, d) in enumerate(best)]
    return sorted(results)


def test_rank_documents_on_odd_rows(spark):
    words = ["Ähre", "bee", "BEE", "c3po", "dog", "eel", "fox", "naïve", "gnu\u0000hen", "K"]
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(300)]
    docs += [(i, "bee dog eel") for i in range(1000, 1100)]  # many equal texts
    docs += [(2000, None), (2001, ""), (2002, "?! --"), (2003, "fox " * 200_000), (2004, "only here")]
    items = [(1, "bee, dog!"), (2, "NAÏVE naïve k"), (3, None), (4, "unheard of"), (5, "fox eel hen"), (6, "here")]
    columns = "text string, id long, items string, rank int"
    given = spark.createDataFrame([(i, t, i, "x", 0) for i, t in docs], f"doc_id long, {columns}").repartition(5)
    asked = spark.createDataFrame([(i, t, i, "x", 0) for i, t in items], f"item_id long, {columns}")
    got = lexical_search.rank_documents(given, asked, 20).collect()
    assert sorted(map(tuple, got)) == ranked_by_scoring_all(docs, items, 20)


def test_rank_documents_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    assert len(lexical_search.rank_documents(docs, items).collect()) == 1


def test_items_in_several_sets_give_the_same_ranks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(6)], "item_id long, text string")
    once = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 15)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == once


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_documents_of_a_table(spark, folder):
    docs, items = (pd.read_parquet(f"{data_dir(folder)}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = ranked_by_scoring_all(list(zip(docs["doc_id"], docs["text"])), list(zip(items["item_id"], items["text"])))
    got = jobs.ranked_documents(spark, data_dir(folder))
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == expected


def components_by_solving(x: np.ndarray, count: int):
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(x.T, bias=True)))
    return values[::-1][:count], vectors[:, ::-1][:, :count]


@pytest.mark.parametrize("width", [3, 80])
def test_whitening_matches_a_direct_solution(spark, width):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, width)) * np.linspace(1, 3, width) + 50
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, embedding array<double>").repartition(4)
    model = whitening.fit_whitening(table, 6)
    values, vectors = components_by_solving(x, 6)
    assert np.allclose(model.variances, values, rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1, atol=1e-12)
    assert model.identity_error < 1e-9
    first = np.array(table.filter("id = 0").select(model.apply(F.col("embedding")).alias("w")).first()["w"])
    expected = (x[0] - x.mean(axis=0)) @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(first), np.abs(expected), atol=1e-8)


def test_whitening_of_flat_data(spark):
    """Directions without variance are left out; equal rows have none at all."""
    line = spark.createDataFrame([([float(i), 2.0 * i, 5.0],) for i in range(9)], "embedding array<double>")
    assert len(whitening.fit_whitening(line).variances) == 1
    model = whitening.fit_whitening(line.limit(1))
    assert len(model.variances) == 0 and line.limit(1).select(model.apply(F.col("embedding"))).first()[0] == []
    assert whitening.fit_whitening(line.limit(0)) is None


def test_comparable_vectors(spark):
    rows = [([1.0, 2.0],), ([3.0, None],), (None,), ([math.nan, 1.0],), ([4.0],), ([],), ([5.0, 6.0],)]
    table = spark.createDataFrame(rows, "embedding array<double>")
    assert [r[0] for r in whitening.comparable(table, "embedding").collect()] == [[1.0, 2.0], [5.0, 6.0]]


def test_squared_deviation_stays_exact():
    x = np.array([[100_123.0, 99_001.0], [100_000.0, 100_777.0]])
    for rows in (7, 10**8, 10**13):
        sums = np.array([100_050.0, 100_010.0]) * rows + 3
        exact = [sum((rows * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
        assert jobs.squared_deviation(x, rows, sums) == [n if n < 2**63 else None for n in exact]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings_of_a_table(spark, folder):
    table = pd.read_parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = {int(i): np.floor(1024 * np.asarray(v, float)) + 100_000 for i, v in zip(table["vec_id"], table["embedding"]) if complete(v)}
    x = np.stack(list(rows.values()))
    values, vectors = components_by_solving(x, 8)
    got = jobs.whitened_embeddings(spark, data_dir(folder)).toPandas()
    assert len(got) == 8 * len(x) and (got["n"] == len(x)).all() and got["identity_error"].max() < 1e-6
    sums = x.sum(axis=0).astype(np.int64)
    deviation = dict(zip(rows, ((len(x) * x.astype(np.int64) - sums) ** 2).sum(axis=1)))
    assert (got["deviation"] == got["vec_id"].map(deviation)).all()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    assert np.allclose(wide * np.sign((wide * expected).sum(axis=0)), expected, atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(np.cov(x.T, bias=True)))
