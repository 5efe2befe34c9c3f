"""Approximate nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reccraft.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, rank int"


@pytest.mark.parametrize("sample", [vector_search.SAMPLE, 100])
def test_recall_and_order(spark, sample):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[100:400] = vectors[100]  # one very common vector
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found = vector_search.nearest_neighbours(docs, F.col("vec_id") % 20 == 0, 10, sample=sample).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        assert near["rank"].tolist() == list(range(1, 11)) and query not in set(near["id"])
        assert np.allclose(near["score"], exact[query, near["id"]], atol=1e-9)
        order = [i for i in np.lexsort((np.arange(3000), -exact[query])) if i != query][:10]
        hits += len({*order} & {*near["id"]})
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (20, [0.5, 0.5], 0), (1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, None], 0),
            (4, [float("nan"), 1.0], 0), (5, [1.0], 0), (6, [2.0, 0.0], 0), (None, [1.0, 1.0], 0), (7, [], 0)]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in found) == \
        [(0, 1, 6, 2.0), (0, 2, 20, 0.5), (20, 1, 6, 1.0), (20, 2, 0, 0.5)]
    assert vector_search.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_large_lists_are_split(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 8))
    rows = spark.createDataFrame([(i, v.tolist(), [i]) for i, v in enumerate(vectors)], "id long, vector array<double>, ids array<long>")
    assert 50 <= len(vector_search.build_index(rows, 5, sample=100).centroids) <= 80


def test_repeated_rows_repeat_their_list(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    found = vector_search.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in found) == [(0, 1, 1), (0, 1, 1), (0, 2, 2), (0, 2, 2)]
