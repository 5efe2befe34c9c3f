"""Replays of the past, error bars and erasure, against DuckDB and NumPy."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reccraft.operators import bootstrap
from reccraft.plans import privacy_jobs, reference_sql
from reccraft.sources import storage
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir

# The popular method alone, with events parted by arrival instead of the hash split.
POPULAR_BY_TIME = f"""WITH train AS (WITH {reference_sql.R.replace("FROM rating_events", "FROM before")} SELECT * FROM r),
test AS (WITH {reference_sql.R.replace("FROM rating_events", "FROM after")} SELECT * FROM r ANTI JOIN train USING (user_id, item_id)),
pos AS (SELECT item_id, count(*) AS n FROM train GROUP BY 1),
lists AS (
  SELECT user_id, item_id, rank FROM (
    SELECT u.user_id, p.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.item_id) AS rank
    FROM (SELECT DISTINCT user_id FROM test) u CROSS JOIN pos p
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.item_id = p.item_id))
  WHERE rank <= 10),
{reference_sql.RANKING}"""


@pytest.mark.parametrize("size,group", [(37, 4096), (900, 50)])
def test_bootstrap_matches_numpy(spark, size, group):
    x = np.random.default_rng(1).exponential(size=size)
    table = spark.createDataFrame([(i, float(v), -float(v)) for i, v in enumerate(x)], "id long, a double, b double")
    got = [bootstrap.bootstrap_means(df, "id", ["a", "b"], group_size=group).toPandas().set_index("name")
           for df in (table, table.orderBy(F.rand(5)).repartition(3))]
    assert got[0].equals(got[1].loc[got[0].index])
    means = np.sort(x[np.random.default_rng(2).integers(size, size=(40_000, size))].mean(axis=1))
    a, b = got[0].loc["a"], got[0].loc["b"]
    assert a["n"] == size and np.isclose(a["mean"], x.mean())
    assert 0.01 < (means < a["low"]).mean() < 0.04 and 0.96 < (means < a["high"]).mean() < 0.99
    assert np.isclose(b["low"], -a["high"]) and np.isclose(b["high"], -a["low"])


def test_draws_add_up():
    edges = np.r_[0, np.cumsum([5, 0, 80, 3, 12])]
    shares = np.stack([bootstrap.draws_of_group(edges, g, 500, 1) for g in range(5)])
    assert (shares.sum(axis=0) == 100).all() and (shares[1] == 0).all()
    assert np.allclose(shares.mean(axis=1), [5, 0, 80, 3, 12], atol=0.8)


def test_intervals_without_rows(spark):
    rows = bootstrap.bootstrap_means(spark.createDataFrame([], "id long, a double"), "id", ["a"]).collect()
    assert [tuple(r) for r in rows] == [("a", 0, None, None, None)]


def test_purged_tables_keep_all_other_rows(spark, scratch_dir):
    d, out = data_dir("odd"), f"{scratch_dir}/purged"
    removed = privacy_jobs.purge_deleted_accounts(spark, d, out).toPandas().groupby("source")["n_rows"].sum()
    purged = storage.read_tables(spark, out)
    assert set(purged) == {"rating_events", "user_factors", "rating_lines"}
    for name, table in purged.items():
        before = spark.read.parquet(f"{d}/{name}.parquet")
        assert before.count() - table.count() == removed.get(name, 0)
        assert table.exceptAll(before.select(table.columns)).isEmpty()
        table.write.parquet(f"{scratch_dir}/again/{name}.parquet")
    os.symlink(f"{d}/members.parquet", f"{scratch_dir}/again/members.parquet")
    assert privacy_jobs.purge_deleted_accounts(spark, f"{scratch_dir}/again", f"{scratch_dir}/twice").isEmpty()


def test_a_stop_between_tables_leaves_the_old_ones_in_use(spark, scratch_dir):
    old = {"a": spark.range(3), "b": spark.range(4)}
    storage.switch_tables(old, scratch_dir)
    broken = spark.range(9).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        storage.switch_tables({"a": spark.range(8), "b": broken}, scratch_dir)
    assert {name: df.count() for name, df in storage.read_tables(spark, scratch_dir).items()} == {"a": 3, "b": 4}
