"""Streaming jobs: order, resume after a stop and replay of a batch change nothing.

The log is split by event_id into four files that land newest first, each with
some deliveries of the next one repeated; the stream sees two, stops, then sees
the rest. Finally the last batch's commit record is removed so the engine runs
that batch again with the same id.
"""

from __future__ import annotations

import dataclasses
import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reccraft.plans import reference_sql
from reccraft.session import checkpoint
from reccraft.sources import model_store
from reccraft.streaming import jobs
from reccraft.streaming.sinks import MergeSink
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir

FOLDER = "sf0.01"


def _slices(spark, n=4, folder=FOLDER):
    table = pq.read_table(os.path.join(data_dir(folder), "rating_events.parquet")).sort_by("event_id")
    size = -(-table.num_rows // n)
    parts = [pa.concat_tables([table.slice(i * size, size), table.slice((i + 1) * size, 40)]) for i in range(n)]
    return parts[::-1]


def _write(part, folder, i):
    pq.write_table(part, os.path.join(folder, f"rating_events_{i:03d}.parquet"))


def _complete(query):
    query.awaitTermination()
    query.stop()
    assert query.exception() is None


STARTERS = {
    "stream_latest_rating_per_pair": (jobs.start_latest_ratings, jobs.latest_ratings_table),
    "stream_ratings_ingest": (jobs.start_ratings_ingest, jobs.ratings_table),
    "stream_item_rating_stats": (jobs.start_item_stats, jobs.item_stats_table),
    "stream_daily_rating_counts": (jobs.start_daily_counts, jobs.daily_counts_table),
}


@pytest.mark.parametrize("name", sorted(STARTERS))
def test_resume_and_replay(spark, name):
    start, result = STARTERS[name]
    source = tempfile.mkdtemp(prefix="stream-src-")
    paths = jobs.StreamPaths.under(tempfile.mkdtemp(prefix="stream-out-"))
    parts = _slices(spark)
    for i in range(2):
        _write(parts[i], source, i)
    _complete(start(spark, source, paths, max_files_per_trigger=1))
    for i in range(2, 4):
        _write(parts[i], source, i)
    _complete(start(spark, source, paths, max_files_per_trigger=1))
    commits = sorted(glob.glob(os.path.join(paths.checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) >= 4
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _complete(start(spark, source, paths, max_files_per_trigger=1))

    expected = duckdb_frame(data_dir(FOLDER), reference_sql.QUERIES[name])
    assert_same_rows(result(spark, paths).toPandas(), expected)


@pytest.mark.parametrize("name", [*sorted(STARTERS), "stream_top_items_approx"])
def test_folder_of_part_files(spark, scratch_dir, name):
    os.makedirs(f"{scratch_dir}/rating_events.parquet")
    for i, part in enumerate(_slices(spark)):
        pq.write_table(part, f"{scratch_dir}/rating_events.parquet/part-{i}.parquet")
    job = getattr(jobs, name)
    in_parts = job(spark, scratch_dir, f"{scratch_dir}/a").toPandas()
    assert len(in_parts)
    assert_same_rows(in_parts, job(spark, data_dir(FOLDER), f"{scratch_dir}/b").toPandas())


def test_user_lists_after_a_stop_equal_one_pass(spark, scratch_dir):
    """Files land newest first with repeats, and the stream stops in between;
    the lists are those of a fit to the whole log at once."""
    model = model_store.load_model(spark, data_dir("sf0.001"))
    model = dataclasses.replace(model, items=checkpoint(model.items))
    source, paths = f"{scratch_dir}/log", jobs.StreamPaths.under(f"{scratch_dir}/out")
    os.makedirs(source)
    parts = _slices(spark, folder="sf0.001")
    for several in (parts[:2], parts[2:]):
        for part in several:
            _write(part, source, len(os.listdir(source)))
        _complete(jobs.start_user_lists(spark, source, paths, model, max_files_per_trigger=1))
    got = jobs.user_lists_table(spark, paths, model).toPandas()

    r = duckdb_frame(data_dir("sf0.001"), f"WITH {reference_sql.R} SELECT * FROM r")
    items = {row.id: np.array(row.features) for row in model.items.collect()}
    ids = np.array(sorted(items))
    vectors, expected = np.stack([items[i] for i in ids]), []
    for user, rated in r.groupby("user_id"):
        known = rated[rated.item_id.isin(items)]
        if len(known):
            y = np.stack([items[i] for i in known.item_id])
            x = np.linalg.solve(y.T @ y + 0.1 * len(y) * np.eye(10), y.T @ known.rating.to_numpy())
            scores = np.floor(vectors @ x * 1e6 + 0.5) / 1e6
            best = [i for i in np.lexsort((ids, -scores)) if ids[i] not in set(rated.item_id)][:10]
            expected += [(user, ids[i], scores[i], rank + 1) for rank, i in enumerate(best)]
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns), tol=2e-6)


def test_top_items_within_bounds(spark):
    source = tempfile.mkdtemp(prefix="stream-src-")
    paths = jobs.StreamPaths.under(tempfile.mkdtemp(prefix="stream-out-"))
    for i, part in enumerate(_slices(spark)):
        _write(part, source, i)
    # A small summary makes the bound bite: error at most N / (capacity + 1).
    _complete(jobs.start_top_items(spark, source, paths, capacity=50, max_files_per_trigger=1))
    got = jobs.top_items_table(spark, paths).toPandas()
    exact = duckdb_frame(data_dir(FOLDER), """
        SELECT item_id, count(*) AS n FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
        WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating) AND rating BETWEEN 1 AND 5
        GROUP BY item_id ORDER BY n DESC, item_id""")
    total = int(exact["n"].sum())
    true = dict(zip(exact["item_id"], exact["n"]))
    assert list(got["rank"]) == list(range(1, 11))
    for item, approx in zip(got["item_id"], got["count_approx"]):
        assert 0 <= true[item] - approx <= total / 51
    tenth = exact["n"].iloc[9]
    must = set(exact.loc[exact["n"] > tenth + 0.002 * total, "item_id"])
    assert must <= set(got["item_id"])


def test_merge_sink_compaction_and_replay(spark):
    root = tempfile.mkdtemp(prefix="merge-sink-")
    sink = MergeSink(root, ["k"], {"n": "sum", "m": "max"},
                     lambda b: b.groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("m")),
                     compact_every=2)
    batches = [[(1, 5), (2, 1)], [(1, 7)], [(3, 2), (2, 9)], [(1, 1)], [(3, 4), (4, 0)]]
    frames = [spark.createDataFrame(rows, "k int, v int") for rows in batches]
    for i, df in enumerate(frames):
        sink(df, i)
    sink(frames[3], 3)  # replayed after a failure
    sink(frames[1], 1)  # replayed below a snapshot
    got = sorted(map(tuple, sink.read(spark).collect()))
    assert got == [(1, 3, 7), (2, 2, 9), (3, 2, 4), (4, 1, 0)]
    sink(frames[3], 3)  # replayed after its snapshot was written
    assert sorted(map(tuple, sink.read(spark).collect())) == got
    upto = sorted(map(tuple, sink.read(spark, upto=2).collect()))
    assert upto == [(1, 2, 7), (2, 2, 9), (3, 1, 2)]
