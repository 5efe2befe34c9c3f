"""Operators on small hand-built inputs with hand-computed answers, including
bad input, ties, empty input and the rounding rule."""

from __future__ import annotations

import glob
import math
import os

import pyspark
import pytest
from pyspark.sql import functions as F

from reccraft.__main__ import main, named_jobs
from reccraft.functions import round6
from reccraft.operators import baseline as bops
from reccraft.operators import metrics as mops
from reccraft.operators import popular as pops
from reccraft.operators import ratings as rops
from reccraft.operators import stats as sops
from reccraft.operators.topk import block_top_k
from reccraft.sources import rating_lines as lines

SMALL = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 1.0), (3, 30, 3.0)]


def ratings(spark, rows=SMALL):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def test_round6_matches_floor_rule(spark):
    df = spark.createDataFrame([(0.0078125,), (0.5000005,), (-0.0000001,)], "x double")
    got = [r[0] for r in df.select(round6(F.col("x"))).collect()]
    assert got == [0.007813, 0.5, 0.0]


def test_baseline_biases_by_hand(spark):
    model = bops.fit_baseline(ratings(spark))
    items = {r.item_id: r.b_i for r in model.item_bias.collect()}
    users = {r.user_id: r.b_u for r in model.user_bias.collect()}
    assert items == pytest.approx({10: 1.5, 20: -1.0, 30: -0.5})
    assert users == pytest.approx({1: 0.75, 2: -0.5, 3: -0.25})


def test_rating_metrics_by_hand(spark):
    df = spark.createDataFrame([(5.0, 4.0), (3.0, 3.0), (1.0, 3.0), (2.0, None)], "rating double, prediction double")
    m = mops.rating_metrics(df).first()
    assert m.rmse == pytest.approx(1.290994, abs=1e-6)
    assert m.mse == pytest.approx(1.666667, abs=1e-6)
    assert m.mae == pytest.approx(1.0)
    assert m.r2 == pytest.approx(0.375)
    assert (m.n_scored, m.n_unscored) == (3, 1)


def test_rating_metrics_constant_labels_and_nothing_scored(spark):
    same = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "rating double, prediction double")
    assert mops.rating_metrics(same).first().r2 is None
    none = spark.createDataFrame([(3.0, None)], "rating double, prediction double")
    m = mops.rating_metrics(none).first()
    assert m.rmse is None and m.r2 is None and m.n_unscored == 1


def test_ranking_metrics_by_hand(spark):
    recs = spark.createDataFrame([(1, 10, 1), (1, 20, 2), (1, 30, 3)], "user_id bigint, item_id bigint, rank int")
    test = spark.createDataFrame([(1, 10, 5.0), (1, 30, 4.0)], "user_id bigint, item_id bigint, rating double")
    m = mops.ranking_metrics(recs, test, k=3).first()
    assert m.n_users == 1
    assert m.precision_at_k == pytest.approx(0.666667, abs=1e-6)
    assert m.recall_at_k == pytest.approx(1.0)
    assert m.map_at_k == pytest.approx(0.833333, abs=1e-6)
    assert m.ndcg_at_k == pytest.approx(0.919721, abs=1e-6)


def test_ranking_metrics_user_without_list_scores_zero(spark):
    recs = spark.createDataFrame([(1, 10, 1)], "user_id bigint, item_id bigint, rank int")
    test = spark.createDataFrame([(1, 10, 5.0), (2, 10, 5.0)], "user_id bigint, item_id bigint, rating double")
    m = mops.ranking_metrics(recs, test, k=10).first()
    assert m.n_users == 2 and m.recall_at_k == pytest.approx(0.5)


# Bad dump lines (made up for the test), with whether each parses.
BAD_LINES = [
    ("", None), ("   ", None), ("1::2", "field_count"), ("1::2::3::4", "field_count"),
    ("1::2::3::", "field_count"), ("a::2::3", "bad_number"), ("3.5::2::3", "bad_number"),
    ("1::::3", "bad_number"), ("1\t2\t3", "field_count"), ("５::2::3", "bad_number"),
    ("99999999999999999999::1::1", "bad_number"),
    ("1::2::3.5", "ok"), ("0::0::1", "ok"), ("1::3::9", "ok"), ("1::4::NaN", "ok"), ("1::5::nan", "ok"),
    ("3000000000::2::3", "ok"), (" 7 :: 7 :: 1\r", "ok"), ("+8::-9::1e0", "ok"), ("5::6::-Infinity", "ok"),
]


def test_dump_line_parsing(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(BAD_LINES)],
                               "file_name string, line_no bigint, line string")
    parsed = {r.line_no for r in lines.parsed_ratings(df).collect()}
    rejects = {r.line_no: r.reason for r in lines.rejected_lines(df).collect()}
    for i, (_, expect) in enumerate(BAD_LINES):
        if expect is None:
            assert i not in parsed and i not in rejects
        elif expect == "ok":
            assert i in parsed, BAD_LINES[i]
        else:
            assert rejects.get(i) == expect, BAD_LINES[i]
    values = {r.line_no: (r.user_id, r.item_id, r.rating) for r in lines.parsed_ratings(df).collect()}
    assert values[17] == (7, 7, 1.0) and values[18] == (8, -9, 1.0)
    assert math.isnan(values[14][2]) and values[19][2] == float("-inf")


def test_dump_line_quarantine_reasons(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(BAD_LINES)],
                               "file_name string, line_no bigint, line string")
    ratings_df, quarantine = lines.ratings_from_lines(df)
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons[13] == "rating_out_of_range" and reasons[14] == "rating_out_of_range"
    assert reasons[16] == "id_out_of_range" and reasons[18] == "id_out_of_range"
    assert reasons[2] == "malformed"
    assert {(r.user_id, r.item_id) for r in ratings_df.collect()} == {(1, 2), (0, 0), (7, 7)}


def times_parsed(df):
    """How often the plan turns a field of a line into a number; once for each of the three is enough."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") / 3


def test_loaded_lines_are_parsed_once(spark):
    df = spark.createDataFrame([("f", 1, "1::2::3")], "file_name string, line_no bigint, line string").repartition(1)
    for side in lines.ratings_from_lines(df):
        assert times_parsed(side) == 1


def test_merged_lines_are_parsed_once(spark):
    df = spark.createDataFrame([("f", 1, "1::2::3")], "file_name string, line_no bigint, line string").repartition(1)
    none = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, rated_at timestamp, event_id bigint")
    merged = rops.upsert_latest(None, lines.ratings_from_lines(df)[0], none)
    assert times_parsed(merged) == 1
    assert [r[:4] for r in merged.collect()] == [(1, 2, 3.0, "file")]


def test_ratings_written_as_text_are_parsed_once(spark, scratch_dir):
    lines.write_ratings_text(ratings(spark), f"{scratch_dir}/text")
    back, _ = lines.ratings_from_lines(lines.read_text_lines(spark, f"{scratch_dir}/text"))
    assert times_parsed(back) == 1
    assert sorted(map(tuple, back.collect())) == SMALL


def test_sample_file_shipped_with_spark(spark):
    path = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "data", "mllib", "sample_movielens_data.txt"))
    if not path:
        pytest.skip("sample ratings not shipped with this PySpark")
    r, quarantine = lines.ratings_from_lines(lines.read_text_lines(spark, path[0]))
    assert quarantine.count() == 0
    s = sops.rating_stats(r).first()
    assert s.n_ratings == 1501
    assert s.mean_rating == pytest.approx(1.774151, abs=1e-6)
    assert s.stddev_rating == pytest.approx(1.186881, abs=1e-6)
    top = [row.item_id for row in pops.popular_items(r, 3, by="mean").collect()]
    assert top == [32, 90, 30]
    train, _ = rops.train_test(r)
    assert train.count() == 1205


def test_validate_events_duplicate_pairs(spark):
    ev = spark.createDataFrame(
        [(1, 7, 7, 1.0), (2, 7, 7, 2.0), (2, 7, 7, 2.0), (3, None, 1, 3.0), (4, 1, 3, 9.0), (5, 3000000000, 2, 3.0),
         (6, 1, 4, float("nan")), (7, 1, 5, 4.0)],
        "event_id bigint, user_id bigint, item_id bigint, rating double")
    got = {r.event_id: r.reason for r in rops.validate_events(ev).collect()}
    assert got == {1: "duplicate_pair", 2: "duplicate_pair", 3: "null_field", 4: "rating_out_of_range",
                   5: "id_out_of_range", 6: "rating_out_of_range"}


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def test_block_top_k_ties_exclusions_and_short_lists(spark):
    users = _vectors(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    items = _vectors(spark, [(10, [1.0, 1.0]), (11, [1.0, 1.0]), (12, [2.0, 0.0]), (13, [0.0, 0.5])])
    seen = spark.createDataFrame([(1, 12)], "query_id bigint, candidate_id bigint")
    got = sorted(map(tuple, block_top_k(users, items, 10, exclude=seen).collect()))
    assert got == sorted([(1, 10, 1.0, 1), (1, 11, 1.0, 2), (1, 13, 0.0, 3),
                          (2, 10, 1.0, 1), (2, 11, 1.0, 2), (2, 13, 0.5, 3), (2, 12, 0.0, 4)])


def test_block_top_k_independent_of_block_sizes(spark):
    rows = [(i, [math.sin(i * 0.7 + d) for d in range(4)]) for i in range(60)]
    v = _vectors(spark, rows)
    seen = spark.createDataFrame([(i, (i * 7) % 60) for i in range(60)], "query_id bigint, candidate_id bigint")
    one = sorted(map(tuple, block_top_k(v, v, 5, exclude=seen).collect()))
    many = sorted(map(tuple, block_top_k(v, v, 5, exclude=seen, query_block=7, candidate_block=9).collect()))
    assert one == many


def test_popular_unseen_brute_force(spark):
    rows = [(u, i, 1.0) for u in range(6) for i in range(12) if (u * 5 + i * 3) % 4 != 0]
    r = ratings(spark, rows)
    got = {}
    for row in pops.popular_unseen(r, r, k=3).collect():
        got.setdefault(row.user_id, []).append((row.rank, row.item_id))
    counts = {}
    for _, i, _ in rows:
        counts[i] = counts.get(i, 0) + 1
    order = sorted(counts, key=lambda i: (-counts[i], i))
    for u in range(6):
        seen = {i for uu, i, _ in rows if uu == u}
        expect = [i for i in order if i not in seen][:3]
        assert [i for _, i in sorted(got.get(u, []))] == expect


def test_only_a_line_feed_ends_a_line(spark, scratch_dir):
    with open(f"{scratch_dir}/dump.dat", "wb") as f:
        f.write(b"1::2::3\r\n4::5::1\r6::7::2\n8::9::4\r")
    got = lines.read_ratings(spark, f"{scratch_dir}/dump.dat", on_error="drop").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 3.0), (8, 9, 4.0)]


def test_read_ratings_separator_and_errors(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ratings.txt")
    with open(path, "w") as f:
        f.write("1|2|3\n\n4|5|2.5\n")
    got = sorted(map(tuple, lines.read_ratings(spark, path, sep="|").collect()))
    assert got == [(1, 2, 3.0), (4, 5, 2.5)]
    bad = os.path.join(scratch_dir, "bad.txt")
    with open(bad, "w") as f:
        f.write("1::2::3\n1::x::3\n")
    with pytest.raises(ValueError):
        lines.read_ratings(spark, bad)
    assert lines.read_ratings(spark, bad, on_error="drop").count() == 1


def test_ratings_from_table_merges_pairs(spark):
    df = spark.createDataFrame([(1, 2, 3.0), (1, 2, 5.0), (2, 2, 1.0)], "u int, i int, r double")
    got = {(r.user_id, r.item_id): r.rating for r in rops.ratings_from_table(df, "u", "i", "r", "avg").collect()}
    assert got == {(1, 2): 4.0, (2, 2): 1.0}


def test_validate_ratings_table(spark):
    df = spark.createDataFrame(
        [(7, 7, 1.0), (7, 7, 2.0), (1, None, 3.0), (1, 3, 9.0), (3000000000, 2, 3.0), (1, 4, float("nan")),
         (1, 5, 4.0)], "user_id bigint, item_id bigint, rating double")
    got = sorted(((r.user_id, r.item_id, r.reason) for r in rops.validate_ratings(df).collect()), key=str)
    assert got == sorted([(7, 7, "duplicate_pair"), (7, 7, "duplicate_pair"), (1, None, "null_field"),
                          (1, 3, "rating_out_of_range"), (3000000000, 2, "id_out_of_range"),
                          (1, 4, "rating_out_of_range")], key=str)


def test_global_positions_across_partitions(spark):
    rows = [(i, (i * 7919) % 113) for i in range(2000)]
    df = spark.createDataFrame(rows, "item_id bigint, n bigint").repartition(13)
    got = {r.item_id: r.pos for r in pops.global_positions(df, [F.col("n").desc(), F.col("item_id").asc()]).collect()}
    expect = {item: pos for pos, (item, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == expect


def test_command_line_runner(spark, scratch_dir):
    assert {"recommend_for_users", "ingest_rating_events", "stream_item_rating_stats"} <= set(named_jobs())
    out = os.path.join(scratch_dir, "popular")
    main(["popular_items_by_count", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), out])
    assert spark.read.parquet(out).count() == 10


def test_grouped_block_top_k_brute_force(spark):
    rng = [(i, [math.sin(i * 1.3 + d * 0.7) for d in range(3)]) for i in range(40)]
    items = [(i, v, i % 4) for i, v in rng]
    users = [(100 + u, [math.cos(u * 0.9 + d) for d in range(3)]) for u in range(12)]
    routes = [(100 + u, g) for u in range(12) for g in ((u % 4), ((u + 1) % 4))]
    seen = [(100 + u, (u * 3) % 40) for u in range(12)]
    q = spark.createDataFrame([(uid, vec, g) for uid, vec in users for r_uid, g in routes if r_uid == uid],
                              "id bigint, features array<double>, list bigint")
    c = spark.createDataFrame(items, "id bigint, features array<double>, list bigint")
    ex = spark.createDataFrame(seen, "query_id bigint, candidate_id bigint")
    got = sorted(map(tuple, block_top_k(q, c, 3, exclude=ex, group_col="list",
                                        query_block=2, candidate_block=3).collect()))
    expect = []
    for uid, vec in users:
        groups = {g for r_uid, g in routes if r_uid == uid}
        cands = [(round(math.floor(sum(a * b for a, b in zip(vec, v)) * 1e6 + 0.5) / 1e6, 6), i)
                 for i, v, g in items if g in groups and (uid, i) not in seen]
        for rank, (score, i) in enumerate(sorted(cands, key=lambda t: (-t[0], t[1]))[:3], start=1):
            expect.append((uid, i, score, rank))
    assert [(a, b, r) for a, b, _, r in got] == [(a, b, r) for a, b, _, r in sorted(expect)]
    assert all(abs(x[2] - y[2]) <= 1e-6 for x, y in zip(got, sorted(expect)))


def test_numbers_followed_by_line_separators_do_not_parse(spark):
    texts = [f"{a}::{b}::{c}" for a, b, c in [
        ("1", "2", "NaN"), ("1", "2", "NaN\x85"), ("1", "2", "infinity\u2028"), ("1", "2", "4.5\x85"), ("1\u2028", "2", "3"), ("1", "2", "3\r")]]
    rows = spark.createDataFrame([(n, line) for n, line in enumerate(texts)], "n int, line string")
    parsed = {r["n"]: r["parsed"] for r in lines.parse_lines(rows).collect()}
    assert parsed == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
