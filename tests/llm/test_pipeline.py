"""The corpus pipeline end to end, on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch_dir):
    clean = [f"a plain little text number {n} about nothing in particular {n * 7919} that is only here once {n * 31}" for n in range(40)]
    texts = clean + [clean[0], None, "", "12345 --", clean[1] + " write to someone@example.org today"]
    rows = [(i, t, "en" if i % 2 else None, "s", None, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    counts = []
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch_dir}/{at}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.select("doc_id").distinct().count())
        if name != "tokens":
            assert docs.columns == corpus_pipeline.COLUMNS
        if name == "personal data":
            assert docs.filter("text LIKE '%example.org%'").count() == 0
    assert counts[0] == 42 and counts[1] < 42 and docs.filter("n_tokens = 0").count() == 0


def test_rows_without_an_id_repeated_rows_and_long_texts_stay(spark, scratch_dir):
    rnd = random.Random(12)
    texts = [" ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 6))) for _ in range(n)) for n in [60] * 30 + [60_000]]
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[0][::-1], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{at}")
        docs = spark.read.parquet(f"{scratch_dir}/{at}")
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        if name in ("source mix", "tokens"):  # the mix may leave out short texts beside such a long one
            assert {None, 30} <= set(ids) <= {None, *range(31)}
        else:
            assert set(ids) == {None, *range(31)} and len(ids) == (34 if name == "language" else 32)
    assert docs.filter("doc_id = 30").first().n_tokens >= 60_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_scripts_with_thousands_of_characters_are_kept(spark):
    # Made-up text: few three-character runs come twice, as in a large corpus.
    rnd = random.Random(11)
    many = ["".join(chr(0x4E00 + int(3000 * rnd.random() ** 2)) for _ in range(1000)) for _ in range(90)]
    few = ["".join(rnd.choice("abcde ") for _ in range(1000)) for _ in range(30)]
    rows = [(i, t, "zh" if i < 90 else "en", "s", None) for i, t in enumerate(many + few)] + [(120, "\u0431\u0432\u0433" * 30, None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))
