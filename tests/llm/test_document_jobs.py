"""Every job over whole tables against plain Python that states its result."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reccraft.llm import jobs
from tests.conftest import data_dir

FOLDER = "sf0.01"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def digest(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def table(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def shingles(text, size=5):
    found = WORD.findall(text)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def spans_digest(text, kinds):
    """``kinds``: (kind, pattern, test of a match) in the order that breaks ties."""
    found = sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern, holds) in enumerate(kinds)
                   for m in re.finditer(pattern, text) if holds(m))
    return digest(",".join(x[2] for x in found))


def luhn(figures):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(figures)))) % 10 == 0


def count_digits(match):
    return len(re.sub("[^0-9]", "", match[0]))


def test_fingerprints_of_edited_documents(spark, texts):
    found = table(jobs.document_fingerprints(spark, data_dir(FOLDER)))
    down = sorted(texts, reverse=True)
    errors = []
    for at, doc in enumerate(down):
        text, after = texts[doc], texts[down[(at + 1) % len(down)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = found[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), digest(edited))
        errors += [row.near_edited - likeness(shingles(text), shingles(edited)),
                   row.near_next - likeness(shingles(text), shingles(after))]
    assert len(found) == len(texts) and np.abs(errors).mean() < 0.02 and np.abs(errors).max() < 0.25


def test_secrets_of_documents(spark, texts):
    kinds = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    found = table(jobs.document_secrets(spark, data_dir(FOLDER)))
    assert {i: r.base_sha256 for i, r in found.items()} == {i: spans_digest(t, kinds) for i, t in texts.items()}


def test_personal_data_of_documents(spark, texts):
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count_digits(m) <= 15)]
    found = table(jobs.document_personal_data(spark, data_dir(FOLDER)))
    assert {i: r.base_sha256 for i, r in found.items()} == {i: spans_digest(t, kinds) for i, t in texts.items()}


def test_nearest_embeddings(spark):
    rows = spark.read.parquet(f"{data_dir(FOLDER)}/embeddings.parquet").collect()
    field = next(n for n in rows[0].__fields__ if isinstance(rows[0][n], list))
    known = {r.vec_id: r[field] for r in rows if r[field] and None not in r[field] and np.isfinite(r[field]).all() and any(r[field])}
    ids = np.array(sorted(known))
    vectors = np.array([known[i] for i in ids], float)
    found = {}
    for r in jobs.nearest_embeddings(spark, data_dir(FOLDER)).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    assert set(found) == {i for i in known if i % 20 == 0}
    for query, near in found.items():
        scores = vectors @ np.array(known[query], float)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert sorted(near) == list(range(1, 21))
        order = [near[k] for k in range(1, 21)]
        assert order == sorted(order, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in order], [np.dot(known[i], known[query]) for i, _ in order])
        hits += len({i for i, _ in order} & {int(ids[i]) for i in best})
    assert hits >= 0.9 * 20 * len(found)


def test_near_copies_of_documents(spark, texts):
    def fingerprint(text):
        found = [w.encode() for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))]
        runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts.items()}
    distinct = np.array(sorted(set(marks.values())), np.uint64)
    near = {int(v): distinct[np.bitwise_count(distinct ^ v) <= 2].tolist() for v in distinct}
    component = {}
    for doc in sorted(marks):
        waiting = [marks[doc]]
        while waiting:
            value = waiting.pop()
            if value not in component:
                component[value] = doc
                waiting += near[value]
    found = table(jobs.document_near_copies(spark, data_dir(FOLDER)))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{v:016x}", component[v]) for i, v in marks.items()}


def test_mix_of_documents(spark, texts):
    found = jobs.mixed_documents(spark, data_dir(FOLDER)).toPandas()
    source = table(spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet").select("doc_id", "source"))
    found["source"] = [(source[i].source is None, source[i].source or "") for i in found.doc_id]
    assert dict(zip(found.doc_id, found["size"])) == {i: len(WORD.findall(t)) for i, t in texts.items()}
    by = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum")).sort_index()
    weights = np.array([(3, 1, 2)[i % 3] for i in range(len(by))], float)
    most, full = 2.0 * by["size"].to_numpy(), np.zeros(len(by), bool)
    while True:
        rest = 1.5 * by["size"].sum() - most[full].sum()
        wanted = np.where(full, most, weights * rest / max(weights[~full].sum(), 1e-9))
        if not (wanted > most + 1e-6).any():
            break
        full |= wanted > most
    assert np.allclose(by.target, wanted) and (found.taken <= 2 * found["size"]).all()
    assert (abs(by.taken - by.target) <= 0.01 * by.target + 50).all()


def test_tokens_of_documents(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = table(jobs.document_tokens(spark, data_dir(FOLDER)))
    assert len(found) == len(texts)
    for (doc, text), coded in zip(texts.items(), tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)):
        row = found[doc]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(coded.ids), digest(" ".join(map(str, coded.ids))), digest(tokenizer.decode(coded.ids, skip_special_tokens=False)))


def test_documents_without_repeated_passages(spark, texts):
    seen, wanted = set(), {}
    for doc in sorted(texts):
        known = WORD.findall(texts[doc])
        gone = np.zeros(len(known), bool)
        for i in range(len(known) - 19):
            window = hash(tuple(known[i:i + 20]))
            if window in seen:
                gone[i:i + 20] = True
            seen.add(window)
        wanted[doc] = len(known), int(gone.sum()), digest(" ".join(w for w, g in zip(known, gone) if not g))
    found = table(jobs.documents_without_repeats(spark, data_dir(FOLDER)))
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in found.items()} == wanted


def test_quality_and_language_of_held_out_documents(spark, texts):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = jobs.document_quality(spark, folder).join(labels, "doc_id").toPandas()
    assert (scored.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id]).all()
    held = scored[scored.held_out & scored.quality.notna()]
    ranks, good = held.score.rank(), held.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    agreed = (held.predicted == held.quality).mean()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    named = jobs.document_languages(spark, folder).join(docs, "doc_id").filter("held_out AND lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    right = named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert area > 0.97 and agreed > 0.95 and right > 0.97


@pytest.mark.parametrize("job", [
    jobs.document_fingerprints, jobs.document_secrets, jobs.document_near_copies, jobs.mixed_documents,
    jobs.document_personal_data, jobs.document_tokens, jobs.documents_without_repeats, jobs.document_quality,
    jobs.document_languages])
def test_odd_tables_keep_every_row(spark, job):
    folder = data_dir("odd")
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
