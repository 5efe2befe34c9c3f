"""The operators applied to the tables of a data folder, with digests of their
results that are small enough to compare between runs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.llm import (bpe, exact_search, fingerprints, language, lexical_search, mixing, pii, quality, secret_scan, simhash,
                          substrings, vector_search, whitening)
from reccraft.llm.shared import limit_text_batches
from reccraft.llm.spans import listed
from reccraft.llm.text import word_count
from reccraft.llm.vectors import is_complete, stacked


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_text_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _kind_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike is each document to its successor and to a copy of itself
    whose last half is overwritten with the successor's beginning?"""
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    texts = fingerprints.with_next(docs, "doc_id", "text", "next_text").select(
        "doc_id", size.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    marked = texts.select("doc_id", "n_chars", _digest(F.col("edited")).alias("edited_sha256"),
                          *(fingerprints.fingerprint(F.col(c)).alias(n) for c, n in (
                              ("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "_next"))))
    own = F.col("fingerprint")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         fingerprints.resemblance(own, F.col("edited_fingerprint")).alias("near_edited"),
                         fingerprints.resemblance(own, F.col("_next")).alias("near_next"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold credentials, and where?"""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    strong = F.filter("secrets", lambda s: s["kind"].isin(secret_scan.STRONG))
    return found.select("doc_id", *(_kind_count("secrets", k) for k in secret_scan.STRONG),
                        _digest(listed(strong, secret_scan.KINDS)).alias("base_sha256"),
                        listed(F.col("secrets"), secret_scan.KINDS).alias("spans"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other by SimHash?"""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold personal data, and where?"""
    base = ["email", "ip", "card", "phone"]
    found = pii.find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", *(_kind_count("personal", k) for k in base),
                        _digest(listed(F.filter("personal", lambda s: s["kind"].isin(base)), pii.KINDS)).alias("base_sha256"),
                        listed(F.col("personal"), pii.KINDS).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources?"""
    copies = mixing.document_copies(documents(spark, data_dir), "doc_id", "source", word_count(F.col("text")))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def _tokenizer(folder: str | None) -> bpe.MergeAutomaton:
    return bpe.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens has each document, and does decoding give its words back?"""
    automaton = _tokenizer(tokenizer_dir)
    coded = documents(spark, data_dir).select("doc_id", bpe.encode(spark, automaton, F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        _digest(bpe.decode(spark, automaton, F.col("ids"))).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """The fold of a document by its id, the same in every table and run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document to be of good quality? A fifth of the
    labels is held out to measure the scores."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(_fold(5) != 0)
    model = quality.learn_quality(docs, labels)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in? A quarter of the labelled texts is
    held out to measure the predictions."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    model = language.learn_languages(docs.filter(_fold(4) != 2))
    named = language.identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("identified.language").alias("lang_pred"),
                        F.col("identified.score").alias("score"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without passages that came before?"""
    left = substrings.remove_repeats(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found = vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _whole_steps(vectors: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """(vec_id, vector): complete embeddings in whole steps of 1 / ``steps``."""
    return vectors.filter(is_complete(F.col("embedding"))).select("vec_id", F.transform(
        "embedding", lambda x: (F.floor(steps * x.cast("double")) + offset).cast("double")).alias("vector"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 other vectors with the largest inner product for every fiftieth
    one, exactly, over components in steps of 1/256."""
    vectors = _whole_steps(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), 256)
    found = exact_search.largest_inner_products(vectors, F.col("vec_id") % 50 == 0, vector="vector")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = lexical_search.rank_documents(documents(spark, data_dir), items)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def squared_deviation(vectors: np.ndarray, rows: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of ``(rows * x - sum)^2`` for whole numbers, exactly;
    None where it exceeds 64 bits."""
    off = rows * vectors.astype(np.int64) - sums.astype(np.int64)
    if off.size and float(np.abs(off).max()) ** 2 * off.shape[1] >= 2.0**62:
        return [n if n < 2**63 else None for n in (off.astype(object) ** 2).sum(axis=1)]
    return (off**2).sum(axis=1).tolist()


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 8 leading principal components of all, scaled to
    variance one, over components in steps of 1/1024."""
    vectors = whitening.comparable(_whole_steps(
        spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), 1024, 100_000), "vector")
    model = whitening.fit_whitening(vectors, vector="vector")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)

    @F.pandas_udf("long")
    def deviation(values: pd.Series) -> pd.Series:
        return pd.Series(squared_deviation(stacked(values, len(model.sums)), model.rows, model.sums), dtype="Int64")

    each = vectors.select("vec_id", deviation("vector").alias("deviation"), model.apply(F.col("vector")).alias("values"))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (each.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
