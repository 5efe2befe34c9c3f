"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept and the folder of input tables, and returns documents
with the same columns; the last returns token ids. ``run`` applies them to the
``documents`` table and writes every step's result. Work lost with an executor
is repeated from the last stored step; a new run starts with the first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.llm import bpe, language, mixing, pii, simhash
from reccraft.llm.shared import limit_text_batches
from reccraft.llm.text import word_count
from reccraft.session import output_dir
from reccraft.sources import storage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A text that scores less than this share of what a language's own labelled
# texts do isn't written in it.
LEAST_KNOWN = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled ones teach: null texts,
    texts without a letter and letter salad. A missing language is filled in.
    Without any labelled text, only texts without content are dropped."""
    limit_text_batches(spark)
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.select(COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    named = language.identify_languages(docs.select(COLUMNS), model)
    enough = F.col("identified.score") >= LEAST_KNOWN * F.col("identified.own_score")
    known = (F.col("identified.language") != language.UNKNOWN) & enough
    return named.filter(known).withColumn("lang", F.coalesce("lang", "identified.language")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.
    Repeated rows are kept once; a row without an id stays."""
    limit_text_batches(spark)
    found = simhash.near_duplicates(docs)
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti").dropDuplicates()


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets. Every document stays."""
    found = pii.find_personal_data(docs.select(COLUMNS))
    clean = found.withColumn("text", pii.redacted(F.col("text"), F.col("personal")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target;
    a document that the mix takes twice comes twice."""
    copies = (mixing.document_copies(docs, "doc_id", "source", word_count(F.col("text")))
              .groupBy("doc_id").agg(F.max("copies").alias("copies")))
    taken = docs.select(COLUMNS).join(copies, "doc_id", "left")
    times = F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))
    return taken.withColumn("copy", F.explode(times)).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document; none for an empty one."""
    limit_text_batches(spark)
    automaton = bpe.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = docs.select("doc_id", "lang", "source", bpe.encode(spark, automaton, F.col("text")).alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the stored tokens."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    root = output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = storage.replace_table(stage(spark, docs, data_dir), f"{root}/{name.replace(' ', '_')}")
    return docs
