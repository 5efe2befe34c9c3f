"""Explicit schemas of every input table.

Reading with a declared schema avoids schema inference, keeps the scan's
``ReadSchema`` narrow (only the listed columns are read from Parquet) and
fails fast when an upstream writer changes a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("locale", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("seed", T.LongType()),
])

FACTORS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_quantity", T.DoubleType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

# Table name -> schema, for ``read_table``.
TABLES = {
    "rating_events": RATING_EVENTS,
    "rating_lines": RATING_LINES,
    "members": MEMBERS,
    "movies": MOVIES,
    "model_runs": MODEL_RUNS,
    "user_factors": FACTORS,
    "item_factors": FACTORS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "embeddings": EMBEDDINGS,
}

# The tables this library produces.
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

KEY_VALUE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
