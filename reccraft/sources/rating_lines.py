"""Parsing legacy ``user::item::rating`` dump lines.

A line is blank when nothing is left after trimming ASCII white space and
control characters; blank lines are skipped. Any other line is split on the
literal ``::`` (empty pieces count) and parses when it has exactly three
fields which, trimmed, are an optional sign and ASCII digits within 64 bits
(user and item) and a decimal number with optional exponent, or NaN/Infinity
in any case (rating). Full-width digits, tab separators and letters do not
parse.

Everything is a Catalyst expression (``split``, ``rlike``, ``try_cast``), so
parsing runs inside generated code with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.functions import valid_id, valid_rating

# ASCII white space and control characters (0x00-0x20 and 0x7f), trimmed
# from lines and fields.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21)) + "\x7f"
_NOT_BLANK = r"[^\x00-\x20\x7f]"
# ``\z`` is the very end; ``$`` would also match before a final line separator.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"^(?i)[+-]?nan\z"
_INFINITY = r"^(?i)[+-]?infinity\z"


def trim_edges(c: Column) -> Column:
    """Trim ASCII white space and control characters from both ends
    (a character-set trim, no regular expression)."""
    return F.btrim(c, F.lit(_EDGE_CHARS))


def _parse_id(field: Column) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def _parse_rating(field: Column) -> Column:
    return (F.when(field.rlike(_NAN), F.lit(float("nan")))
            .when(field.rlike(_INFINITY),
                  F.when(field.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
            .when(field.rlike(_DECIMAL), field.try_cast("double")))


def _literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def parse_lines(lines: DataFrame, line_col: str = "line", sep: str = "::") -> DataFrame:
    """Annotate every line with its parse.

    Adds ``is_blank``, ``n_fields``, ``user_id``, ``item_id``, ``rating`` and
    ``parsed`` (true when all three values parsed). Other columns are kept.
    ``sep`` is a literal separator.
    """
    line = F.col(line_col)
    fields = F.split(line, _literal_pattern(sep), -1)
    parts = lines.select("*", (~line.rlike(_NOT_BLANK)).alias("is_blank"), F.size(fields).alias("n_fields"), fields.alias("_fields"))
    three = F.col("n_fields") == 3
    trimmed = parts.select("*", *(F.when(three, trim_edges(F.get("_fields", F.lit(i)))).alias(f"_{i}") for i in range(3)))
    # As the output of a generator the values are worked out once for each line;
    # a filter on plain columns would be moved below and parse the line anew for
    # every mention of a value.
    values = F.struct(_parse_id(F.col("_0")).alias("user_id"), _parse_id(F.col("_1")).alias("item_id"),
                      _parse_rating(F.col("_2")).alias("rating"), "is_blank", "n_fields")
    parsed = trimmed.select(*lines.columns, F.inline(F.array(values))).select(
        *lines.columns, "is_blank", "n_fields", "user_id", "item_id", "rating")
    ok = (~F.col("is_blank") & three & F.col("user_id").isNotNull()
          & F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    return parsed.withColumn("parsed", ok)


def parsed_ratings(lines: DataFrame) -> DataFrame:
    """Non-blank lines that parse, values as written (no range checks)."""
    return (parse_lines(lines).filter("parsed")
            .select("file_name", "line_no", "user_id", "item_id", "rating"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not parse, with ``field_count`` or ``bad_number``."""
    return (parse_lines(lines)
            .filter(~F.col("is_blank") & ~F.col("parsed"))
            .select("file_name", "line_no", "line",
                    F.when(F.col("n_fields") != 3, F.lit("field_count"))
                    .otherwise(F.lit("bad_number")).alias("reason")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with ``reason`` null when usable as a rating.

    Reasons, first match wins: ``malformed``, ``id_out_of_range``,
    ``rating_out_of_range``.
    """
    p = parse_lines(lines).filter(~F.col("is_blank"))
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(~(valid_id(F.col("user_id")) & valid_id(F.col("item_id"))), F.lit("id_out_of_range"))
              .when(~valid_rating(F.col("rating")), F.lit("rating_out_of_range")))
    return p.select("file_name", "line_no", "line", "user_id", "item_id", "rating",
                    reason.alias("reason"))


def ratings_from_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines merged to one row per pair (highest rating), and the
    quarantine (``file_name, line_no, line, reason``)."""
    c = classify_lines(lines)
    ratings = (c.filter(F.col("reason").isNull())
               .groupBy("user_id", "item_id").agg(F.max("rating").alias("rating")))
    quarantine = c.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return ratings, quarantine


# --- text files -------------------------------------------------------------

def read_ratings(spark: SparkSession, path: str, sep: str = "::", on_error: str = "fail") -> DataFrame:
    """Read ``user<sep>item<sep>rating`` text files as ratings
    (``user_id, item_id, rating``), values as written.

    Blank lines are skipped. A line that does not parse fails the read
    (``on_error="fail"``, checked with one small job) or is dropped
    (``on_error="drop"``).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"unknown on_error {on_error!r}")
    p = parse_lines(read_text_lines(spark, path), sep=sep).filter(~F.col("is_blank"))
    if on_error == "fail":
        bad = p.filter(~F.col("parsed")).select("file_name", "line").limit(1).collect()
        if bad:
            raise ValueError(f"malformed rating line in {bad[0]['file_name']}: {bad[0]['line'][:200]!r}")
    return p.filter("parsed").select("user_id", "item_id", "rating")


def write_ratings_text(ratings: DataFrame, path: str, sep: str = "::") -> None:
    """Write ratings as ``user<sep>item<sep>rating`` lines into a new folder."""
    (ratings.select(F.concat_ws(sep, F.col("user_id").cast("string"), F.col("item_id").cast("string"),
                                F.col("rating").cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as dump lines: ``file_name, line_no, line``.

    The text source has no line numbers, so ``line_no`` is null; lines are
    traced back to their file through ``file_name``. Only a line feed ends a
    line; a carriage return before it is white space of the last field.
    """
    return (spark.read.schema("value string").text(path, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))
