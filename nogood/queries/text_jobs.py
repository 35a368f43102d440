"""Word count over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.queries.common import job, table

# Runs of ASCII white space: space, tab, newline, vertical tab, form feed, CR.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

# DuckDB: the same split and count.
WORD_COUNT_SQL = r"""
SELECT w AS word, count(*) AS n FROM (
  SELECT unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS w FROM documents)
WHERE w <> '' GROUP BY w
"""


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """``word, n`` over a text column: split, drop empty tokens, count (with
    map-side partial counts, so a frequent word is summed in parallel)."""
    words = texts.select(F.explode(F.split(F.col(column), ASCII_SPACE)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


@job
def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all ``documents.text``."""
    return word_counts(table(spark, folder, "documents"))
