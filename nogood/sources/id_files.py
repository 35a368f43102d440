"""Searches saved elsewhere as plain files of ids.

Each folder holds the ids of one set at one level, one a line, in files without
a header. Its name tells what they are: ``17/12out6or`` is set 17 with 12
features, of which the first 6 are fixed; ``or`` means that features are numbered
by rank in the score order. A folder may also be named in the form
``name=value``, as partitioned writers do. Files whose names don't end in ``csv``
are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = r"[/=](\d+)/(?:[^/=]*=)?(\d+)out(\d+)(or)?/[^/]*$"


def read(spark: SparkSession, path: str) -> DataFrame:
    """``problem_id, n, level, by_rank, id, value`` of every line below ``path``.
    Numbers that can't be read are null; ``value`` is the line as it stands."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*csv").text(path)
    part = lambda i: F.regexp_extract(F.col("_metadata.file_path"), FOLDER, i)
    return lines.select(
        part(1).try_cast("bigint").alias("problem_id"),
        part(2).try_cast("int").alias("n"),
        part(3).try_cast("int").alias("level"),
        (part(4) == "or").alias("by_rank"),
        F.trim("value").try_cast("bigint").alias("id"),
        "value",
    )
