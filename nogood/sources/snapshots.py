"""Saved frontiers: write, read back, and validate before a resume.

A snapshot carries ``problem_id, level, id`` and is written partitioned by
``level``, so a resume from one level reads only that folder. Writing never
replaces an existing snapshot.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions.bits import MAX_MASK_FEATURES, blocks, shift_left
from nogood.operators.joins import join_small

SNAPSHOT_SCHEMA = "problem_id bigint, id bigint, level int"


def write(frontier: DataFrame, path: str) -> None:
    """Write ``problem_id, level, id`` rows; fails if ``path`` exists."""
    frontier.select("problem_id", "id", F.col("level").cast("int").alias("level")).write.mode(
        "errorifexists"
    ).partitionBy("level").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select("problem_id", "level", "id")


def write_csv(frontier: DataFrame, path: str) -> None:
    """The same rows as plain text: a file of one id a line, without a header,
    in a folder for each level and set. Fails if ``path`` exists."""
    frontier.select("level", "problem_id", "id").write.mode("errorifexists").partitionBy("level", "problem_id").csv(path)


def read_csv(spark: SparkSession, path: str, level: Optional[int] = None) -> DataFrame:
    """Rows written by ``write_csv``; with ``level`` only that level's files are read."""
    rows = spark.read.schema("id bigint, level int, problem_id bigint").csv(path).select("problem_id", "level", "id")
    return rows if level is None else rows.where(F.col("level") == level)


def check(rows: DataFrame, sets: DataFrame, masks: DataFrame) -> DataFrame:
    """Label each distinct ``(problem_id, level, id)``: ``unknown_set``,
    ``bad_level``, ``out_of_range``, ``blocked`` (by a rule with
    ``top <= level``) or ``ok``, first that applies."""
    d = rows.select("problem_id", F.col("level").cast("int").alias("level"), "id").distinct()
    j = join_small(d, sets.select("problem_id", "n"), ["problem_id"], "left", salt_by=["id"])
    status = (
        F.when(F.col("n").isNull() | (F.col("n") > MAX_MASK_FEATURES), "unknown_set")
        .when((F.col("level") < 0) | (F.col("level") > F.col("n")), "bad_level")
        .when((F.col("id") < 0) | (F.col("id") >= shift_left(F.lit(1).cast("bigint"), F.col("level"))), "out_of_range")
    )
    pre = j.select("problem_id", "level", "id", status.alias("status"))
    open_rows = pre.where(F.col("status").isNull())
    rules = masks.select("problem_id", "pos", "neg", "top")
    cond = blocks(F.col("id"), F.col("pos"), F.col("neg")) & (F.col("top") <= F.col("level"))
    blocked = join_small(open_rows, rules, ["problem_id"], "left_semi", condition=cond, salt_by=["id"])
    ok = join_small(open_rows, rules, ["problem_id"], "left_anti", condition=cond, salt_by=["id"])
    return (
        pre.where(F.col("status").isNotNull())
        .unionByName(blocked.withColumn("status", F.lit("blocked")))
        .unionByName(ok.withColumn("status", F.lit("ok")))
    )
