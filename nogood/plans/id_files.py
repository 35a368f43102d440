"""Finishing searches that were saved elsewhere as plain files of ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions.bits import shift_right
from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.operators.joins import join_small
from nogood.plans.enumerate import enumerate_sets
from nogood.sources import id_files, snapshots
from nogood.sources.committed import CommittedTables


@dataclass
class FinishedSearch:
    profiles: DataFrame  # problem_id, lits: all signed features, sorted by feature
    rejected: DataFrame  # problem_id, level, by_rank, id, value, reason


def _check(saved: DataFrame, by_rank: bool, sets: DataFrame, masks: DataFrame) -> DataFrame:
    """The saved rows of one numbering, each with a ``status``."""
    rows = saved.where(F.col("by_rank") == by_rank)
    widths = sets.select("problem_id", F.col("n").alias("known_n"))
    rows = join_small(rows, widths, ["problem_id"], "left", salt_by=["value"])
    unread = F.when(F.col("id").isNull() | F.col("level").isNull() | F.col("problem_id").isNull(), "unreadable").when(F.col("n") != F.col("known_n"), "other_n")
    rows = rows.withColumn("status", unread)
    columns = ["problem_id", "level", "id", "value", "status"]
    known = snapshots.check(rows.where("status is null"), sets, masks).withColumn("value", F.col("id").cast("string"))
    return rows.where("status is not null").select(columns).unionByName(known.select(columns)).withColumn("by_rank", F.lit(by_rank))


def finish_id_files(spark: SparkSession, path: str, clean: DataFrame, sets: DataFrame, folder: str) -> FinishedSearch:
    """Every allowed profile that extends a valid id of the files below ``path``.

    ``clean`` holds the rules and ``sets`` (``problem_id, n``) the sets with up
    to 62 features. An id is rejected as ``unreadable``, ``other_n`` (the folder
    names another number of features than the set has), ``unknown_set``,
    ``bad_level``, ``out_of_range`` or ``blocked``. Repeated ids and profiles
    reached from several folders count once. Called again with the same
    ``folder``, the search goes on from its last written step.
    """
    tables = CommittedTables(spark, folder)
    order = tables.once("order", lambda: O.ranks(O.scores(clean, sets)))
    saved = tables.once("saved", lambda: id_files.read(spark, path))
    masks = {True: R.masks(O.rename_rules(clean, order)), False: R.masks(clean)}
    kinds = [r.by_rank for r in saved.select("by_rank").distinct().collect()]
    found, checked = [], []
    for by_rank in kinds:
        name = "by-rank" if by_rank else "as-given"
        rows = tables.once(f"checked-{name}", lambda: _check(saved, by_rank, sets, masks[by_rank]))
        valid = rows.where("status = 'ok'").select("problem_id", "level", "id")
        run = enumerate_sets(spark, masks[by_rank], sets, start=valid, run_dir=f"{folder}/search-{name}")
        found.append(O.translate_back(run.solutions(), order) if by_rank else run.solutions().select("problem_id", "id"))
        checked.append(rows)
    nothing = spark.createDataFrame([], "problem_id bigint, id bigint")
    codes = join_small(reduce(DataFrame.union, found, nothing).distinct(), sets.select("problem_id", "n"), ["problem_id"], salt_by=["id"])
    value = lambda v: F.when(shift_right(F.col("id"), v - 1).bitwiseAND(F.lit(1)) == 1, v).otherwise(-v)
    profiles = codes.select("problem_id", F.transform(F.sequence(F.lit(1), F.col("n").cast("int")), value).alias("lits"))
    none = spark.createDataFrame([], "problem_id bigint, level int, id bigint, value string, status string, by_rank boolean")
    rejected = reduce(DataFrame.unionByName, checked, none).where("status <> 'ok'")
    return FinishedSearch(profiles, rejected.select("problem_id", "level", "by_rank", "id", "value", F.col("status").alias("reason")))
