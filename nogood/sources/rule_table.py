"""Ingest of rules stored long form: one row per (problem_id, rule_id, lit).

A rule is every row of one ``(problem_id, rule_id)``, whatever its load time;
repeated rows count once. A rule is unusable, with the first reason that
applies, when its set is unknown or has no feature count (``unknown_set``), or
when a row holds a null literal, a zero, or a feature above n.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.operators.joins import join_small


def group_rules(rule_literals: DataFrame) -> DataFrame:
    """One row per rule: ``problem_id, rule_id, lits, has_null, has_zero, max_abs``."""
    return rule_literals.groupBy("problem_id", "rule_id").agg(
        F.array_distinct(F.collect_list("lit")).alias("lits"),
        F.max(F.col("lit").isNull()).alias("has_null"),
        F.max(F.col("lit") == 0).alias("has_zero"),
        F.max(F.abs("lit")).alias("max_abs"),
    )


def classify_rules(grouped: DataFrame, table_sets: DataFrame, set_rows: Optional[int] = None) -> DataFrame:
    """Attach ``n`` and ``semantics`` of table sets and a ``reason`` per rule.

    ``table_sets`` holds ``problem_id, n, semantics`` for sets of origin table.
    """
    j = join_small(grouped, table_sets, ["problem_id"], "left", salt_by=["rule_id"], small_rows=set_rows)
    reason = (
        F.when(F.col("n").isNull(), "unknown_set")
        .when(F.col("has_null"), "null_literal")
        .when(F.col("has_zero"), "zero_literal")
        .when(F.col("max_abs") > F.col("n"), "out_of_range")
    )
    return j.select(
        "problem_id", "rule_id", "lits", "n", "semantics", reason.alias("reason")
    )
