"""Rules as they were known at a time in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.functions.literals import has_both_signs, negate_all, sort_by_feature
from nogood.operators import screen as SC
from nogood.operators.joins import join_small
from nogood.sources import rule_table


def utc_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970 UTC, whatever the session time zone."""
    if dict(df.dtypes)[name] == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(name))
    return F.unix_micros(name)


def rule_versions(rule_literals: DataFrame, table_sets: DataFrame) -> DataFrame:
    """Every usable state that a long-form rule has had.

    Rows of a rule may be loaded at several times; from each of them on, the
    rule is what has been loaded so far, and is checked as such. ``table_sets``
    holds ``problem_id, n, semantics``. Returns ``problem_id, lits`` (forbidden
    form), ``since`` and ``until`` in microseconds; ``until`` is null for the
    present state.
    """
    row = F.struct(utc_micros(rule_literals, "loaded_at").alias("at"), "lit")
    # One array a rule, as long as the rule itself.
    rules = rule_literals.groupBy("problem_id", "rule_id").agg(F.collect_set(row).alias("rows"))
    times = F.sort_array(F.array_distinct(F.transform("rows", lambda x: x["at"])))
    states = rules.select("problem_id", "rule_id", "rows", times.alias("times")).select(
        "*", F.posexplode("times").alias("i", "since")
    )
    known = F.transform(F.filter("rows", lambda x: x["at"] <= F.col("since")), lambda x: x["lit"])
    states = states.select("problem_id", "rule_id", "since", F.get("times", F.col("i") + 1).alias("until"), F.array_distinct(known).alias("lits"))
    checked = rule_table.classify_rules(
        states.select(
            "problem_id",
            F.struct("rule_id", "since", "until").alias("rule_id"),
            "lits",
            F.exists("lits", lambda x: x.isNull()).alias("has_null"),
            F.exists("lits", lambda x: F.coalesce(x == 0, F.lit(False))).alias("has_zero"),
            F.array_max(F.transform("lits", F.abs)).alias("max_abs"),
        ),
        table_sets,
    ).where(F.col("reason").isNull() & ~has_both_signs(F.col("lits")))
    lits = sort_by_feature(F.when(F.col("semantics") == "cnf", negate_all(F.col("lits"))).otherwise(F.col("lits")))
    return checked.select("problem_id", lits.alias("lits"), F.col("rule_id.since").alias("since"), F.col("rule_id.until").alias("until"))


def blocked_at(records: DataFrame, versions: DataFrame, at: str, words: int) -> DataFrame:
    """``record_id`` of the records that a rule state blocks which held at their
    time ``at`` (microseconds)."""
    rules = versions.select("problem_id", "since", "until", "lits")
    rules = SC.with_words(rules, words, "r").drop("lits")
    held = (F.col("since") <= F.col(at)) & (F.col("until").isNull() | (F.col("until") > F.col(at)))
    found = SC.with_words(records.select("record_id", "problem_id", "lits", at), words, "c")
    return join_small(found, rules, ["problem_id"], "left_semi", condition=held & SC.covers(words, F.col, F.col), salt_by=["record_id"]).select("record_id")
