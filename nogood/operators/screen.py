"""Screening observed records against their rule set.

A record lists some features with a sign; unlisted features are unknown. A
clean rule is *broken* by a record when every literal of the rule is among
the record's literals (unknown features break nothing).

Literals are packed into words of 62 bits (feature v goes to word
``(v-1) div 62``, bit ``(v-1) mod 62``), so the subset test is a handful of
bitwise column expressions for sets of any width. Each set's rules are
gathered into one array and joined to the records by ``problem_id`` through a
count-checked broadcast (salted shuffle beyond it), so no record moves and a
large set is never funnelled into one task.
"""

from __future__ import annotations

from functools import reduce
from typing import List

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.functions.bits import MAX_MASK_FEATURES, shift_left
from nogood.operators.joins import join_small


def word_count(max_n: int) -> int:
    return max(1, -(-int(max_n) // MAX_MASK_FEATURES))


def _in_word(w: int, positive: bool):
    """A one-argument predicate: a literal of the given sign in word ``w``."""

    def keep(x):
        sign = x > 0 if positive else x < 0
        return sign & (F.floor((F.abs(x) - 1) / MAX_MASK_FEATURES) == w)

    return keep


def word_masks(lits: Column, words: int, positive: bool) -> List[Column]:
    """Per word, the bits of the literals of one sign."""
    return [
        F.aggregate(
            F.filter(lits, _in_word(w, positive)),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc.bitwiseOR(
                shift_left(F.lit(1).cast("bigint"), F.pmod(F.abs(x) - 1, F.lit(MAX_MASK_FEATURES)))
            ),
        )
        for w in range(words)
    ]


def with_words(df: DataFrame, words: int, prefix: str) -> DataFrame:
    p = word_masks(F.col("lits"), words, True)
    q = word_masks(F.col("lits"), words, False)
    return df.select(
        "*", *[c.alias(f"{prefix}p{i}") for i, c in enumerate(p)], *[c.alias(f"{prefix}q{i}") for i, c in enumerate(q)]
    )


def covers(words: int, rule, rec) -> Column:
    """Rule literals are a subset of record literals, word by word."""
    parts = []
    for i in range(words):
        parts.append(rule(f"rp{i}").bitwiseAND(F.bitwise_not(rec(f"cp{i}"))) == 0)
        parts.append(rule(f"rq{i}").bitwiseAND(F.bitwise_not(rec(f"cq{i}"))) == 0)
    return reduce(lambda a, b: a & b, parts)


def rule_words(clean: DataFrame, words: int) -> DataFrame:
    """Clean rules with word masks: ``problem_id, lits, rp*, rq*``."""
    return with_words(clean.select("problem_id", "lits"), words, "r")


def record_words(records: DataFrame, words: int) -> DataFrame:
    return with_words(records, words, "c")


def broken_counts(records: DataFrame, clean: DataFrame, words: int) -> DataFrame:
    """Records with ``broken`` (distinct clean rules broken) and ``blocked``."""
    rules = rule_words(clean, words)
    n_rules = clean.count()
    fields = [f"rp{i}" for i in range(words)] + [f"rq{i}" for i in range(words)]
    per_set = rules.groupBy("problem_id").agg(F.collect_list(F.struct(*fields)).alias("__rules"))
    rec = record_words(records, words)
    j = join_small(rec, per_set, ["problem_id"], "left", salt_by=["record_id"], small_rows=n_rules)
    empty = F.array().cast("array<struct<" + ",".join(f"{f}:bigint" for f in fields) + ">>")
    broken = F.size(
        F.filter(
            F.coalesce(F.col("__rules"), empty),
            lambda r: covers(words, lambda c: r[c], F.col),
        )
    )
    out_cols = [c for c in records.columns]
    return j.select(*out_cols, broken.cast("int").alias("broken")).withColumn("blocked", F.col("broken") > 0)


def violations(records: DataFrame, clean: DataFrame, words: int) -> DataFrame:
    """One row per (record, broken rule): ``record_id, problem_id, lits``."""
    rules = rule_words(clean, words).withColumnRenamed("lits", "rule_lits")
    rec = record_words(records.select("record_id", "problem_id", "lits"), words)
    cond = covers(words, F.col, F.col)
    j = join_small(rec, rules, ["problem_id"], "inner", condition=cond, salt_by=["record_id"])
    return j.select("record_id", "problem_id", F.col("rule_lits").alias("lits"))


def violations_longform(records: DataFrame, clean: DataFrame) -> DataFrame:
    """The same rows as ``violations``, by set containment in long form.

    Each rule is filed under its literal that fewest rules of its set hold. A
    record looks up the rules filed under its own literals, and a rule is broken
    when all its ``k`` literals are matched. Only the rules filed under a literal
    are looked at, and only broken ones leave the record's row, so nothing but
    the records themselves is ever shuffled. No feature count or word layout is
    needed, so it also serves open feature spaces.
    """
    rule_lits = clean.select("problem_id", "lits", F.explode("lits").alias("lit"))
    use = rule_lits.groupBy("problem_id", "lit").agg(F.count(F.lit(1)).alias("rules"))
    filed = rule_lits.join(use, ["problem_id", "lit"]).groupBy("problem_id", "lits").agg(F.min(F.struct("rules", "lit"))["lit"].alias("lit"))
    by_lit = filed.groupBy("problem_id", "lit").agg(F.collect_list("lits").alias("rules"))
    per_set = by_lit.groupBy("problem_id").agg(F.map_from_entries(F.collect_list(F.struct("lit", "rules"))).alias("filed"))
    rec = records.select("record_id", "problem_id", F.array_distinct("lits").alias("lits"))
    j = join_small(rec, per_set, ["problem_id"], "inner", salt_by=["record_id"], small_rows=clean.count())

    def broken(lit):
        rules = F.coalesce(F.try_element_at("filed", lit), F.array().cast("array<array<int>>"))
        return F.filter(rules, lambda rule: F.size(F.array_intersect(rule, F.col("lits"))) == F.size(rule))

    return j.select("record_id", "problem_id", F.explode(F.flatten(F.transform("lits", broken))).alias("lits"))
