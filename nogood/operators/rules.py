"""Loading, cleaning and describing rule sets.

``load_rules`` turns the raw sources into one clean table of forbidden literal
sets, one row per distinct ``(problem_id, lits)``:

* a set's feature count ``n`` is the last text header's, else
  ``rule_sets.n_vars``; sets with neither load nothing;
* semantics is trimmed and case-folded; under ``cnf`` a rule is a disjunction
  that must hold, so its forbidden combination is every literal negated;
* repeated literals collapse; a rule with both signs of a feature can never
  hold and is dropped;
* literals are kept sorted by feature.

Everything is lazy DataFrame code; the only actions are the row counts that
decide whether the per-set lookup table is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.functions.bits import MAX_MASK_FEATURES, each_feature, mask_of
from nogood.functions.literals import has_both_signs, negate_all, sort_by_feature
from nogood.operators.joins import join_small
from nogood.sources import rule_table, rule_text
from nogood.sources.tables import RuleSources


@dataclass
class RuleLoad:
    """All tables of one rule load (lazy)."""

    sets: DataFrame  # problem_id, origin, path, n, semantics, declared
    read: DataFrame  # problem_id, lits (forbid form, sorted), tautology
    bad_lines: DataFrame  # path, line_no, value, reason
    bad_literals: DataFrame  # problem_id, rule_id, reason
    clean: DataFrame  # problem_id, lits, k, n_vars


def resolve_sets(rule_sets: DataFrame, rule_lines: DataFrame, rows: Optional[int] = None) -> DataFrame:
    """Per set: ``problem_id, origin, path, n, semantics, declared``. ``rows``
    bounds the number of files that sets name, if known."""
    heads = rule_text.headers(rule_lines)
    sets = rule_sets.select(
        "problem_id",
        F.lower(F.trim("origin")).alias("origin"),
        "path",
        F.col("n_vars").cast("int").alias("n_vars"),
        F.lower(F.trim("semantics")).alias("semantics"),
    )
    if rows is not None:
        # Lines of files that no set names must not count against the bound.
        heads = join_small(heads, sets.select("path").distinct(), ["path"], "left_semi", salt_by=["declared"], small_rows=rows)
    j = join_small(sets, heads, ["path"], "left", condition=F.col("origin") == F.lit("text"), salt_by=["problem_id"], small_rows=rows)
    is_text = F.col("origin") == F.lit("text")
    return j.select(
        "problem_id",
        "origin",
        "path",
        F.when(is_text, F.coalesce("header_n", "n_vars")).otherwise(F.col("n_vars")).alias("n"),
        "semantics",
        F.when(is_text, F.col("declared")).alias("declared"),
    )


def _forbid_form(lits, semantics):
    return F.when(semantics == F.lit("cnf"), negate_all(lits)).otherwise(lits)


def load_rules(src: RuleSources, keep: Optional[Callable[[str, DataFrame], DataFrame]] = None) -> RuleLoad:
    """The rule load of the raw sources. ``keep(name, rows)``, if given, stores
    the tables ``sets`` and ``clean`` and returns them as stored, for callers that
    use them more than once."""
    keep = keep or (lambda name, rows: rows)
    n_sets = src.rule_sets.count()  # bounds every small side below
    sets = keep("sets", resolve_sets(src.rule_sets, src.rule_lines, n_sets))

    text_sets = sets.where(F.col("origin") == "text").select("path", "problem_id", "n", "semantics")
    lines = join_small(src.rule_lines, text_sets, ["path"], "inner", salt_by=["line_no"], small_rows=n_sets)
    tagged = rule_text.classify_lines(lines.select("path", "line_no", "value", "problem_id", "n", "semantics"))
    bad_lines = tagged.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
    text_read = tagged.where(F.col("lits").isNotNull()).select("problem_id", _forbid_form(F.col("lits"), F.col("semantics")).alias("lits"))

    table_sets = sets.where(F.col("origin") == "table").where(F.col("n").isNotNull()).select(
        "problem_id", "n", "semantics"
    )
    rules = rule_table.classify_rules(rule_table.group_rules(src.rule_literals), table_sets, n_sets)
    bad_literals = rules.where(F.col("reason").isNotNull()).select("problem_id", "rule_id", "reason")
    table_read = rules.where(F.col("reason").isNull()).select(
        "problem_id", _forbid_form(F.col("lits"), F.col("semantics")).alias("lits")
    )

    read = text_read.unionByName(table_read).select(
        "problem_id",
        sort_by_feature(F.col("lits")).alias("lits"),
        has_both_signs(F.col("lits")).alias("tautology"),
    )
    clean_sets = read.where(~F.col("tautology")).select("problem_id", "lits").distinct()
    clean = join_small(
        clean_sets, sets.select("problem_id", F.col("n").alias("n_vars")), ["problem_id"], "inner", salt_by=["lits"], small_rows=n_sets
    ).select("problem_id", "lits", F.size("lits").alias("k"), "n_vars")
    return RuleLoad(sets=sets, read=read, bad_lines=bad_lines, bad_literals=bad_literals, clean=keep("clean", clean))


def summary(load: RuleLoad) -> DataFrame:
    """Per set counts of declared, read, distinct, clean and bad rules."""
    read = load.read.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("read_rules"), F.count_distinct("lits").alias("distinct_rules")
    )
    clean = load.clean.groupBy("problem_id").agg(F.count(F.lit(1)).alias("clean_rules"))
    bad_text = load.bad_lines.groupBy("path").agg(F.count(F.lit(1)).alias("bad_text"))
    bad_table = load.bad_literals.groupBy("problem_id").agg(F.count(F.lit(1)).alias("bad_table"))
    s = (
        load.sets.join(read, "problem_id", "left")
        .join(clean, "problem_id", "left")
        .join(bad_table, "problem_id", "left")
        .join(bad_text, "path", "left")
    )
    zero = F.lit(0).cast("bigint")
    return s.select(
        "problem_id",
        F.col("n").alias("n_vars"),
        F.col("declared").alias("declared_rules"),
        F.coalesce("read_rules", zero).alias("read_rules"),
        F.coalesce("distinct_rules", zero).alias("distinct_rules"),
        F.coalesce("clean_rules", zero).alias("clean_rules"),
        (
            F.when(F.col("origin") == "text", F.coalesce("bad_text", zero)).otherwise(F.coalesce("bad_table", zero))
        ).alias("bad_rules"),
    )


def masks(clean: DataFrame, max_features: int = MAX_MASK_FEATURES) -> DataFrame:
    """Clean rules of sets with ``n <= 62`` as ``problem_id, pos, neg, k, top``."""
    return clean.where(F.col("n_vars") <= max_features).select(
        "problem_id",
        mask_of(F.col("lits"), True).alias("pos"),
        mask_of(F.col("lits"), False).alias("neg"),
        F.col("k").cast("int").alias("k"),
        F.abs(F.element_at("lits", -1)).cast("int").alias("top"),
    )


def mask_sets(load: RuleLoad, max_features: int = MAX_MASK_FEATURES) -> DataFrame:
    """Sets that can be enumerated with one-word codes: ``problem_id, n``."""
    return load.sets.where(F.col("n").isNotNull() & (F.col("n") <= max_features)).select("problem_id", "n")


def in_scope(clean: DataFrame, new_feature: int) -> DataFrame:
    """Rules of sets with ``n >= new_feature`` whose features all lie in
    ``1..new_feature``; ``has_new`` flags those holding ``new_feature``."""
    return (
        clean.where(F.col("n_vars") >= new_feature)
        .where(F.forall("lits", lambda x: F.abs(x) <= new_feature))
        .select("problem_id", "lits", F.exists("lits", lambda x: F.abs(x) == new_feature).alias("has_new"))
    )


def touching(clean: DataFrame, feature: int) -> DataFrame:
    """Rules holding ``feature`` with either sign; ``positive`` tells which."""
    return clean.where(F.exists("lits", lambda x: F.abs(x) == feature)).select(
        "problem_id", "lits", F.array_contains("lits", feature).alias("positive")
    )


def spanning(clean: DataFrame, level: int) -> DataFrame:
    """Rules with a feature in ``1..level``; ``crosses`` when one is also above."""
    return clean.where(F.exists("lits", lambda x: F.abs(x) <= level)).select(
        "problem_id", "lits", F.exists("lits", lambda x: F.abs(x) > level).alias("crosses")
    )


def feature_rule_counts(load: RuleLoad) -> DataFrame:
    """Per set with a resolved n and feature 1..n: rules holding +v and -v."""
    lit_rows = load.clean.select("problem_id", F.explode("lits").alias("lit"))
    counts = lit_rows.groupBy("problem_id", F.abs("lit").alias("var")).agg(
        F.count(F.when(F.col("lit") > 0, 1)).alias("pos_rules"),
        F.count(F.when(F.col("lit") < 0, 1)).alias("neg_rules"),
    )
    grid = load.sets.where(F.col("n").isNotNull()).select(
        "problem_id", each_feature(F.col("n")).alias("var")
    )
    zero = F.lit(0).cast("bigint")
    return grid.join(counts.withColumn("var", F.col("var").cast("int")), ["problem_id", "var"], "left").select(
        "problem_id",
        F.col("var").cast("int").alias("var"),
        F.coalesce("pos_rules", zero).alias("pos_rules"),
        F.coalesce("neg_rules", zero).alias("neg_rules"),
    )


def subsumed(clean: DataFrame) -> DataFrame:
    """Rules with a proper subset among the rules of their set:
    ``problem_id, lits, min_subsumer_k``.

    Each rule is filed under the literal that fewest rules of its set hold. A
    rule meets the smaller ones filed under its own literals, so a literal that
    most rules share brings hardly any pairs.
    """
    rows = clean.select("problem_id", "lits", "k", F.explode("lits").alias("lit"))
    use = rows.groupBy("problem_id", "lit").agg(F.count("*").alias("n"))
    filed = (
        rows.join(use, ["problem_id", "lit"])
        .groupBy("problem_id", F.col("lits").alias("b_lits"), F.col("k").alias("b_k"))
        .agg(F.min(F.struct("n", "lit"))["lit"].alias("lit"))
    )
    inside = (F.col("b_k") < F.col("k")) & (F.size(F.array_except("b_lits", "lits")) == 0)
    found = rows.join(filed, ["problem_id", "lit"]).where(inside)
    return found.groupBy("problem_id", "lits").agg(F.min("b_k").cast("int").alias("min_subsumer_k"))


def to_text_lines(load: RuleLoad) -> DataFrame:
    """Rule text of every set with a resolved n: ``problem_id, line_no, value``.

    Line 1 is ``p cnf N M``; each clean rule follows as its literals in
    ascending feature order and a closing ``0``.
    """
    from pyspark.sql import Window

    sets = load.sets.where(F.col("n").isNotNull()).select("problem_id", "n")
    counts = load.clean.groupBy("problem_id").agg(F.count(F.lit(1)).alias("m"))
    header = sets.join(counts, "problem_id", "left").select(
        "problem_id",
        F.lit(1).alias("line_no"),
        F.concat(F.lit("p cnf "), F.col("n").cast("string"), F.lit(" "), F.coalesce("m", F.lit(0)).cast("string")).alias("value"),
    )
    body = load.clean.select(
        "problem_id", F.concat(F.array_join(F.col("lits").cast("array<string>"), " "), F.lit(" 0")).alias("value")
    )
    w = Window.partitionBy("problem_id").orderBy("value")
    body = body.select("problem_id", (F.row_number().over(w) + 1).cast("int").alias("line_no"), "value")
    return header.select("problem_id", F.col("line_no").cast("int"), "value").unionByName(body)
