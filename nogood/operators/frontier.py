"""Single steps on a frontier of partial profiles.

A frontier row is ``(problem_id, level, id, n)``: ``id`` fixes features
``1..level`` of a rule set over ``n`` features (bit ``v-1`` = feature ``v``
present). Rules come as masks ``(problem_id, pos, neg, top, second)`` where
``top`` is the largest feature of the rule and ``second`` the next largest
(0 for a one-literal rule).

A rule can first be checked once its ``top`` feature is fixed, so each rule is
used exactly once while a frontier grows: at the level equal to its ``top``.

Lookahead: at level L a rule whose only feature above L is ``v`` (so
``second <= L < top``) *hits* an id when its literals on features ``1..L``
hold in it. When one hitting rule holds ``+v`` and another ``-v``, neither value
of ``v`` can be chosen later, so the id is dead already at level L.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.functions.bits import bit, blocks, low_mask
from nogood.operators.joins import join_small

FRONTIER_COLUMNS = ["problem_id", "level", "id", "n"]


def rule_table(masks: DataFrame) -> DataFrame:
    """Rule masks with ``second``: the second largest feature (0 if none)."""
    rest = F.col("pos").bitwiseOR(F.col("neg")).bitwiseAND(F.bitwise_not(bit(F.col("top"))))
    # the highest set bit of a positive bigint is the length of its binary form
    second = F.when(rest == 0, F.lit(0)).otherwise(F.length(F.bin(rest)))
    return masks.select("problem_id", "pos", "neg", "k", "top", second.cast("int").alias("second"))


def seed(sets: DataFrame, level: int) -> DataFrame:
    """All codes over features ``1..min(level, n)`` for each set ``(problem_id, n)``."""
    lv = F.least(F.lit(level), F.col("n"))
    return sets.select(
        "problem_id",
        lv.cast("int").alias("level"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), low_mask(lv))).alias("id"),
        F.col("n").cast("int").alias("n"),
    )


def drop_blocked(frontier: DataFrame, rules: DataFrame, rows: Optional[int] = None, upto_level: bool = False) -> DataFrame:
    """Remove ids blocked by a rule.

    ``rules``: ``problem_id, pos, neg[, top]``. With ``upto_level`` only rules
    with ``top <= level`` of the row apply (for frontiers whose rows are at
    different levels); otherwise every given rule applies.
    """
    cond = blocks(F.col("id"), F.col("pos"), F.col("neg"))
    cols = ["problem_id", "pos", "neg"]
    if upto_level:
        cond = cond & (F.col("top") <= F.col("level"))
        cols.append("top")
    return join_small(frontier, rules.select(*cols), ["problem_id"], "left_anti", condition=cond, salt_by=["id"], small_rows=rows)


def expand(frontier: DataFrame, feature: int) -> DataFrame:
    """Grow rows at ``level = feature - 1`` (with ``n >= feature``) by both
    values of ``feature``."""
    grow = frontier.where((F.col("level") == feature - 1) & (F.col("n") >= feature))
    return grow.select(
        "problem_id",
        F.lit(feature).cast("int").alias("level"),
        F.explode(F.array(F.col("id"), F.col("id").bitwiseOR(bit(feature)))).alias("id"),
        "n",
    )


def grow(frontier: DataFrame, feature: int) -> DataFrame:
    """Grow rows at ``level = feature - 1`` (with ``n >= feature``) by both
    values of ``feature``; every other row passes through unchanged."""
    g = (F.col("level") == feature - 1) & (F.col("n") >= feature)
    ids = F.when(g, F.array(F.col("id"), F.col("id").bitwiseOR(bit(feature)))).otherwise(F.array(F.col("id")))
    return frontier.select(
        "problem_id",
        F.when(g, F.lit(feature)).otherwise(F.col("level")).cast("int").alias("level"),
        F.explode(ids).alias("id"),
        "n",
    )


def lookahead_rules(rules: DataFrame) -> DataFrame:
    """Rules usable for lookahead, one row per level L with ``second <= L < top``:
    ``problem_id, level, lpos, lneg, vbit, plus``."""
    r = rules.select(
        "problem_id", "pos", "neg", "top", F.explode(F.sequence(F.col("second"), F.col("top") - 1)).alias("level")
    )
    lo = low_mask(F.col("level"))
    vb = bit(F.col("top"))
    return r.select(
        "problem_id",
        F.col("level").cast("int").alias("level"),
        F.col("pos").bitwiseAND(lo).alias("lpos"),
        F.col("neg").bitwiseAND(lo).alias("lneg"),
        vb.alias("vbit"),
        (F.col("pos").bitwiseAND(vb) != 0).alias("plus"),
    )


def lookahead_groups(la_rules: DataFrame) -> DataFrame:
    """Lookahead rules gathered per ``(problem_id, level)`` into one array."""
    return la_rules.groupBy("problem_id", "level").agg(
        F.collect_list(F.struct("lpos", "lneg", "vbit", "plus")).alias("la")
    )


def dead_flag(id_col, la_col):
    """True when some later feature has both values hit (see module doc)."""
    zero = F.lit(0).cast("bigint")

    def hit_bits(plus: bool):
        return F.aggregate(
            la_col,
            zero,
            lambda acc, r: acc.bitwiseOR(
                F.when(
                    (r["plus"] == F.lit(plus)) & blocks(id_col, r["lpos"], r["lneg"]), r["vbit"]
                ).otherwise(zero)
            ),
        )

    return F.coalesce(hit_bits(True).bitwiseAND(hit_bits(False)) != 0, F.lit(False))


def drop_dead(frontier: DataFrame, groups: DataFrame, rows: Optional[int] = None) -> DataFrame:
    """Remove dead ids; ``groups`` from ``lookahead_groups`` (already narrowed
    to the levels present in ``frontier``)."""
    j = join_small(frontier, groups, ["problem_id", "level"], "left", salt_by=["id"], small_rows=rows)
    return j.where(~dead_flag(F.col("id"), F.col("la"))).select(*FRONTIER_COLUMNS)


def dead_ids(frontier: DataFrame, groups: DataFrame, rows: Optional[int] = None) -> DataFrame:
    """The dead rows of ``frontier`` (the complement of ``drop_dead``)."""
    j = join_small(frontier, groups, ["problem_id", "level"], "inner", salt_by=["id"], small_rows=rows)
    return j.where(dead_flag(F.col("id"), F.col("la"))).select(*FRONTIER_COLUMNS)


def next_state(frontier: DataFrame, rules: DataFrame, feature: int) -> DataFrame:
    """Which values of ``feature`` stay allowed for rows at ``level = feature-1``.

    Only rules with ``top = feature`` can newly block: value 0 is blocked when
    one of them blocks ``id``, value 1 when one blocks ``id + 2^(feature-1)``.
    state = 3 - (1 if value 0 is blocked) - (2 if value 1 is blocked), with -1
    instead of 0: 3 = both open, 1 = only absent, 2 = only present.
    """
    r = rules.where(F.col("top") == feature)
    rows = r.count()
    per_set = r.groupBy("problem_id").agg(F.collect_list(F.struct("pos", "neg")).alias("rs"))
    j = join_small(frontier, per_set, ["problem_id"], "left", salt_by=["id"], small_rows=rows)
    vb = bit(feature)
    zero = F.lit(0)
    rs = F.coalesce(F.col("rs"), F.array().cast("array<struct<pos:bigint,neg:bigint>>"))
    b0 = F.exists(rs, lambda x: blocks(F.col("id"), x["pos"], x["neg"]))
    b1 = F.exists(rs, lambda x: blocks(F.col("id").bitwiseOR(vb), x["pos"], x["neg"]))
    state = F.lit(3) - F.when(b0, 1).otherwise(zero) - F.when(b1, 2).otherwise(zero)
    return j.select(
        "problem_id", "id", F.when(state == 0, F.lit(-1)).otherwise(state).cast("int").alias("state")
    )
