"""Feature order: information scores, ranks, renaming and translating back.

Growing the frontier over the most constraining features first keeps it
small. The score of feature v in a rule set sums, over its clean rules r of
size k, the information the rule gives once v is fixed:

    -log2(1 - 2^-(k-1))   if v occurs in r (either sign)
    -log2(1 - 2^-k)       otherwise

A one-literal rule on v makes the score +infinity (v is forced). Features are
ranked by score descending (scores compared rounded to 9 decimals), ties by
feature number. Enumerating under an order means renaming every feature to its
rank, enumerating, and translating each solution code back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nogood.functions.bits import each_feature, shift_left, shift_right
from nogood.functions.literals import sort_by_feature
from nogood.operators.joins import join_small

INF = float("inf")


def _info(k: Column) -> Column:
    """-log2(1 - 2^-k) for k >= 1 (k = 0 means a rule that always holds: +inf)."""
    return F.when(k <= 0, F.lit(INF)).otherwise(-F.log2(F.lit(1.0) - F.pow(F.lit(2.0), -k.cast("double"))))


def scores(clean: DataFrame, sets: DataFrame) -> DataFrame:
    """``problem_id, var, score`` for every feature 1..n of sets ``(problem_id, n)``.

    Per-size integer counts are taken first (rules of size k, and rules of
    size k holding v), so the floating point sum has few, fixed terms.
    """
    by_k = clean.groupBy("problem_id", "k").agg(F.count(F.lit(1)).alias("c"))
    with_v = (
        clean.select("problem_id", "k", F.explode("lits").alias("lit"))
        .groupBy("problem_id", F.abs("lit").cast("int").alias("var"), "k")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    grid = sets.where(F.col("n").isNotNull()).select(
        "problem_id", each_feature(F.col("n")).alias("var")
    )
    terms = grid.join(by_k, "problem_id", "inner").join(with_v, ["problem_id", "var", "k"], "left")
    d = F.coalesce(F.col("d"), F.lit(0))
    term = (F.col("c") - d) * _info(F.col("k")) + F.when(d > 0, d * _info(F.col("k") - 1)).otherwise(F.lit(0.0))
    summed = terms.groupBy("problem_id", "var").agg(F.sum(term).alias("score"))
    return grid.join(summed, ["problem_id", "var"], "left").select(
        "problem_id", F.col("var").cast("int").alias("var"), F.coalesce("score", F.lit(0.0)).alias("score")
    )


def ranks(score_rows: DataFrame) -> DataFrame:
    """``problem_id, var, rank``: 1 = highest score (rounded to 9 places), ties by var."""
    w = Window.partitionBy("problem_id").orderBy(F.desc(F.round("score", 9)), F.asc("var"))
    return score_rows.select("problem_id", "var", F.row_number().over(w).cast("int").alias("rank"))


def order_arrays(order: DataFrame) -> DataFrame:
    """Per set the order as arrays: ``rank_of[var-1]`` and ``var_at[rank-1]``."""
    g = order.groupBy("problem_id").agg(F.collect_list(F.struct("var", "rank")).alias("o"))
    return g.select(
        "problem_id",
        F.transform(F.array_sort(F.col("o")), lambda s: s["rank"]).alias("rank_of"),
        F.transform(
            F.array_sort(F.transform(F.col("o"), lambda s: F.struct(s["rank"].alias("r"), s["var"].alias("v")))),
            lambda s: s["v"],
        ).alias("var_at"),
    )


def rename_rules(clean: DataFrame, order: DataFrame) -> DataFrame:
    """Clean rules with each literal renamed to ``sign * rank`` (sorted by new feature)."""
    arrays = order_arrays(order).select("problem_id", "rank_of")
    j = join_small(clean, arrays, ["problem_id"], "inner", salt_by=["lits"])
    renamed = F.transform(F.col("lits"), lambda x: F.signum(x).cast("int") * F.element_at(F.col("rank_of"), F.abs(x)))
    return j.select("problem_id", sort_by_feature(renamed).alias("lits"), "k", "n_vars")


def translate_back(solutions: DataFrame, order: DataFrame) -> DataFrame:
    """Map codes over renamed features back to the original features."""
    arrays = order_arrays(order).select("problem_id", "var_at")
    j = join_small(solutions, arrays, ["problem_id"], "inner", salt_by=["id"])
    back = F.aggregate(
        F.sequence(F.lit(1), F.size("var_at")),
        F.lit(0).cast("bigint"),
        lambda acc, r: acc.bitwiseOR(
            shift_left(shift_right(F.col("id"), r - 1).bitwiseAND(F.lit(1).cast("bigint")), F.element_at("var_at", r) - 1)
        ),
    )
    return j.select("problem_id", back.alias("id"))


def check_given(orders: DataFrame, sets: DataFrame) -> DataFrame:
    """``problem_id, valid``: the rows pair features 1..n one-to-one with ranks 1..n."""
    d = orders.select("problem_id", "var", "rank").distinct()
    stats = d.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("var").alias("vars"),
        F.count_distinct("rank").alias("ranks"),
        F.min("var").alias("min_var"),
        F.max("var").alias("max_var"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    j = stats.join(sets.select("problem_id", "n"), "problem_id", "left")
    n = F.col("n")
    valid = (
        n.isNotNull()
        & (F.col("rows") == n)
        & (F.col("vars") == n)
        & (F.col("ranks") == n)
        & (F.col("min_var") >= 1)
        & (F.col("max_var") <= n)
        & (F.col("min_rank") >= 1)
        & (F.col("max_rank") <= n)
    )
    return j.select("problem_id", F.coalesce(valid, F.lit(False)).alias("valid"))


def valid_given(orders: DataFrame, sets: DataFrame) -> DataFrame:
    """The given orders that pass ``check_given``, one row per feature:
    ``problem_id, var, rank``. ``sets``: ``problem_id, n``."""
    ok = check_given(orders, sets).where(F.col("valid")).select("problem_id")
    d = orders.select("problem_id", F.col("var").cast("int").alias("var"), F.col("rank").cast("int").alias("rank")).distinct()
    return d.join(ok, "problem_id", "left_semi")


def order_json(order: DataFrame) -> DataFrame:
    """``problem_id, order_json``: ``{"var":rank,...}`` in rank order, no spaces."""
    g = order.groupBy("problem_id").agg(F.array_sort(F.collect_list(F.struct("rank", "var"))).alias("o"))
    body = F.array_join(
        F.transform(F.col("o"), lambda s: F.concat(F.lit('"'), s["var"].cast("string"), F.lit('":'), s["rank"].cast("string"))),
        ",",
    )
    return g.select("problem_id", F.concat(F.lit("{"), body, F.lit("}")).alias("order_json"))
