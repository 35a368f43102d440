"""Jobs that load, clean, describe and rewrite rule sets.

All of them start from ``load_rules``: one clean table of forbidden literal
sets built from the text rule files (``rule_lines``) and the long-form rule
table (``rule_literals``), with malformed input quarantined. The reference SQL
constants below state the same results in DuckDB over the input tables
registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions.literals import has_both_signs, negate_all, sort_by_feature
from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.operators.joins import join_small
from nogood.queries.common import job, rule_load, run_dir, table, write_and_read
from nogood.sources import rule_table

# DuckDB: sets with resolved n, text rule lines tagged with a quarantine
# reason, table rules with theirs, and the clean rules; shared by the
# reference SQL of every rule job.
CLEAN_RULES_CTES = r"""
sets AS (
  SELECT problem_id, lower(trim(origin)) AS origin, path, n_vars, lower(trim(semantics)) AS semantics
  FROM rule_sets),
toks AS (
  SELECT path, line_no, value, list_filter(string_split_regex(value, '[ \t\r]+'), lambda x: x <> '') AS t
  FROM rule_lines),
hdr AS (
  SELECT path, arg_max(t, line_no) AS t FROM toks WHERE t[1] = 'p' GROUP BY path),
resolved AS (
  SELECT s.problem_id, s.origin, s.path, s.semantics,
         CASE WHEN s.origin = 'text' THEN coalesce(TRY_CAST(h.t[3] AS INTEGER), s.n_vars) ELSE s.n_vars END AS n,
         CASE WHEN s.origin = 'text' THEN TRY_CAST(h.t[4] AS BIGINT) END AS declared
  FROM sets s LEFT JOIN hdr h ON s.origin = 'text' AND h.path = s.path),
tl AS (
  SELECT r.problem_id, r.n, r.semantics, k.path, k.line_no, k.value, k.t,
         list_bool_and(list_transform(k.t, lambda x: regexp_matches(x, '^-?[0-9]+$'))) AS all_int,
         list_transform(k.t, lambda x: TRY_CAST(x AS BIGINT)) AS ints
  FROM toks k JOIN resolved r ON r.origin = 'text' AND r.path = k.path
  WHERE regexp_matches(k.t[1], '^-?[0-9]')),
tagged AS (
  SELECT *, coalesce(all_int AND len(t) = 1 AND ints[1] = 0, false) AS empty,
    CASE WHEN all_int AND len(t) = 1 AND ints[1] = 0 THEN NULL
         WHEN n IS NULL THEN 'no_header'
         WHEN NOT all_int THEN 'not_integer'
         WHEN coalesce(ints[len(ints)] <> 0, true) THEN 'no_terminator'
         WHEN list_bool_or(list_transform(ints[1:len(ints) - 1], lambda x: x = 0)) THEN 'inner_zero'
         WHEN list_bool_or(list_transform(ints[1:len(ints) - 1], lambda x: x IS NULL OR abs(x) > n)) THEN 'out_of_range'
    END AS reason
  FROM tl),
text_read AS (
  SELECT problem_id, semantics, list_distinct(CAST(ints[1:len(ints) - 1] AS INTEGER[])) AS lits
  FROM tagged WHERE reason IS NULL AND NOT empty),
table_sets AS (
  SELECT problem_id, n, semantics FROM resolved WHERE origin = 'table' AND n IS NOT NULL),
trules AS (
  SELECT problem_id, rule_id, list_distinct(list(lit)) AS lits, bool_or(lit IS NULL) AS has_null,
         bool_or(lit = 0) AS has_zero, max(abs(lit)) AS max_abs
  FROM rule_literals GROUP BY problem_id, rule_id),
tclass AS (
  SELECT r.*, s.n, s.semantics,
    CASE WHEN s.n IS NULL THEN 'unknown_set' WHEN r.has_null THEN 'null_literal'
         WHEN r.has_zero THEN 'zero_literal' WHEN r.max_abs > s.n THEN 'out_of_range' END AS reason
  FROM trules r LEFT JOIN table_sets s ON s.problem_id = r.problem_id),
read_all AS (
  SELECT problem_id, CASE WHEN semantics = 'cnf' THEN list_transform(lits, lambda x: -x) ELSE lits END AS lits
  FROM (SELECT problem_id, semantics, lits FROM text_read
        UNION ALL SELECT problem_id, semantics, lits FROM tclass WHERE reason IS NULL)),
read_sorted AS (
  SELECT problem_id,
         list_transform(list_sort(list_transform(lits, lambda x: abs(x) * 2 + CASE WHEN x > 0 THEN 1 ELSE 0 END)),
                        lambda y: CASE WHEN y % 2 = 1 THEN CAST(y // 2 AS INTEGER) ELSE CAST(-(y // 2) AS INTEGER) END) AS lits,
         len(list_distinct(list_transform(lits, lambda x: abs(x)))) < len(lits) AS tautology
  FROM read_all),
clean AS (
  SELECT DISTINCT r.problem_id, r.lits, CAST(len(r.lits) AS INTEGER) AS k, CAST(s.n AS INTEGER) AS n_vars
  FROM read_sorted r JOIN resolved s ON s.problem_id = r.problem_id WHERE NOT r.tautology),
masks AS (
  SELECT problem_id,
         CAST(list_sum(list_transform(lits, lambda x: CASE WHEN x > 0 THEN (1::BIGINT << (x - 1)) ELSE 0::BIGINT END)) AS BIGINT) AS pos,
         CAST(list_sum(list_transform(lits, lambda x: CASE WHEN x < 0 THEN (1::BIGINT << (-x - 1)) ELSE 0::BIGINT END)) AS BIGINT) AS neg,
         k, CAST(list_max(list_transform(lits, lambda x: abs(x))) AS INTEGER) AS top
  FROM clean WHERE n_vars <= 62),
msets AS (
  SELECT problem_id, CAST(n AS INTEGER) AS n FROM resolved WHERE n IS NOT NULL AND n <= 62)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_RULES_CTES + body


LOAD_RULES_SQL = _with("SELECT problem_id, lits, k, n_vars FROM clean")

RULES_FROM_TEXT_SQL = _with(
    "SELECT c.problem_id, c.lits, c.k FROM clean c JOIN resolved r ON r.problem_id = c.problem_id WHERE r.origin = 'text'"
)

RULES_FROM_TABLE_SQL = _with(
    "SELECT c.problem_id, c.lits, c.k FROM clean c JOIN resolved r ON r.problem_id = c.problem_id WHERE r.origin = 'table'"
)

BAD_RULE_LINES_SQL = _with("SELECT path, line_no, value, reason FROM tagged WHERE reason IS NOT NULL")

BAD_RULE_LITERALS_SQL = _with("SELECT problem_id, rule_id, reason FROM tclass WHERE reason IS NOT NULL")

RULE_MASKS_SQL = _with("SELECT problem_id, pos, neg, k, top FROM masks")

RULE_SET_SUMMARY_SQL = _with(
    """
, rd AS (SELECT problem_id, count(*) AS read_rules, count(DISTINCT lits) AS distinct_rules FROM read_sorted GROUP BY 1),
  cl AS (SELECT problem_id, count(*) AS clean_rules FROM clean GROUP BY 1),
  bt AS (SELECT path, count(*) AS bad FROM tagged WHERE reason IS NOT NULL GROUP BY 1),
  bl AS (SELECT problem_id, count(*) AS bad FROM tclass WHERE reason IS NOT NULL GROUP BY 1)
SELECT r.problem_id, CAST(r.n AS INTEGER) AS n_vars, r.declared AS declared_rules,
       coalesce(rd.read_rules, 0) AS read_rules, coalesce(rd.distinct_rules, 0) AS distinct_rules,
       coalesce(cl.clean_rules, 0) AS clean_rules,
       CASE WHEN r.origin = 'text' THEN coalesce(bt.bad, 0) ELSE coalesce(bl.bad, 0) END AS bad_rules
FROM resolved r LEFT JOIN rd ON rd.problem_id = r.problem_id LEFT JOIN cl ON cl.problem_id = r.problem_id
LEFT JOIN bt ON bt.path = r.path LEFT JOIN bl ON bl.problem_id = r.problem_id
"""
)

FEATURE_RULE_COUNTS_SQL = _with(
    """
, lit_rows AS (SELECT problem_id, unnest(lits) AS lit FROM clean),
  cnt AS (SELECT problem_id, abs(lit) AS var, count(*) FILTER (WHERE lit > 0) AS p, count(*) FILTER (WHERE lit < 0) AS q
          FROM lit_rows GROUP BY 1, 2),
  grid AS (SELECT problem_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS var FROM resolved WHERE n IS NOT NULL)
SELECT g.problem_id, g.var, coalesce(c.p, 0) AS pos_rules, coalesce(c.q, 0) AS neg_rules
FROM grid g LEFT JOIN cnt c ON c.problem_id = g.problem_id AND c.var = g.var
"""
)

RULES_IN_SCOPE_SQL = _with(
    """
SELECT problem_id, lits, list_bool_or(list_transform(lits, lambda x: abs(x) = 9)) AS has_new
FROM clean WHERE n_vars >= 9 AND list_bool_and(list_transform(lits, lambda x: abs(x) <= 9))
"""
)

RULES_TOUCHING_SQL = _with(
    """
SELECT problem_id, lits, list_contains(lits, 5) AS positive
FROM clean WHERE list_contains(lits, 5) OR list_contains(lits, -5)
"""
)

RULES_SPANNING_SQL = _with(
    """
SELECT problem_id, lits, list_bool_or(list_transform(lits, lambda x: abs(x) > 6)) AS crosses
FROM clean WHERE list_bool_or(list_transform(lits, lambda x: abs(x) <= 6))
"""
)

SUBSUMED_RULES_SQL = _with(
    """
SELECT a.problem_id, a.lits, CAST(min(b.k) AS INTEGER) AS min_subsumer_k
FROM clean a JOIN clean b ON a.problem_id = b.problem_id AND b.k < a.k AND list_has_all(a.lits, b.lits)
GROUP BY a.problem_id, a.lits
"""
)

VARIABLE_SCORES_SQL = _with(
    """
, grid AS (SELECT problem_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS var FROM resolved WHERE n IS NOT NULL),
  terms AS (
    SELECT g.problem_id, g.var,
           CASE WHEN list_contains(list_transform(c.lits, lambda x: abs(x)), g.var)
                THEN (CASE WHEN c.k = 1 THEN 'inf'::DOUBLE ELSE -log2(1 - pow(2.0, -(c.k - 1))) END)
                ELSE -log2(1 - pow(2.0, -c.k)) END AS t
    FROM grid g JOIN clean c ON c.problem_id = g.problem_id)
SELECT g.problem_id, g.var, coalesce(sum(t.t), 0.0) AS score
FROM grid g LEFT JOIN terms t ON t.problem_id = g.problem_id AND t.var = g.var
GROUP BY g.problem_id, g.var
"""
)

VARIABLE_ORDER_SQL = (
    "WITH s AS (" + VARIABLE_SCORES_SQL + ") SELECT problem_id, var, CAST(row_number() OVER "
    "(PARTITION BY problem_id ORDER BY round(score, 9) DESC, var) AS INTEGER) AS rank FROM s"
)

RULES_RENAMED_SQL = (
    "WITH o AS (" + VARIABLE_ORDER_SQL + "), c AS (" + LOAD_RULES_SQL + "), "
    "lr AS (SELECT c.problem_id, c.lits AS old, c.k, unnest(c.lits) AS lit FROM c), "
    "nl AS (SELECT lr.problem_id, lr.old, lr.k, CAST(sign(lr.lit) * o.rank AS INTEGER) AS lit FROM lr "
    "JOIN o ON o.problem_id = lr.problem_id AND o.var = abs(lr.lit)) "
    "SELECT problem_id, list_transform(list_sort(list(abs(lit) * 2 + CASE WHEN lit > 0 THEN 1 ELSE 0 END)), "
    "lambda y: CASE WHEN y % 2 = 1 THEN CAST(y // 2 AS INTEGER) ELSE CAST(-(y // 2) AS INTEGER) END) AS lits, k "
    "FROM nl GROUP BY problem_id, old, k"
)

BAD_VARIABLE_ORDERS_SQL = _with(
    """
, d AS (SELECT DISTINCT problem_id, var, rank FROM variable_orders),
  st AS (SELECT problem_id, count(*) AS rows_, count(DISTINCT var) AS vars, count(DISTINCT rank) AS ranks,
                min(var) AS min_var, max(var) AS max_var, min(rank) AS min_rank, max(rank) AS max_rank
         FROM d GROUP BY 1)
SELECT st.problem_id,
       coalesce(r.n IS NOT NULL AND st.rows_ = r.n AND st.vars = r.n AND st.ranks = r.n AND st.min_var >= 1
                AND st.max_var <= r.n AND st.min_rank >= 1 AND st.max_rank <= r.n, false) AS valid
FROM st LEFT JOIN resolved r ON r.problem_id = st.problem_id
"""
)


# --------------------------------------------------------------------------
# jobs


@job
def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules of every set; also writes both quarantine tables."""
    load = rule_load(spark, folder)
    out = run_dir(spark, "load-rules")
    load.bad_lines.write.parquet(f"{out}/bad_rule_lines")
    load.bad_literals.write.parquet(f"{out}/bad_rule_literals")
    return write_and_read(load.clean.select("problem_id", "lits", F.col("k").cast("int").alias("k"), "n_vars"), f"{out}/rules")


def _clean_of_origin(spark: SparkSession, folder: str, origin: str) -> DataFrame:
    load = rule_load(spark, folder)
    sets = load.sets.where(F.col("origin") == origin).select("problem_id")
    return join_small(load.clean, sets, ["problem_id"], "left_semi", salt_by=["lits"]).select(
        "problem_id", "lits", F.col("k").cast("int").alias("k")
    )


@job
def rules_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules of the sets stored as text rule files."""
    return _clean_of_origin(spark, folder, "text")


@job
def rules_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules of the sets stored long form in ``rule_literals``.

    Only the rule table and the set table are read: a table set's feature
    count is its ``n_vars``.
    """
    rule_sets = table(spark, folder, "rule_sets")
    sets = rule_sets.where(F.lower(F.trim("origin")) == "table").select(
        "problem_id", F.col("n_vars").cast("int").alias("n"), F.lower(F.trim("semantics")).alias("semantics")
    )
    rules = rule_table.classify_rules(
        rule_table.group_rules(table(spark, folder, "rule_literals")), sets.where(F.col("n").isNotNull())
    ).where(F.col("reason").isNull())
    lits = F.when(F.col("semantics") == "cnf", negate_all(F.col("lits"))).otherwise(F.col("lits"))
    return (
        rules.select("problem_id", sort_by_feature(lits).alias("lits"))
        .where(~has_both_signs(F.col("lits")))
        .distinct()
        .select("problem_id", "lits", F.size("lits").cast("int").alias("k"))
    )


@job
def bad_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rule lines of text rule files with the reason."""
    return rule_load(spark, folder).bad_lines


@job
def bad_rule_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable long-form rules with the reason."""
    return rule_load(spark, folder).bad_literals


@job
def rule_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: resolved n, declared, read, distinct, clean and bad rule counts."""
    return R.summary(rule_load(spark, folder))


@job
def rule_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules of sets with at most 62 features as bit masks."""
    return R.masks(rule_load(spark, folder).clean).select("problem_id", "pos", "neg", "k", "top")


@job
def feature_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per set and feature: clean rules forbidding it present / absent."""
    return R.feature_rule_counts(rule_load(spark, folder))


@job
def rules_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Rules within features 1..9, flagged when they hold feature 9."""
    return R.in_scope(rule_load(spark, folder).clean, 9)


@job
def rules_touching(spark: SparkSession, folder: str) -> DataFrame:
    """Rules holding feature 5 with either sign."""
    return R.touching(rule_load(spark, folder).clean, 5)


@job
def rules_spanning(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with a feature in 1..6, flagged when they also reach past 6."""
    return R.spanning(rule_load(spark, folder).clean, 6)


@job
def subsumed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules with a proper subset among the rules of their set."""
    return R.subsumed(rule_load(spark, folder).clean)


@job
def variable_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Information score of every feature of every set with a resolved n."""
    load = rule_load(spark, folder)
    return O.scores(load.clean, load.sets.select("problem_id", "n"))


@job
def variable_order(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by score (descending), ties by feature number."""
    return O.ranks(variable_scores(spark, folder))


@job
def rules_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rules with features renumbered by score rank."""
    load = rule_load(spark, folder)
    order = O.ranks(O.scores(load.clean, load.sets.select("problem_id", "n")))
    return O.rename_rules(load.clean, order).select("problem_id", "lits", F.col("k").cast("int").alias("k"))


@job
def bad_variable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per given order: whether it is a bijection of features and ranks 1..n."""
    load = rule_load(spark, folder)
    return O.check_given(table(spark, folder, "variable_orders"), load.sets.select("problem_id", "n"))


@job
def rules_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean rule set as rule text: a ``p cnf N M`` header, then one
    line per rule; one text file per set is written."""
    load = rule_load(spark, folder)
    lines = R.to_text_lines(load)
    out = run_dir(spark, "rules-to-text")
    # Opening and moving the files is most of the work, however small they are: a
    # fixed number of tasks shares it, and each moves its own files into place.
    (
        lines.repartition(4 * spark.sparkContext.defaultParallelism, "problem_id")
        .sortWithinPartitions("problem_id", "line_no")
        .select("problem_id", "value")
        .write.partitionBy("problem_id")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .text(f"{out}/files")
    )
    return lines


@job
def rules_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert ``rule_literals`` into a rules table one load day at a time."""
    from nogood.sources.rule_merge import merge_daily

    return merge_daily(
        spark,
        table(spark, folder, "rule_literals"),
        table(spark, folder, "rule_sets"),
        run_dir(spark, "rules-merge"),
    )


__all__ = [
    "load_rules",
    "rules_from_text",
    "rules_from_table",
    "bad_rule_lines",
    "bad_rule_literals",
    "rule_set_summary",
    "rule_masks",
    "feature_rule_counts",
    "rules_in_scope",
    "rules_touching",
    "rules_spanning",
    "subsumed_rules",
    "variable_scores",
    "variable_order",
    "rules_renamed",
    "bad_variable_orders",
    "rules_to_text",
    "rules_incremental_merge",
]


RULES_TO_TEXT_SQL = _with(
    """
, m AS (SELECT problem_id, count(*) AS m FROM clean GROUP BY 1),
  body AS (SELECT problem_id, array_to_string(lits, ' ') || ' 0' AS value FROM clean)
SELECT r.problem_id, 1 AS line_no, 'p cnf ' || r.n || ' ' || coalesce(m.m, 0) AS value
FROM resolved r LEFT JOIN m ON m.problem_id = r.problem_id WHERE r.n IS NOT NULL
UNION ALL
SELECT problem_id, CAST(row_number() OVER (PARTITION BY problem_id ORDER BY value) + 1 AS INTEGER) AS line_no, value FROM body
"""
)

RULES_INCREMENTAL_MERGE_SQL = _with(
    """
, g AS (SELECT l.problem_id, l.rule_id, list_distinct(list(l.lit)) AS v, bool_or(l.lit IS NULL) AS has_null,
               max(l.loaded_at) AS last_loaded_at
        FROM rule_literals l GROUP BY 1, 2),
  j AS (SELECT g.*, s.n, s.semantics,
               CASE WHEN s.semantics = 'cnf' THEN list_transform(g.v, lambda x: -x) ELSE g.v END AS f
        FROM g JOIN resolved s ON s.problem_id = g.problem_id AND s.origin = 'table')
SELECT problem_id, rule_id,
       list_transform(list_sort(list_transform(f, lambda x: abs(x) * 2 + CASE WHEN x > 0 THEN 1 ELSE 0 END)),
                      lambda y: CASE WHEN y % 2 = 1 THEN CAST(y // 2 AS INTEGER) ELSE CAST(-(y // 2) AS INTEGER) END) AS lits,
       coalesce(n IS NOT NULL AND NOT has_null AND NOT list_bool_or(list_transform(v, lambda x: x = 0 OR abs(x) > n))
                AND len(list_distinct(list_transform(v, lambda x: abs(x)))) = len(v), false) AS valid,
       last_loaded_at
FROM j
"""
)
