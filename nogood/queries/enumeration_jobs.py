"""Jobs that enumerate allowed profiles and describe the solutions.

The enumeration itself is ``nogood.plans.enumerate.enumerate_sets``: all rule
sets with at most 62 features grow one frontier together, one feature per
Spark job, each step written below the run folder. The single-level jobs
(``seed_space``, ``profile_state``, ``expand_frontier``, ``lookahead_dead``,
``prefix_*``) expose the steps of that loop on their own.

The DuckDB reference SQL grows the same frontier with a recursive CTE that
checks each rule when its top feature is fixed, and states the lookahead and
the closed forms of partial searches directly.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.operators import frontier as fr
from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.operators import solutions as S
from nogood.operators.joins import join_small
from nogood.plans.enumerate import enumerate_sets
from nogood.plans.ordered import enumerate_in_order
from nogood.queries.common import job, rule_load, run_dir, table, write_and_read
from nogood.queries.rule_jobs import CLEAN_RULES_CTES, VARIABLE_ORDER_SQL, BAD_VARIABLE_ORDERS_SQL
from nogood.sources import snapshots

# DuckDB: the one-pass tree of live partial profiles of every set with n <= 62
# (level 0..n; a rule is checked once its top feature is fixed), its leaves
# (the solutions) and the lookahead-dead nodes of every level.
ENUMERATION_CTES = (
    CLEAN_RULES_CTES
    + r""",
tree(problem_id, n, level, id) AS (
  SELECT problem_id, n, 0, CAST(0 AS BIGINT) FROM msets
  UNION ALL
  SELECT t.problem_id, t.n, t.level + 1, t.id + b.b * (CAST(1 AS BIGINT) << t.level)
  FROM tree t CROSS JOIN (VALUES (0), (1)) b(b)
  WHERE t.level < t.n AND NOT EXISTS (
    SELECT 1 FROM masks m WHERE m.problem_id = t.problem_id AND m.top = t.level + 1
      AND ((t.id + b.b * (CAST(1 AS BIGINT) << t.level)) & m.pos) = m.pos
      AND ((t.id + b.b * (CAST(1 AS BIGINT) << t.level)) & m.neg) = 0)),
sol AS (SELECT problem_id, id FROM tree WHERE level = n),
dead AS (
  SELECT DISTINCT problem_id, level, id FROM (
    SELECT t.problem_id, t.level, t.id, m.top
    FROM tree t JOIN masks m ON m.problem_id = t.problem_id AND m.top > t.level
    WHERE bit_count((m.pos | m.neg) & ~((CAST(1 AS BIGINT) << t.level) - 1)) = 1
      AND (t.id & m.pos) = (m.pos & ((CAST(1 AS BIGINT) << t.level) - 1))
      AND (t.id & m.neg) = 0
    GROUP BY t.problem_id, t.level, t.id, m.top
    HAVING bool_or((m.pos >> (m.top - 1)) & 1 = 1) AND bool_or((m.neg >> (m.top - 1)) & 1 = 1)))
"""
)


def recursive(body: str) -> str:
    return "WITH RECURSIVE " + ENUMERATION_CTES + body


ENUMERATE_ONEPASS_SQL = recursive("SELECT problem_id, id FROM sol")
ENUMERATE_LOOKAHEAD_SQL = ENUMERATE_ONEPASS_SQL
ENUMERATE_ORDERED_SQL = ENUMERATE_ONEPASS_SQL
ENUMERATE_ENTRY_SQL = ENUMERATE_ONEPASS_SQL

ENUMERATE_GIVEN_ORDER_SQL = (
    "WITH v AS (" + BAD_VARIABLE_ORDERS_SQL + "), s AS (" + ENUMERATE_ONEPASS_SQL + ") "
    "SELECT s.problem_id, s.id FROM s JOIN v ON v.problem_id = s.problem_id WHERE v.valid"
)

SEED_SPACE_SQL = (
    "WITH " + CLEAN_RULES_CTES + " SELECT problem_id, CAST(unnest(range(0, (1 << least(6, n)))) AS BIGINT) AS id FROM msets"
)

DECODE_PROFILES_SQL = recursive(
    """
, g AS (SELECT x.problem_id, x.id, CAST(unnest(range(1, s.n + 1)) AS INTEGER) AS var FROM sol x JOIN msets s ON s.problem_id = x.problem_id)
SELECT problem_id, id, var, (id >> (var - 1)) & 1 = 1 AS present FROM g
"""
)

ENUMERATE_LEVELS_SQL = recursive(
    """
SELECT t.problem_id, CAST(t.level AS INTEGER) AS level, t.id FROM tree t
WHERE t.level >= least(6, t.n)
  AND NOT EXISTS (SELECT 1 FROM dead d WHERE d.problem_id = t.problem_id AND d.level = t.level AND d.id = t.id)
"""
)

LEVELS_HISTOGRAM_SQL = (
    "WITH RECURSIVE "
    + ENUMERATION_CTES
    + """,
nodes AS (SELECT t.problem_id, t.level, t.id FROM tree t WHERE t.level >= least(6, t.n)
          AND NOT EXISTS (SELECT 1 FROM dead d WHERE d.problem_id = t.problem_id AND d.level = t.level AND d.id = t.id)),
grid AS (SELECT problem_id, CAST(unnest(range(least(6, n), n + 1)) AS INTEGER) AS level FROM msets)
SELECT g.problem_id, g.level, count(x.id) AS nodes FROM grid g
LEFT JOIN nodes x ON x.problem_id = g.problem_id AND x.level = g.level GROUP BY g.problem_id, g.level
"""
)

ENUMERATE_PARTIAL_SQL = recursive("SELECT problem_id, CAST(level AS INTEGER) AS level, id FROM tree WHERE level = least(9, n)")

ENUMERATE_CAPPED_SQL = recursive(
    """
, sizes AS (SELECT problem_id, n, level, count(*) AS c FROM tree WHERE level >= least(6, n) GROUP BY 1, 2, 3),
  grid AS (SELECT problem_id, n, CAST(unnest(range(least(6, n), n + 1)) AS INTEGER) AS level FROM msets),
  full_sizes AS (SELECT g.problem_id, g.n, g.level, coalesce(s.c, 0) AS c FROM grid g
                 LEFT JOIN sizes s ON s.problem_id = g.problem_id AND s.level = g.level),
  first_over AS (SELECT problem_id, min(level) AS lv FROM full_sizes WHERE c > 100000 GROUP BY 1),
  pick AS (SELECT m.problem_id, m.n,
                  CASE WHEN f.lv IS NULL THEN m.n WHEN f.lv = least(6, m.n) THEN f.lv ELSE f.lv - 1 END AS level
           FROM msets m LEFT JOIN first_over f ON f.problem_id = m.problem_id)
SELECT t.problem_id, CAST(t.level AS INTEGER) AS level, t.id, t.level = t.n AS complete
FROM tree t JOIN pick p ON p.problem_id = t.problem_id AND p.level = t.level
"""
)

SNAPSHOT_ROUNDTRIP_SQL = recursive("SELECT problem_id, CAST(level AS INTEGER) AS level, id FROM tree WHERE level = 8 AND n >= 8")

SNAPSHOT_CHECK_SQL = (
    "WITH "
    + CLEAN_RULES_CTES
    + """,
snap AS (SELECT DISTINCT problem_id, level, id FROM frontier_snapshots)
SELECT s.problem_id, s.level, s.id,
  CASE WHEN r.n IS NULL OR r.n > 62 THEN 'unknown_set'
       WHEN s.level < 0 OR s.level > r.n THEN 'bad_level'
       WHEN s.id < 0 OR s.id >= (CAST(1 AS BIGINT) << s.level) THEN 'out_of_range'
       WHEN EXISTS (SELECT 1 FROM masks m WHERE m.problem_id = s.problem_id AND m.top <= s.level
                    AND (s.id & m.pos) = m.pos AND (s.id & m.neg) = 0) THEN 'blocked'
       ELSE 'ok' END AS status
FROM snap s LEFT JOIN resolved r ON r.problem_id = s.problem_id
"""
)

RESUME_FROM_SNAPSHOT_SQL = (
    "WITH c AS (" + SNAPSHOT_CHECK_SQL + "), s AS (" + ENUMERATE_ONEPASS_SQL + ") "
    "SELECT DISTINCT s.problem_id, s.id FROM s JOIN c ON c.problem_id = s.problem_id AND c.status = 'ok' "
    "AND (s.id & ((CAST(1 AS BIGINT) << c.level) - 1)) = c.id"
)

PROFILE_STATE_SQL = recursive(
    """
, l6 AS (SELECT problem_id, id FROM tree WHERE level = 6 AND n >= 7),
  st AS (SELECT l.problem_id, l.id,
           3 - (CASE WHEN EXISTS (SELECT 1 FROM masks m WHERE m.problem_id = l.problem_id AND m.top = 7
                                  AND (l.id & m.pos) = m.pos AND (l.id & m.neg) = 0) THEN 1 ELSE 0 END)
             - (CASE WHEN EXISTS (SELECT 1 FROM masks m WHERE m.problem_id = l.problem_id AND m.top = 7
                                  AND ((l.id + 64) & m.pos) = m.pos AND ((l.id + 64) & m.neg) = 0) THEN 2 ELSE 0 END) AS s
         FROM l6 l)
SELECT problem_id, id, CAST(CASE WHEN s = 0 THEN -1 ELSE s END AS INTEGER) AS state FROM st
"""
)

EXPAND_FRONTIER_SQL = recursive("SELECT problem_id, id FROM tree WHERE level = 7 AND n >= 7")

LOOKAHEAD_DEAD_SQL = recursive("SELECT d.problem_id, d.id FROM dead d JOIN msets s ON s.problem_id = d.problem_id WHERE d.level = 6 AND s.n >= 7")

PREFIX_CASCADE_SQL = recursive(
    """
SELECT t.problem_id, CAST(t.level AS INTEGER) AS level, t.id FROM tree t
WHERE t.n >= 7 AND t.level >= 6
  AND NOT EXISTS (SELECT 1 FROM dead d WHERE d.problem_id = t.problem_id AND d.level = 6 AND d.id = (t.id & 63))
"""
)

PREFIX_INHERIT_SQL = (
    "WITH p AS (" + PROFILE_STATE_SQL + "), e AS (" + EXPAND_FRONTIER_SQL + ") "
    "SELECT e.problem_id, e.id, p.state AS parent_state FROM e JOIN p ON p.problem_id = e.problem_id AND p.id = (e.id & 63)"
)

SOLUTION_COUNTS_SQL = recursive(
    """
SELECT s.problem_id, CAST(count(x.id) AS BIGINT) AS n_solutions
FROM msets s LEFT JOIN sol x ON x.problem_id = s.problem_id GROUP BY s.problem_id
"""
)

SOLUTION_REPORT_SQL = (
    "WITH c AS ("
    + SOLUTION_COUNTS_SQL
    + "), o AS ("
    + VARIABLE_ORDER_SQL
    + "), j AS (SELECT problem_id, '{' || string_agg('\"' || var || '\":' || rank, ',' ORDER BY rank) || '}' AS order_json "
    "FROM o GROUP BY problem_id) "
    "SELECT c.problem_id, c.n_solutions, j.order_json FROM c LEFT JOIN j ON j.problem_id = c.problem_id"
)


# --------------------------------------------------------------------------
# inputs


@job
def mask_inputs(spark: SparkSession, folder: str):
    """``(load, masks, sets)``: the rule load, clean rules as masks and the
    sets that one-word codes can enumerate (``problem_id, n``)."""
    load = rule_load(spark, folder, stored=True)
    return load, R.masks(load.clean), R.mask_sets(load)


def _sets_between(sets: DataFrame, low: int) -> DataFrame:
    return sets.where(F.col("n") >= low)


def _level_frontier(spark: SparkSession, folder: str, level: int, min_n: int):
    """The one-pass frontier at ``level`` of sets with ``min_n <= n <= 62``,
    with the rule table it was pruned by."""
    _, masks, sets = mask_inputs(spark, folder)
    rules = fr.rule_table(masks)
    seed = fr.seed(_sets_between(sets, min_n), level)
    return fr.drop_blocked(seed, rules, upto_level=True), rules


def _solutions(spark: SparkSession, folder: str, strategy: str = "onepass", **options) -> DataFrame:
    _, masks, sets = mask_inputs(spark, folder)
    return enumerate_sets(spark, masks, sets, strategy=strategy, **options).write_solutions()


# --------------------------------------------------------------------------
# single steps


@job
def seed_space(spark: SparkSession, folder: str) -> DataFrame:
    """All codes over the first min(6, n) features of every set with n <= 62."""
    _, _, sets = mask_inputs(spark, folder)
    return fr.seed(sets, 6).select("problem_id", "id")


@job
def profile_state(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed values of feature 7 for each live level-6 profile."""
    frontier, rules = _level_frontier(spark, folder, 6, 7)
    return fr.next_state(frontier, rules, 7)


@job
def expand_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Live level-6 profiles grown by every allowed value of feature 7."""
    frontier, rules = _level_frontier(spark, folder, 6, 7)
    grown = fr.expand(frontier, 7)
    top7 = rules.where(F.col("top") == 7)
    return fr.drop_blocked(grown, top7, rows=top7.count()).select("problem_id", "id")


@job
def lookahead_dead(spark: SparkSession, folder: str) -> DataFrame:
    """Live level-6 profiles with a later feature whose both values are hit."""
    frontier, rules = _level_frontier(spark, folder, 6, 7)
    groups = fr.lookahead_groups(fr.lookahead_rules(rules).where(F.col("level") == 6))
    return fr.dead_ids(frontier, groups).select("problem_id", "id")


@job
def prefix_inherit(spark: SparkSession, folder: str) -> DataFrame:
    """Level-7 children with the allowed-value state of their level-6 parent."""
    state = profile_state(spark, folder).select("problem_id", F.col("id").alias("parent"), F.col("state").alias("parent_state"))
    children = expand_frontier(spark, folder).withColumn("parent", F.col("id").bitwiseAND(F.lit(63).cast("bigint")))
    return join_small(children, state, ["problem_id", "parent"], "inner", salt_by=["id"]).select(
        "problem_id", "id", "parent_state"
    )


@job
def prefix_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """The one-pass tree (levels 6..n) minus every descendant of a dead
    level-6 prefix: one anti join on ``(problem_id, id & 63)``."""
    _, masks, sets = mask_inputs(spark, folder)
    run = enumerate_sets(spark, masks, _sets_between(sets, 7), strategy="onepass", seed_level=6, keep_levels=True)
    dead = lookahead_dead(spark, folder).select("problem_id", F.col("id").alias("prefix"))
    nodes = run.nodes().withColumn("prefix", F.col("id").bitwiseAND(F.lit(63).cast("bigint")))
    return join_small(nodes, dead, ["problem_id", "prefix"], "left_anti", salt_by=["id"]).select("problem_id", "level", "id")


# --------------------------------------------------------------------------
# whole searches


@job
def enumerate_onepass(spark: SparkSession, folder: str, search_dir: Optional[str] = None, save_every: int = 1) -> DataFrame:
    """Every allowed profile of every set with n <= 62 (prune as each rule's
    top feature is fixed). The frontier is saved after every ``save_every``
    features; with the ``search_dir`` of a stopped run, the search goes on from
    the last saved one."""
    return _solutions(spark, folder, "onepass", run_dir=search_dir, levels_per_step=save_every)


@job
def enumerate_lookahead(spark: SparkSession, folder: str, search_dir: Optional[str] = None, save_every: int = 1) -> DataFrame:
    """Every allowed profile, also pruning profiles with a dead later feature.
    Saves and goes on like ``enumerate_onepass``."""
    return _solutions(spark, folder, "lookahead", run_dir=search_dir, levels_per_step=save_every)


@job
def enumerate_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every live node of the lookahead tree, levels min(6, n)..n."""
    _, masks, sets = mask_inputs(spark, folder)
    return enumerate_sets(spark, masks, sets, strategy="lookahead", keep_levels=True).nodes()


@job
def levels_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Live nodes per set and level (zero rows kept)."""
    _, masks, sets = mask_inputs(spark, folder)
    nodes = enumerate_sets(spark, masks, sets, strategy="lookahead", keep_levels=True).nodes()
    counts = nodes.groupBy("problem_id", "level").agg(F.count(F.lit(1)).alias("nodes"))
    grid = sets.select("problem_id", F.explode(F.sequence(F.least(F.lit(6), F.col("n")), F.col("n"))).alias("level"))
    return grid.join(counts, ["problem_id", "level"], "left").select(
        "problem_id", F.col("level").cast("int").alias("level"), F.coalesce("nodes", F.lit(0).cast("bigint")).alias("nodes")
    )


@job
def enumerate_partial(spark: SparkSession, folder: str) -> DataFrame:
    """The one-pass frontier reached when the search stops at feature 9."""
    _, masks, sets = mask_inputs(spark, folder)
    return enumerate_sets(spark, masks, sets, strategy="onepass", stop_at=9).frontier()


@job
def enumerate_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Per set, the deepest frontier whose levels all stay within 100,000 rows."""
    _, masks, sets = mask_inputs(spark, folder)
    return enumerate_sets(spark, masks, sets, strategy="onepass", cap=100_000).capped_result()


@job
def enumerate_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """All allowed profiles, searched in score order and translated back."""
    load = rule_load(spark, folder, stored=True)
    order = O.ranks(O.scores(load.clean, R.mask_sets(load)))
    return enumerate_in_order(spark, load, order, run_dir(spark, "enumerate-ordered")).write_solutions()


@job
def enumerate_given_order(spark: SparkSession, folder: str) -> DataFrame:
    """All allowed profiles of the sets with a valid given order, searched
    in that order and translated back."""
    load = rule_load(spark, folder, stored=True)
    order = O.valid_given(table(spark, folder, "variable_orders"), R.mask_sets(load))
    return enumerate_in_order(spark, load, order, run_dir(spark, "enumerate-given")).write_solutions()


@job
def enumerate_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The front door with the lookahead strategy and a snapshot folder."""
    from nogood.plans.entry import enumerate_profiles

    result = enumerate_profiles(spark, folder, strategy="lookahead", snapshot_dir=run_dir(spark, "entry"))
    return result.solutions


@job
def solution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: solution count and the feature order used, written as JSON."""
    from nogood.plans.entry import enumerate_profiles

    return enumerate_profiles(spark, folder, strategy="score", snapshot_dir=run_dir(spark, "report")).report


# --------------------------------------------------------------------------
# snapshots


@job
def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The level-8 frontier, written as a level-partitioned snapshot and read back."""
    _, masks, sets = mask_inputs(spark, folder)
    run = enumerate_sets(spark, masks, _sets_between(sets, 8), strategy="onepass", stop_at=8)
    frontier = run.frontier().where(F.col("level") == 8)
    path = run_dir(spark, "snapshot") + "/level-8"
    snapshots.write(frontier, path)
    return snapshots.read(spark, path)


@job
def snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct saved frontier row with a status; non-ok rows are quarantined."""
    _, masks, _ = mask_inputs(spark, folder)
    load = rule_load(spark, folder, stored=True)
    checked = snapshots.check(table(spark, folder, "frontier_snapshots"), load.sets.select("problem_id", "n"), masks)
    out = run_dir(spark, "snapshot-check")
    checked.where(F.col("status") != "ok").write.parquet(f"{out}/quarantine")
    return checked


@job
def resume_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the saved searches: the solutions extending an ok snapshot row."""
    load, masks, sets = mask_inputs(spark, folder)
    checked = snapshots.check(table(spark, folder, "frontier_snapshots"), load.sets.select("problem_id", "n"), masks)
    out = run_dir(spark, "resume")
    checked = write_and_read(checked, f"{out}/checked")
    checked.where(F.col("status") != "ok").write.parquet(f"{out}/quarantine")
    ok = checked.where(F.col("status") == "ok").select("problem_id", "level", "id")
    run = enumerate_sets(spark, masks, sets, strategy="onepass", start=ok, run_dir=f"{out}/run")
    return run.write_solutions()


# --------------------------------------------------------------------------
# solution analytics


@job
def sample_solutions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten solutions per set, uniformly at random without replacement."""
    return S.sample(_solutions(spark, folder), per_set=10, seed=20260101)


@job
def decode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per solution and feature with the feature's value."""
    _, _, sets = mask_inputs(spark, folder)
    return S.decode(sets, _solutions(spark, folder))
