"""Enumerate every allowed profile of many rule sets at once.

The frontier of all sets grows together, one feature per step. A step is one
Spark job with no shuffle:

    read step v-1 (Parquet) -> keep rows at level v-1 -> explode both values
    of feature v -> anti join with the rules whose top feature is v
    (broadcast, count-checked) -> [lookahead: drop dead rows] -> write step v

Rows are spread over tasks by set and code at the seed, and again whenever
the frontier has outgrown its tasks, so one large set keeps all of them busy.

Each step is written below the run folder (inside the session's checkpoint
directory), which cuts the lineage, survives lost executors and lets a stopped
run resume from the last finished step. Rows that reach their set's last
feature are written with ``done = true`` and leave the frontier; the solutions
are the ``done`` rows of all steps.

Strategies: ``onepass`` (prune with rules as their top feature is fixed) and
``lookahead`` (also drop rows whose later feature has both values forbidden).
Orders are applied by renaming the rules first (``nogood.plans.ordered``).
Options: ``stop_at`` (partial search), ``cap`` (per-set frontier bound: a set
whose next level would exceed it stops at the last level that fits) and
``start`` (a validated snapshot instead of the seed).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Dict, List, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nogood.operators import frontier as fr
from nogood.operators.joins import join_small
from nogood.session import new_run_dir
from nogood.sources.committed import CommittedTables, new_attempt

STEP_SCHEMA = "problem_id bigint, level int, id bigint, n int, done boolean"
ALL_STEPS_SCHEMA = STEP_SCHEMA + ", step int, attempt string"
RULE_SCHEMA = "problem_id bigint, pos bigint, neg bigint, k int, top int, second int"
STRATEGIES = ("onepass", "lookahead")
# Levels grown inside one written step when the levels in between are not kept.
LEVELS_PER_STEP = 4
# A step has a task for each so many rows, up to one for each core; beyond
# that, tasks grow to the second number before more are added.
SMALL_TASK_ROWS, LARGE_TASK_ROWS = 2_500, 1_000_000


def _read_or_none(spark: SparkSession, schema: str, path: str) -> Optional[DataFrame]:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


@dataclass
class FrontierRun:
    """A (possibly finished) enumeration run stored in ``run_dir``."""

    spark: SparkSession
    run_dir: str
    strategy: str = "onepass"
    seed_level: int = 6
    stop_at: Optional[int] = None
    cap: Optional[int] = None
    steps: List[int] = field(default_factory=list)
    attempts: Dict[int, str] = field(default_factory=dict)
    top_counts: Dict[int, int] = field(default_factory=dict)
    la_counts: Dict[int, int] = field(default_factory=dict)
    snapshot_mode: bool = False
    spread: int = 0  # tasks that the last step's rows were dealt to

    def __post_init__(self) -> None:
        self.tables = CommittedTables(self.spark, self.path("inputs"))

    # -- layout --------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def step_dir(self, step: int, attempt: Optional[str] = None) -> str:
        return self.path(f"frontier/step={step:04d}/attempt={attempt or self.attempts[step]}")

    def read_step(self, step: int) -> DataFrame:
        return self.spark.read.schema(STEP_SCHEMA).parquet(self.step_dir(step))

    def rules(self) -> DataFrame:
        return self.tables.read("rules", RULE_SCHEMA)

    def lookahead(self) -> DataFrame:
        return self.tables.read("lookahead")

    def capped(self) -> Optional[DataFrame]:
        return _read_or_none(self.spark, "problem_id bigint, level int", self.path("capped"))

    # -- results -------------------------------------------------------------
    def _all_steps(self) -> DataFrame:
        return (
            self.spark.read.schema(ALL_STEPS_SCHEMA)
            .option("basePath", self.path("frontier"))
            .parquet(*[self.step_dir(s) for s in self.steps])
            .drop("step", "attempt")
        )

    def solutions(self) -> DataFrame:
        """``problem_id, id`` of every finished set (capped sets excluded)."""
        done = self._all_steps().where(F.col("done"))
        capped = self.capped()
        if capped is not None:
            done = join_small(done, capped.select("problem_id"), ["problem_id"], "left_anti", salt_by=["id"])
        return done.select("problem_id", "id")

    def write_solutions(self, name: str = "solutions") -> DataFrame:
        """Write the solutions as a table of the run and return it read back."""
        sol = self.solutions()
        if self.snapshot_mode:
            sol = sol.dropDuplicates(["problem_id", "id"])
        return self.tables.write(name, sol)

    def frontier(self) -> DataFrame:
        """Where the search stands: finished rows plus the last step's rows,
        as ``problem_id, level, id``."""
        last = self.read_step(self.steps[-1]).where(~F.col("done"))
        done = self._all_steps().where(F.col("done"))
        return done.unionByName(last).select("problem_id", "level", "id")

    def nodes(self) -> DataFrame:
        """Every live node of every step: ``problem_id, level, id`` (every
        level only when the run was made with ``keep_levels``)."""
        return self._all_steps().select("problem_id", "level", "id")

    def capped_result(self) -> DataFrame:
        """Per set the last level whose frontier fits the cap:
        ``problem_id, level, id, complete``."""
        complete = self._all_steps().where(F.col("done"))
        capped = self.capped()
        if capped is None:
            return complete.select("problem_id", "level", "id", F.lit(True).alias("complete"))
        complete = join_small(complete, capped.select("problem_id"), ["problem_id"], "left_anti", salt_by=["id"])
        stopped = join_small(self._all_steps(), capped, ["problem_id", "level"], "left_semi", salt_by=["id"])
        return complete.select("problem_id", "level", "id", F.lit(True).alias("complete")).unionByName(
            stopped.select("problem_id", "level", "id", (F.col("level") == F.col("n")).alias("complete"))
        )


def _counts(df: DataFrame, col: str) -> Dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(col).count().collect()}


def _up_to(counts: Dict[int, int], level: int) -> int:
    return sum(rows for at, rows in counts.items() if at <= level)


def _progress(spark: SparkSession, run_dir: str) -> Dict[int, str]:
    """Finished steps of a run and the attempt folder that holds each."""
    p = _read_or_none(spark, "step int, attempt string", f"{run_dir}/progress")
    if p is None:
        return {}
    return {int(r[0]): r[1] for r in p.groupBy("step").agg(F.max("attempt")).collect()}


def enumerate_sets(
    spark: SparkSession,
    masks: DataFrame,
    sets: DataFrame,
    *,
    strategy: str = "onepass",
    seed_level: int = 6,
    stop_at: Optional[int] = None,
    cap: Optional[int] = None,
    start: Optional[DataFrame] = None,
    run_dir: Optional[str] = None,
    keep_levels: bool = False,
    levels_per_step: int = LEVELS_PER_STEP,
) -> FrontierRun:
    """Run (or resume) an enumeration.

    ``masks``: ``problem_id, pos, neg, k, top`` (rule_masks); ``sets``:
    ``problem_id, n`` with ``n <= 62``; ``start``: optional validated rows
    ``problem_id, level, id`` to grow instead of the seed (only their sets
    are searched). ``keep_levels`` writes every level (needed by ``nodes``
    and implied by ``cap``); otherwise up to ``levels_per_step`` levels are
    grown inside one written step, which cuts jobs and frontier writes at the
    price of redoing at most that many levels after a failure. Returns the
    run; read results with its methods.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    run = FrontierRun(
        spark,
        run_dir or new_run_dir(spark, f"enumerate-{strategy}"),
        strategy=strategy,
        seed_level=seed_level,
        stop_at=stop_at,
        cap=cap,
        snapshot_mode=start is not None,
    )
    run.attempts = _progress(spark, run.run_dir)
    done_steps = sorted(run.attempts)
    lookahead = strategy == "lookahead"

    rules = run.tables.once("rules", lambda: fr.rule_table(masks))
    set_rows = run.tables.once("sets", lambda: sets.select("problem_id", F.col("n").cast("int").alias("n")))
    if lookahead:
        run.tables.once("lookahead", lambda: fr.lookahead_groups(fr.lookahead_rules(rules)))
    run.top_counts = _counts(rules, "top")
    if lookahead:
        run.la_counts = _counts(fr.lookahead_rules(rules), "level")

    if not done_steps:
        if start is not None:
            seed = join_small(
                start.select("problem_id", F.col("level").cast("int").alias("level"), "id"),
                set_rows,
                ["problem_id"],
                "inner",
                salt_by=["id"],
            ).select(*fr.FRONTIER_COLUMNS)
        else:
            seed = fr.seed(set_rows, seed_level)
        seed = _spread(run, seed, int(set_rows.count()) << seed_level)
        # no row of the plain seed is past seed_level, so later rules can wait
        top = max([seed_level, *run.top_counts, *run.la_counts]) if start is not None else seed_level
        seed = fr.drop_blocked(seed, rules.where(F.col("top") <= top), rows=_up_to(run.top_counts, top), upto_level=True)
        if lookahead:
            seed = fr.drop_dead(seed, run.lookahead().where(F.col("level") <= top), rows=_up_to(run.la_counts, top))
        # seed rows sit at min(seed_level, n): a set smaller than the seed level
        # is finished in the seed, every other set continues from seed_level
        first = int(seed.agg(F.min("level")).collect()[0][0] or 0) if start is not None else min(
            seed_level, int(set_rows.agg(F.max("n")).collect()[0][0] or 0)
        )
        live = _write_step(run, seed, first)
        done_steps = [first]
    else:
        live = _live_rows(run, done_steps[-1])
    run.steps = list(done_steps)

    max_n = int(set_rows.agg(F.max("n")).collect()[0][0] or 0)
    last_step = max_n if stop_at is None else min(stop_at, max_n)
    per_step = 1 if (keep_levels or cap is not None) else max(1, levels_per_step)
    v = run.steps[-1]
    while v < last_step and live:
        end = min(v + per_step, last_step)
        cur = run.read_step(v).where(~F.col("done")).select(*fr.FRONTIER_COLUMNS)
        capped = run.capped()
        if capped is not None:
            cur = join_small(cur, capped.select("problem_id"), ["problem_id"], "left_anti", salt_by=["id"])
        cur = _spread(run, cur, live << (end - v))
        for u in range(v + 1, end + 1):
            # rows of sets finished below u, and rows already past u (a
            # resumed snapshot), pass through; no rule of top u belongs to the
            # former, and the latter were checked up to their own level
            cur = fr.grow(cur, u)
            if run.top_counts.get(u, 0):
                cur = fr.drop_blocked(cur, rules.where(F.col("top") == u), rows=run.top_counts[u])
            if lookahead and run.la_counts.get(u, 0):
                cur = fr.drop_dead(cur, run.lookahead().where(F.col("level") == u), rows=run.la_counts[u])
        live = _write_step(run, cur, end)
        run.steps.append(end)
        v = end
    return run


def _record_over_cap(run: FrontierRun, step: int, rows: DataFrame) -> None:
    """Sets with more than ``run.cap`` rows at ``step`` stop at the level before
    it, or at the seed."""
    back = 0 if not run.steps else 1
    live = rows.where(F.col("level") == step) if back else rows.where(~F.col("done"))
    over = (
        live.groupBy("problem_id", "level")
        .count()
        .where(F.col("count") > run.cap)
        .select("problem_id", (F.col("level") - back).cast("int").alias("level"))
    )
    over.write.mode("append").parquet(run.path("capped"))


def _live_rows(run: FrontierRun, step: int) -> int:
    return run.read_step(step).where(~F.col("done")).count()


def _spread(run: FrontierRun, df: DataFrame, rows: int) -> DataFrame:
    """Deal the rows to more tasks if there may be too many ``rows`` for those
    of the last step."""
    cores = run.spark.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(rows / SMALL_TASK_ROWS)), math.ceil(rows / LARGE_TASK_ROWS))
    if tasks <= run.spread:
        return df
    run.spread = tasks
    return df.repartition(tasks, "problem_id", "id")


def _write_step(run: FrontierRun, df: DataFrame, step: int) -> int:
    """Write one step to a fresh attempt folder, then record it as finished.

    A step interrupted before it is recorded is redone in a new attempt folder
    on resume; nothing already written is overwritten. Returns the rows that
    can still grow.
    """
    attempt = new_attempt()
    out = df.select(*fr.FRONTIER_COLUMNS, (F.col("level") == F.col("n")).alias("done"))
    out.write.partitionBy("done").parquet(run.step_dir(step, attempt))
    if run.cap is not None:
        _record_over_cap(run, step, run.spark.read.schema(STEP_SCHEMA).parquet(run.step_dir(step, attempt)))
    run.spark.createDataFrame([(step, attempt)], "step int, attempt string").write.mode("append").parquet(
        run.path("progress")
    )
    run.attempts[step] = attempt
    return _live_rows(run, step)
