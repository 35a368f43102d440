"""Keeping a rules table current from long-form rule rows that arrive in
daily batches.

The table is keyed by ``(problem_id, rule_id)``. Each batch (one UTC calendar
day of ``loaded_at``) is stored as its own aggregate, and the table is the
aggregate over all of them: every merged column is a set union or a maximum,
so neither the order of days nor a repeated one changes it. A progress table
records each stored day with the number and a checksum of its rows. A later
call stores only days that are new or have got rows since, all in one job; after
a stop it goes on from the recorded ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nogood.functions.literals import has_both_signs, negate_all, sort_by_feature
from nogood.operators.joins import join_small
from nogood.sources.committed import new_attempt

STATE_SCHEMA = (
    "problem_id bigint, rule_id bigint, raw array<int>, has_null boolean, last_loaded_at timestamp"
)
PROGRESS_SCHEMA = "day date, n bigint, check_sum decimal(38,0), attempt string"


def _batch_rows(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "problem_id", "rule_id").agg(
        F.array_distinct(F.collect_list("lit")).alias("raw"),
        F.max(F.col("lit").isNull()).alias("has_null"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("problem_id", "rule_id").agg(
        F.array_distinct(F.flatten(F.collect_list("raw"))).alias("raw"),
        F.max("has_null").alias("has_null"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _progress(spark: SparkSession, table_dir: str) -> dict:
    """Per stored day the newest ``(attempt, n, check_sum)``."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{table_dir}/progress")
    except AnalysisException:
        return {}
    newest = rows.groupBy("day").agg(F.max(F.struct("attempt", "n", "check_sum")).alias("r"))
    return {r["day"]: tuple(r["r"]) for r in newest.collect()}


def merge_daily(spark: SparkSession, rule_literals: DataFrame, rule_sets: DataFrame, table_dir: str) -> DataFrame:
    """Merge the days of ``rule_literals`` that are new or have changed and
    return the current rules of table sets:
    ``problem_id, rule_id, lits, valid, last_loaded_at``."""
    rows = rule_literals.withColumn("day", F.to_date("loaded_at"))
    row_hash = F.xxhash64("problem_id", "rule_id", "lit", "loaded_at").cast("decimal(38,0)")
    found = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("check_sum")).collect()
    done = _progress(spark, table_dir)
    new = sorted((r["day"], r["n"], r["check_sum"]) for r in found if done.get(r["day"], ())[1:] != (r["n"], r["check_sum"]))
    if new:
        attempt = new_attempt()
        first, last = new[0][0], new[-1][0]
        # The range reaches the scan; the list of days does the rest.
        batch = rows.where((F.col("loaded_at") >= F.lit(first)) & (F.col("loaded_at") < F.date_add(F.lit(last), 1)))
        batch = batch.where(F.col("day").isin([d for d, _, _ in new]))
        _batch_rows(batch, "day").repartition("day").write.partitionBy("day").parquet(f"{table_dir}/days/attempt={attempt}")
        record = spark.createDataFrame([(*r, attempt) for r in new], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{table_dir}/progress")
        done.update({d: (attempt, n, c) for d, n, c in new})
    if not done:
        return current_rules(spark.createDataFrame([], STATE_SCHEMA), rule_sets)
    paths = [f"{table_dir}/days/attempt={a}/day={d}" for d, (a, _, _) in done.items()]
    return current_rules(_merged(spark.read.schema(STATE_SCHEMA).parquet(*paths)), rule_sets)


def current_rules(state: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """The state table as rules of table sets, with validity."""
    sets = rule_sets.where(F.lower(F.trim("origin")) == "table").select(
        "problem_id", F.col("n_vars").cast("int").alias("n"), F.lower(F.trim("semantics")).alias("semantics")
    )
    j = join_small(state, sets, ["problem_id"], "inner", salt_by=["rule_id"])
    vals = F.filter(F.col("raw"), lambda x: x.isNotNull())
    lits = sort_by_feature(F.when(F.col("semantics") == "cnf", negate_all(vals)).otherwise(vals))
    usable = (
        F.col("n").isNotNull()
        & ~F.col("has_null")
        & ~F.exists(vals, lambda x: (x == 0) | (F.abs(x) > F.col("n")))
        & ~has_both_signs(vals)
    )
    return j.select(
        "problem_id", "rule_id", lits.alias("lits"), F.coalesce(usable, F.lit(False)).alias("valid"), "last_loaded_at"
    )
