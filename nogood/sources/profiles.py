"""Observed records: latest versions, quarantine of unusable ones, and an
upserted latest-record table.

A record may be re-sent unchanged or corrected later under the same
``record_id``; the version with the greatest ``ingested_at`` is the one that
counts, whatever its ``observed_at``.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions.literals import has_both_signs
from nogood.functions.once import computed_once
from nogood.operators.joins import join_small
from nogood.sources.committed import CommittedTables

COMPACT_EVERY = 16
PROFILE_COLUMNS = ["record_id", "problem_id", "site", "observed_at", "ingested_at", "lits"]


def version(carried: Iterable[str] = ()) -> Column:
    """A whole record version but its id, in the order of the versions of one
    record: greatest ``ingested_at`` first; versions ingested at the same instant
    are ordered by ``observed_at``, ``site``, ``problem_id`` and the literal list as
    JSON text, so the kept version never depends on row order or batch split.
    ``carried`` names further columns that follow from the version."""
    return F.struct(
        F.col("ingested_at"),
        F.col("observed_at"),
        F.coalesce(F.col("site"), F.lit("")).alias("site"),
        F.col("problem_id"),
        F.coalesce(F.to_json(F.col("lits")), F.lit("null")).alias("lits"),
        F.col("site").isNotNull().alias("has_site"),
        *carried,
    )


def latest(profiles: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """One row per ``record_id``: its greatest ``version``, with the ``carried`` columns.

    A single aggregate keyed by record id (partial aggregation on the map side),
    so neither row order nor batch split changes the result. The version is its
    own sort key, so each value is shuffled once.
    """
    greatest = profiles.groupBy("record_id").agg(F.max(version(carried)).alias("r")).select("record_id", "r.*")
    text = F.col("json")
    none, empty = F.lit(None).cast("array<int>"), F.array().cast("array<int>")
    numbers = F.split(F.translate(text, "[]", ""), ",").try_cast("array<int>")  # "null" becomes null
    lits = F.when(text == "null", none).when(text == "[]", empty).otherwise(numbers)
    read = computed_once(greatest.withColumnRenamed("lits", "json"), lits=lits)
    return read.withColumn("site", F.when(F.col("has_site"), F.col("site"))).select(*PROFILE_COLUMNS, *carried)


def classify(latest_rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Attach ``n`` and a ``reason`` (null when the record can be screened).

    ``sets``: ``problem_id, n`` (n may be null). Reasons, first that applies:
    unknown_set, null_lits, empty_lits, bad_literal, contradiction.
    """
    j = join_small(latest_rows, sets.select("problem_id", "n"), ["problem_id"], "left", salt_by=["record_id"])
    reason = (
        F.when(F.col("n").isNull(), "unknown_set")
        .when(F.col("lits").isNull(), "null_lits")
        .when(F.size("lits") == 0, "empty_lits")
        .when(F.exists("lits", lambda x: x.isNull() | (x == 0) | (F.abs(x) > F.col("n"))), "bad_literal")
        .when(has_both_signs(F.col("lits")), "contradiction")
    )
    return j.withColumn("reason", reason)


def screenable(classified: DataFrame) -> DataFrame:
    """Usable records with their distinct literals."""
    return classified.where(F.col("reason").isNull()).withColumn("lits", F.array_distinct("lits"))


def upsert_latest(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of record versions into the latest-record table in
    ``table_dir`` and return the table.

    Each batch is stored as a part of its own, so a merge writes no more than
    its batch, and the table is the latest version over all parts. Every
    ``COMPACT_EVERY`` batches the parts are written together once. A rerun of
    the same batch yields the same rows.
    """
    tables = CommittedTables(spark, table_dir)
    number = 1 + max((int(name.split("-")[1]) for name in tables.names()), default=0)
    tables.write(f"part-{number:08d}", latest(batch.select(*PROFILE_COLUMNS)))
    if number % COMPACT_EVERY == 0:
        tables.write(f"whole-{number:08d}", latest_table(tables))
    return latest_table(tables)


def latest_table(tables: CommittedTables) -> DataFrame:
    """The newest whole table and the parts after it, merged."""
    whole = max((name for name in tables.names() if name.startswith("whole-")), default=None)
    after = whole.split("-")[1] if whole else ""
    parts = [name for name in tables.names() if name.startswith("part-") and name.split("-")[1] > after]
    read = [tables.read(name) for name in ([whole] if whole else []) + parts]
    return read[0] if len(read) == 1 else latest(reduce(DataFrame.unionByName, read))
