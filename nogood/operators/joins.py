"""Joining a large table to a small per-key table, with a counted size bound.

Rule sets are small next to the tables they are applied to (frontiers,
records), but one rule set can own a large share of those rows. A shuffle join
on ``problem_id`` alone would send all of that share to one task. So the small
side is counted first: up to ``max_broadcast_rows`` it is broadcast and the
large side never moves; above that, both sides are shuffled. The large side is
salted by a well-spread column and the small side is copied once per salt value,
so a hot key is split over ``salt_buckets`` tasks, and further by Spark's skew
join handling. The copies are few, as every key pays for them.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 500_000
DEFAULT_SALT_BUCKETS = 8

_FILTERING = {"left_anti", "leftanti", "anti", "left_semi", "leftsemi", "semi"}


def _setting(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def max_broadcast_rows(df: DataFrame) -> int:
    return _setting(df, "nogood.broadcast.maxRows", DEFAULT_MAX_BROADCAST_ROWS)


def salt_buckets(df: DataFrame) -> int:
    return _setting(df, "nogood.salt.buckets", DEFAULT_SALT_BUCKETS)


def fits_broadcast(small: DataFrame, rows: Optional[int] = None) -> bool:
    """Count ``small`` (unless already counted) and compare with the bound."""
    if rows is None:
        rows = small.count()
    return rows <= max_broadcast_rows(small)


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: Iterable[str],
    how: str = "inner",
    condition: Optional[Column] = None,
    salt_by: Optional[Iterable[str]] = None,
    small_rows: Optional[int] = None,
) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``keys`` plus an optional condition.

    ``condition`` may name any column of ``big`` and the non-key columns of
    ``small``; the two must not share non-key column names. For inner and
    outer joins the key columns of ``small`` are dropped from the result.
    ``salt_by`` names columns of ``big`` that spread a hot key (default: all
    of its columns).
    """
    keys = list(keys)
    s = small
    for k in keys:
        s = s.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__r_{k}") for k in keys])
    if condition is not None:
        cond = cond & condition
    if fits_broadcast(small, small_rows):
        out = big.join(F.broadcast(s), cond, how)
    else:
        n = salt_buckets(big)
        spread = list(salt_by) if salt_by is not None else big.columns
        b = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(n)))
        s = s.withColumn("__rsalt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))))
        # Spark's size estimate of the small side leaves out its copies, so without
        # the hint it could still send all of them through the driver.
        out = b.join(s.hint("merge"), cond & (F.col("__salt") == F.col("__rsalt")), how).drop("__salt")
    if how.lower() not in _FILTERING:
        out = out.drop(*[f"__r_{k}" for k in keys]).drop("__rsalt")
    return out
