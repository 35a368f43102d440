"""Inputs shared by the jobs: the rule load of a folder and its mask form.

A job runs inside a *job scope* (the ``job`` decorator). A job that needs the
rule load more than once asks for it ``stored``, or calls for it again: its set
table and clean rules are then written below a run folder and read back by
every later use instead of being rebuilt from the raw tables. Nothing is shared
between two jobs, so each job still reads the given tables itself. ``reused``
does the same for any other intermediate table a job needs twice (the latest
record versions).
"""

from __future__ import annotations

import functools
from contextvars import ContextVar
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession

from nogood.operators import rules as R
from nogood.session import new_run_dir
from nogood.sources.tables import RuleSources, read_table

_SCOPE: ContextVar[Optional[dict]] = ContextVar("nogood_job_scope", default=None)


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``fn(spark, folder, **options)`` in a job scope (or in the caller's, if any)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, **options) -> DataFrame:
        if _SCOPE.get() is not None:
            return fn(spark, folder, **options)
        token = _SCOPE.set({})
        try:
            return fn(spark, folder, **options)
        finally:
            _SCOPE.reset(token)

    return run


def reused(spark: SparkSession, key: tuple, build: Callable[[], DataFrame], stored: bool = False) -> DataFrame:
    """``build()`` inside a job scope, written once at its second use, or at its
    first with ``stored``, and read back from then on; outside a scope simply
    ``build()``."""
    scope = _SCOPE.get()
    if scope is None:
        return build()
    written, df = scope.get(key, (False, None))
    if not written:
        again = df is not None
        df = df if again else build()
        if again or stored:
            df = write_and_read(df, f"{new_run_dir(spark, 'reused')}/{key[0]}")
        scope[key] = (again or stored, df)
    return df


def rule_load(spark: SparkSession, folder: str, stored: bool = False) -> R.RuleLoad:
    """The rule load of ``folder``. Inside a job scope the first call returns
    the lazy load, unless its tables are to be ``stored``; a second call writes
    its set table and clean rules once and every later call reads those back."""
    scope = _SCOPE.get()
    if scope is None:
        return R.load_rules(RuleSources.from_folder(spark, folder))
    key = ("rule_load", folder)
    written, load = scope.get(key, (False, None))
    if not written:
        again = load is not None or stored
        out = new_run_dir(spark, "rule-load") if again else None
        keep = (lambda name, rows: write_and_read(rows, f"{out}/{name}")) if again else None
        load = R.load_rules(RuleSources.from_folder(spark, folder), keep)
        scope[key] = (again, load)
    return load


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at a new ``path`` and return the read-back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)
