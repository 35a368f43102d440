"""Tables of a work folder that are whole or absent after any stop.

A table is written to a fresh attempt folder and counts only once a commit
record names that attempt. A job that stops in between leaves an attempt that
nobody reads; called again, it writes another one.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable, Dict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "name string, attempt string"


def new_attempt() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def digest(*tables: DataFrame) -> str:
    """A text that changes with any row of the tables."""
    rows = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first()
    return "_".join(f"{n}_{total or 0}" for n, total in map(rows, tables))


class CommittedTables:
    def __init__(self, spark: SparkSession, folder: str, form: str = "parquet"):
        """``form`` is the files' format. Tables in ``csv`` have no header and
        need a schema to be read."""
        self.spark, self.folder, self.form = spark, folder, form
        self._attempts = self._committed()

    def _committed(self) -> Dict[str, str]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/committed")
        except AnalysisException:
            return {}
        return {r[0]: r[1] for r in rows.groupBy("name").agg(F.max("attempt")).collect()}

    def names(self) -> list[str]:
        return sorted(self._attempts)

    def path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}/attempt={self._attempts[name]}"

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.format(self.form).load(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the current table of this name and read it back.
        Earlier attempts stay where they are."""
        attempt = new_attempt()
        df.write.format(self.form).save(f"{self.folder}/tables/{name}/attempt={attempt}")
        row = self.spark.createDataFrame([(name, attempt)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/committed")
        self._attempts[name] = attempt
        return self.read(name, df.schema)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of this name, built and written if there is none yet."""
        return self.read(name) if name in self._attempts else self.write(name, build())


def bound_tables(spark: SparkSession, folder: str, source: str) -> CommittedTables:
    """The tables of a run's folder. A folder whose tables were made from
    another ``source`` (a digest) is refused."""
    tables = CommittedTables(spark, folder)
    seen = tables.once("source", lambda: spark.createDataFrame([(source,)], "digest string")).first()[0]
    if seen != source:
        raise ValueError(f"{folder} holds a search of other rules; choose a new folder")
    return tables
