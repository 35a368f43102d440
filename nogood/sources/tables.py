"""Readers for the input tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nogood.sources.committed import digest
from nogood.sources.rule_text import read_rule_files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RuleSources:
    """The three tables a rule load reads."""

    rule_sets: DataFrame
    rule_lines: DataFrame
    rule_literals: DataFrame

    def digest(self) -> str:
        """A text that changes with any row of the three tables."""
        return digest(self.rule_sets, self.rule_lines, self.rule_literals)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RuleSources":
        return cls(
            read_table(spark, folder, "rule_sets"),
            read_table(spark, folder, "rule_lines"),
            read_table(spark, folder, "rule_literals"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, paths, semantics: str = "forbid") -> "RuleSources":
        """Rule text files as they are, one rule set each, numbered by path from 1.

        Each rule is a forbidden combination, or with ``semantics="cnf"`` a list
        of literals of which one must hold."""
        lines = read_rule_files(spark, paths)
        number = F.row_number().over(Window.orderBy("path")).cast("bigint")
        sets = lines.select("path").distinct().select(
            number.alias("problem_id"), F.lit("text").alias("origin"), "path", F.lit(None).cast("int").alias("n_vars"), F.lit(semantics).alias("semantics")
        )
        literals = spark.createDataFrame([], "problem_id bigint, rule_id bigint, lit int, loaded_at timestamp")
        return cls(sets, lines, literals)
