"""Intermediate tables of the text operators.

They are Parquet files below the session's checkpoint folder, which all
executors share, so a lost executor costs no more than its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nogood.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
