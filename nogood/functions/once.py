"""Columns that are computed once, however often later steps use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with new ``columns``.

    Spark moves a later filter or join condition below the columns it names and
    repeats their whole expressions there, each inside the next. It does not do
    so with the output of a generator, here one struct for each row.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
