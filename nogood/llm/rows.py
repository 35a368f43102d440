"""Telling the rows of a table apart when ids are missing or used twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.operators.joins import fits_broadcast


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, longer if a column of ``rows`` has it already."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def row_id(rows: DataFrame, id_column: str) -> Column:
    """The id with a hash of the whole row, so that only rows alike in every
    column share it. It sorts by the id, null last."""
    hashed = [F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()]
    return F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.xxhash64(*hashed).alias("row"))


def small(keys: DataFrame) -> DataFrame:
    """``keys``, sent to all tasks when joined, if their counted number allows it."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys
