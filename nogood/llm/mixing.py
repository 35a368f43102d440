"""Mixing sources of documents to target weights that change over training.

Each source has a weight at given times from 0 (start of training) to 1 (end),
linear in between. The integral of its weight gives the source's share of all
words. Its documents, in a fixed shuffled order and repeated up to
``max_repeats`` times, are then laid along its demand: a document that starts
after a fraction u of the source's words is trained on when the integral has
reached u. Sorting by that position gives the training order.

Everything here is built-in column functions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm.rows import row_id, small, unused_name
from nogood.llm.stored import stored

# About as many documents of a source are put in order together.
GROUP_ROWS = 2000
Schedule = Sequence[tuple[float, float]]


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("bigint")


def repeating_schedules(sources: DataFrame, schedules: Sequence[Schedule]) -> DataFrame:
    """Give the distinct values of ``source`` the schedules in turn, by code
    point and null last. One row a source meets in one task."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = F.array(*(F.array(*(F.struct(F.lit(float(t)).alias("time"), F.lit(float(w)).alias("weight")) for t, w in s)) for s in schedules))
    turn = ((F.row_number().over(order) - 1) % len(schedules)).cast("int")
    return sources.select("source").distinct().select("source", F.get(each, turn).alias("schedule"))


def _demand(schedule: Column) -> Column:
    """Integral of the weight from 0 up to each time of the schedule."""
    steps = F.transform(
        schedule,
        lambda x, i: F.coalesce(
            (x["time"] - F.get(schedule, i - 1)["time"]) * (x["weight"] + F.get(schedule, i - 1)["weight"]) / 2, F.lit(0.0)
        ),
    )
    return F.transform(steps, lambda _, i: F.aggregate(F.slice(steps, 1, i + 1), F.lit(0.0), lambda a, b: a + b))


def source_targets(totals: DataFrame, schedules: DataFrame, max_repeats: int) -> DataFrame:
    """``target`` words of each source: shares of all words by average weight.
    No target exceeds ``max_repeats`` times the source's size; what is over
    goes to the other sources by weight.

    With sources sorted by how soon they are full, a source is full if the
    words left by those before it, shared among it and the later ones, would
    overfill it; the first that isn't sets the level for the rest.
    """
    rows = totals.join(schedules, totals["source"].eqNullSafe(schedules["source"])).drop(schedules["source"])
    rows = rows.withColumn("demand", _demand(F.col("schedule"))).withColumn("weight", F.element_at("demand", -1))
    rows = rows.withColumn("room", max_repeats * F.col("source_size").cast("double")).withColumn(
        "full_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("left", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", F.try_divide(F.col("left"), F.sum("weight").over(after)))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"]
    target = F.least(F.col("room"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", "rows", "schedule", "demand", F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target"))


def _when(done: Column, schedule: Column, demand: Column) -> Column:
    """The time at which a fraction ``done`` of the demand has passed."""
    words = done * F.element_at(demand, -1)
    i = F.greatest(F.least(F.size(F.filter(demand, lambda d: d <= words)), F.size(demand) - 1), F.lit(1)) - 1
    a, b = F.get(schedule, i), F.get(schedule, i + 1)
    slope = (b["weight"] - a["weight"]) / (b["time"] - a["time"])
    rest = words - F.get(demand, i)
    root = F.sqrt(F.greatest(a["weight"] * a["weight"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(a["time"] + F.coalesce(F.try_divide(2 * rest, a["weight"] + root), F.lit(0.0)), b["time"])


def plan_mix(
    docs: DataFrame,
    schedules: Sequence[Schedule],
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """What the mix takes of every document, sorted by training position.

    The distinct sources take the ``schedules`` in turn, by code point, null
    last. One row per input row: the id, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` (words taken, repeats counted; the
    last document of a source may be taken in part), ``positions`` (times from
    0 to 1 of the copies of which at least half is taken; an empty document
    has one copy) and ``position``, the time of the first copy. Null texts
    have size 0, and a null source is a source like any other.
    """
    sized = stored(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size")).withColumn(
            "shuffled", F.xxhash64(F.lit("mix"), F.col("id").cast("string"), "size")
        ),
        "document-sizes",
    )
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), "source-sizes")
    targets = stored(source_targets(totals, repeating_schedules(totals, schedules), max_repeats), "source-targets")

    same = sized["source"].eqNullSafe(targets["source"])
    parts = F.ceil(F.col("rows") / GROUP_ROWS)
    rows = sized.join(small(targets), same).drop(targets["source"])
    rows = rows.withColumn("part", F.floor((F.col("shuffled") / 2.0**64 + 0.5) * parts))
    sizes = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    start = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    starts = stored(sizes.select(F.col("source").alias("s"), F.col("part").alias("p"), start.alias("part_start")), "part-starts")
    rows = rows.join(small(starts), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
    order = Window.partitionBy("source", "part").orderBy("shuffled", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.col("part_start") + F.sum("size").over(order) - F.col("size"))

    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: F.col("start") + i * F.col("source_size"))
    goal = F.round("target").cast("bigint")
    taken = F.aggregate(
        copies, F.lit(0).cast("bigint"), lambda total, at: total + F.greatest(F.least(goal - at, F.col("size")), F.lit(0).cast("bigint"))
    )
    whole = F.filter(copies, lambda at, i: F.when(F.col("size") == 0, i == 0).otherwise(2 * (goal - at) >= F.col("size")))
    times = F.transform(whole, lambda at: _when(F.least(F.coalesce(F.try_divide(at.cast("double"), F.col("target")), F.lit(0.0)), F.lit(1.0)), F.col("schedule"), F.col("demand")))
    out = rows.select(F.col("id").alias(id_column), "size", "source_size", "target", taken.alias("taken"), times.alias("positions"))
    return out.withColumn("position", F.get("positions", F.lit(0))).orderBy("position", id_column)


def mixed_documents(docs: DataFrame, schedules: Sequence[Schedule], max_repeats: int = 3, id_column: str = "doc_id", **columns: str) -> DataFrame:
    """The documents that the mix takes, in training order, with the columns of
    ``docs``.

    A document taken more than once has a row for each copy. Null texts and
    those without a word are kept once. Rows are told apart even if they share an
    id; only rows alike in every column share one decision. An empty table gives
    an empty result.
    """
    row, at = unused_name(docs, "row"), unused_name(docs, "mixed_at")
    rows = docs.withColumn(row, row_id(docs, id_column))
    plan = plan_mix(rows, schedules, max_repeats, row, **columns).where(F.size("positions") > 0)
    plan = plan.groupBy(row).agg(F.min("positions").alias(at))
    return rows.join(plan, row).withColumn(at, F.explode(at)).orderBy(at, row).select(docs.columns)
