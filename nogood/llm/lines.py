"""Removing lines that repeat an earlier line of the corpus, nearly or exactly.

Two lines match if the Jaccard similarity of their sets of words reaches a
threshold. The pairs come from an exact set-similarity join. Each line's words
are sorted from rare to common; two lines can only match if they share a word
among their first few (prefix filter), if their sizes are close (length
filter) and if enough words follow the shared one in both (positional filter).
A sum of the words' hash bits without carry (64 bits, 128 for lines of many
words) rules out most of the other pairs. What is left is verified on the full
sets.

Each line's set of words is written once. Lines with equal sets are one *class*
from the start. Two short lines can only match if one is the other without a
word; such pairs are found by the keys of the sets that are one word smaller, so
their number grows with the lines alone. Of the many slight variants that
popular lines have, most are settled before the join: classes that agree in
three min-hashes form a group, and those that match the earliest class of their
group go. So the join never meets all pairs of variants. Lines that match
nothing in the join are then joined with the settled ones, as the only earlier
line they match may be one of those. How rare a word is comes from a table of
``RARITY_SLOTS`` hashed counts over all lines; any order gives the same matches,
a good one gives fewer candidates.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.llm.bit_table import BitTable
from nogood.llm.count_table import gather_counts
from nogood.llm.rows import row_id, small, unused_name
from nogood.llm.stored import stored

RARITY_SLOTS = 1 << 22
FILTER_BITS = 1 << 26
GROUPINGS = 2  # ways to group classes by three min-hashes
_HASH_BITS = 39  # of a word's code; above them 5 bits of its rarity
_LINES = 1 << 19  # lines worked on at a time
_LIMIT = 0xFFFF  # larger sizes and places are stored as this
_MANY = 64  # larger sets have sketches of twice the length


def _line_breaks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, and the offset and text of each line."""
    data, offsets = W.text_bytes(column)
    ends = np.flatnonzero(data == 10) + 1
    breaks = np.union1d(offsets, ends)
    return data, breaks, np.searchsorted(offsets, breaks[:-1], side="right") - 1


def _line_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of lines: each line's text and number in it, and the hash and
    line (counted within the run) of every word."""
    data, breaks, text = _line_breaks(column)
    first = np.searchsorted(text, np.arange(len(column)))
    for at in range(0, len(text), _LINES):
        own = text[at : at + _LINES]
        edges = breaks[at : at + len(own) + 1]
        found = W.words_of_bytes(data[edges[0] : edges[-1]], edges - edges[0])
        yield own, np.arange(at, at + len(own)) - first[own], W.word_hashes(found), found.text_of_word()


def word_rarity(docs: DataFrame, text_column: str) -> np.ndarray:
    """Rarity class (0 rare, 31 common) of each of the hashed slots."""

    def count(batch: pa.RecordBatch, table: np.ndarray) -> None:
        for part in W.slices(batch, text_column):
            for _, _, h, _ in _line_words(part.column(0)):
                np.add.at(table, (h % np.uint64(RARITY_SLOTS)).astype(np.int64), 1)

    return gather_counts(docs.select(text_column), RARITY_SLOTS, count, lambda seen: np.minimum(np.log2(seen + 1), 31).astype(np.uint8))


def _sets(column: pa.Array, rarity: np.ndarray):
    """For runs of lines that hold a word: text, line number, set hash, word
    codes from rare to common, and each line's first code."""
    for text, number, h, line in _line_words(column):
        if not len(h):
            continue
        code = rarity[(h % np.uint64(RARITY_SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(_HASH_BITS) | h >> np.uint64(64 - _HASH_BITS)
        code = np.unique(line.astype(np.uint64) << np.uint64(_HASH_BITS + 5) | code)
        line = (code >> np.uint64(_HASH_BITS + 5)).astype(np.int64)
        code &= np.uint64((1 << (_HASH_BITS + 5)) - 1)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        key = np.add.reduceat(W.mix(code), first).view(np.int64)
        yield text[line[first]], number[line[first]], key, code, np.append(first, len(code))


def _needed(total, similarity: float):
    """Least number of shared words of two matching sets with ``total`` words together."""
    return F.ceil(total * similarity / (1 + similarity) - 1e-9)


def _least_three(code: np.ndarray, first: np.ndarray, grouping: int) -> np.ndarray:
    """One number from three min-hashes of every set."""
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(3 * grouping, 3 * grouping + 3):
        total = W.mix(total + np.minimum.reduceat(W.mix(code + np.uint64((k + 1) << 50)), first))
    return total.view(np.int64)


def short_size(similarity: float) -> int:
    """The largest size up to which two different sets only match if one is the
    other without one word."""
    needed = lambda total: math.ceil(total * similarity / (1 + similarity) - 1e-9)
    size = 1
    while size < 64 and size < needed(2 * size + 2) and size - 1 < needed(2 * size):
        size += 1
    return size


def line_sets(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """One row per line that has a word: ``id``, ``line`` (from 0), the set's
    ``words`` from rare to common, its ``key``, ``size`` and sketch (``bits``,
    and ``upper`` if it has many words) and numbers made of its min-hashes."""
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                for text, number, key, code, first in _sets(part.column(1), sent.value):
                    size = np.diff(first)
                    groups = [_least_three(code, first[:-1], g) for g in range(GROUPINGS)]
                    mixed = W.mix(code)
                    bit = np.uint64(1) << (mixed >> np.uint64(58))
                    high = (mixed & np.uint64(1)).astype(bool) & np.repeat(size > _MANY, size)
                    bits, upper = (np.bitwise_xor.reduceat(x, first[:-1]) for x in (bit, np.where(high, bit, np.uint64(0))))
                    words = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(code.view(np.int64)))
                    numbers = (number.astype(np.int32), key, size.astype(np.int32), bits.view(np.int64), upper.view(np.int64), *groups)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *map(pa.array, numbers), words], names)

    grouped = [f"group{g}" for g in range(GROUPINGS)]
    names = ["id", "line", "key", "size", "bits", "upper", *grouped, "words"]
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, line int, key bigint, size int, bits bigint, upper bigint, {' bigint, '.join(grouped)} bigint"
    return docs.mapInArrow(run, f"{kinds}, words array<bigint>")


def _close(a: Callable[[str], Column], b: Callable[[str], Column], similarity: float) -> Column:
    """Length filter, and the sketches' bound on how many words differ. ``a``
    and ``b`` give the ``size``, ``bits`` and ``upper`` of the two sets."""
    total = a("size") + b("size")
    bits, upper = (a(x).bitwiseXOR(b(x)) for x in ("bits", "upper"))
    # ``bits`` covers all words; without ``upper`` it is the lower half.
    many = (a("size") > _MANY) & (b("size") > _MANY)
    apart = F.when(many, F.bit_count(bits.bitwiseXOR(upper)) + F.bit_count(upper)).otherwise(F.bit_count(bits))
    return (
        (a("size") >= similarity * b("size") - 1e-9)
        & (b("size") >= similarity * a("size") - 1e-9)
        & (apart <= total - 2 * _needed(total, similarity))
    )


def _classes(lines: DataFrame) -> DataFrame:
    """The earliest line of every set, with its ``place`` in the corpus."""
    lines = lines.withColumn("place", F.struct("id", "line"))
    again = lines.groupBy("key").agg(F.count("*").alias("n"), F.min("place").alias("earliest")).where("n > 1")
    again = stored(again.select("key", "earliest"), "repeated-sets")
    return lines.join(small(again), "key", "left").where(F.col("earliest").isNull() | (F.col("place") == F.col("earliest")))


def _one_word_less(classes: DataFrame) -> DataFrame:
    """``key``, ``key_place`` and ``size`` of every class, with the key of each
    set ``other`` that lacks one of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, place, size, words = batch.columns
            row = np.repeat(np.arange(len(batch)), size.to_numpy())
            other = key.to_numpy().view(np.uint64)[row] - W.mix(words.flatten().to_numpy().view(np.uint64))
            kept = (c.take(pa.array(row)) for c in (key, place, size))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(other.view(np.int64))], ["key", "key_place", "size", "other"])

    place = classes.schema["place"].dataType.simpleString()
    return classes.select("key", "place", "size", "words").mapInArrow(run, f"key bigint, key_place {place}, size int, other bigint")


def _short_later(classes: DataFrame, short: int, similarity: float) -> DataFrame:
    """``key`` of the later class of every matching pair of short ones."""
    few = classes.where(F.col("size") <= short)
    # A set matches what it holds but for one word if that is enough of it.
    one = _one_word_less(few.where(F.col("size") - 1 >= _needed(2 * F.col("size") - 1, similarity)))
    other = few.select(F.col("key").alias("other"), F.col("place").alias("other_place"))
    return one.join(other, "other").select(F.when(F.col("key_place") < F.col("other_place"), F.col("other")).otherwise(F.col("key")).alias("key")).distinct()


def _group_pairs(classes: DataFrame, similarity: float) -> DataFrame:
    """Each class ``b`` with the earliest class ``a`` of a group of its own."""
    pairs = []
    for g in range(GROUPINGS):
        group = f"group{g}"
        rows = classes.select(group, "place", "key", "size", "bits", "upper")
        shared = stored(rows.groupBy(group).count().where("count > 1").select(group), "shared-groups")
        rows = rows.join(small(shared), group, "left_semi")
        first = rows.groupBy(group).agg(F.min(F.struct("place", "key", "size", "bits", "upper")).alias("first"))
        close = _close(lambda x: F.col(f"first.{x}"), F.col, similarity)
        pairs.append(rows.join(small(first), group).where((F.col("first.key") != F.col("key")) & close).select(F.col("first.key").alias("a"), F.col("key").alias("b")))
    return reduce(DataFrame.union, pairs).distinct()


def _heads(classes: DataFrame, similarity: float) -> DataFrame:
    """One row for each of the first words of every class."""
    # A word and its place and set size travel in one number.
    size = F.col("size")
    head = F.slice("words", 1, (size - F.ceil(similarity * size - 1e-9) + 1).cast("int"))
    packed = F.shiftleft(F.hash("word").cast("bigint"), 32).bitwiseOR(F.least(size, F.lit(_LIMIT)) * (_LIMIT + 1) + F.least(F.col("at"), F.lit(_LIMIT)))
    return classes.select("key", "bits", "upper", "size", F.posexplode(head).alias("at", "word")).select(packed.alias("packed"), "key", "bits", "upper")


def _heads_with_words_of(heads: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of ``heads`` whose word is one of ``others``, and few more."""
    words = others.select(F.shiftright("packed", 32).alias("key"))
    sent = heads.sparkSession.sparkContext.broadcast(BitTable.of(words, FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.holds(batch.column(0).to_numpy() >> 32)))

    return heads.mapInArrow(run, heads.schema)


def _join_pairs(one: DataFrame, other: DataFrame, wanted: Column, similarity: float, short: int) -> DataFrame:
    """All ``wanted`` pairs ``a``, ``b`` of classes that pass the filters, from
    the classes' first words; none of two short ones."""
    a, b, limit = one.alias("a"), other.alias("b"), _LIMIT
    size = lambda t: F.shiftright(F.col(f"{t}.packed"), 16).bitwiseAND(F.lit(limit))
    rest = lambda t: size(t) - F.col(f"{t}.packed").bitwiseAND(F.lit(limit))
    long = (size("a") == limit) | (size("b") == limit)  # left to the last check
    of = lambda t: lambda x: size(t) if x == "size" else F.col(f"{t}.{x}")
    near = (F.least(rest("a"), rest("b")) >= _needed(size("a") + size("b"), similarity)) & _close(of("a"), of("b"), similarity)
    same_word = F.shiftright("a.packed", 32) == F.shiftright("b.packed", 32)
    some_long = F.greatest(size("a"), size("b")) > short
    return a.join(b, same_word & wanted & some_long & (long | near)).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def _later(classes: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``key`` of the later class of every pair whose full sets match."""
    pairs = stored(pairs, "line-pairs")
    keys = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "paired-keys")
    sets = stored(classes.select("key", "place", "words").join(small(keys), "key", "left_semi"), "line-sets")
    one = lambda t: sets.select(F.col("key").alias(t), F.col("place").alias(f"{t}_place"), F.col("words").alias(f"{t}_words"))
    total = F.size("a_words") + F.size("b_words")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    found = pairs.join(one("a"), "a").join(one("b"), "b").where(shared >= _needed(total, similarity))
    return found.select(F.when(F.col("a_place") < F.col("b_place"), F.col("b")).otherwise(F.col("a")).alias("key")).distinct()


def _without(classes: DataFrame, keys: DataFrame) -> DataFrame:
    return classes.join(small(keys), "key", "left_anti")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line that has a word, and whether it repeats an earlier line.

    Lines are ordered by the document's id and their place in it. A line is
    repeated if it matches any earlier one, whether that one is repeated or not.
    Returns the id column, ``line`` (from 0) and ``repeated``. Lines without a
    word match nothing and have no row; rows that share an id count as one
    document.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rarity = word_rarity(docs, "text")
    lines = stored(line_sets(docs, rarity), "lines")
    classes, short = _classes(lines), short_size(similarity)
    smaller = stored(_short_later(classes, short, similarity), "short-lines")
    long = classes.where(F.col("size") > short)
    variants = stored(_later(classes, _group_pairs(long, similarity), similarity), "variants")
    others = _without(classes, variants)
    heads = _heads(others, similarity)
    pairs = _join_pairs(heads, heads, F.col("a.key") < F.col("b.key"), similarity, short)
    later = stored(_later(classes, pairs, similarity).union(smaller).distinct(), "later-lines")

    settled = stored(_heads(classes.join(small(variants), "key", "left_semi"), similarity), "settled-words")
    left = _heads_with_words_of(_heads(_without(others, later), similarity), settled)
    last = _later(classes, _join_pairs(settled, left, F.lit(True), similarity, short), similarity)
    gone = stored(variants.union(later).union(last).distinct().withColumn("gone", F.lit(True)), "repeated-lines")

    again = classes.where(F.col("earliest").isNotNull()).select("key", "earliest").distinct()
    marked = lines.select("id", "line", "key").join(small(gone), "key", "left").join(small(again), "key", "left")
    repeated = F.coalesce("gone", F.struct("id", "line") != F.col("earliest"), F.lit(False))
    return marked.select(F.col("id").alias(id_column), "line", repeated.alias("repeated"))


def count_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document id: ``n_lines`` with a word and the numbers of the ``repeated_lines``."""
    found = repeated_lines(docs, similarity, id_column, text_column)
    counts = found.groupBy(id_column).agg(
        F.countDistinct("line").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("repeated"), F.col("line")))).alias("repeated_lines")
    )
    ids = docs.select(F.col(id_column).alias("_id")).distinct()
    joined = ids.join(counts, ids["_id"].eqNullSafe(counts[id_column]), "left")
    return joined.select(
        F.col("_id").alias(id_column),
        F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        F.coalesce(F.size("repeated_lines"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"),
    )


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier one.

    Documents of which nothing but white space is left go; null texts and those
    that had no word before stay. Rows are told apart even if they share an id
    or have none (those come last); only rows alike in every column count as one
    document, and all stay. An empty table gives an empty result.
    """
    row, gone = unused_name(docs, "row"), unused_name(docs, "gone")
    docs_by_row = docs.withColumn(row, row_id(docs, id_column))
    found = repeated_lines(docs_by_row, similarity, row, text_column).where("repeated").groupBy(row).agg(F.collect_set("line").alias(gone))
    # The one-element array splits each text once, not once a line.
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    rest = F.transform(F.array(F.split(text_column, "\n")), lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))
    rows = docs_by_row.join(found, row, "left")
    rows = rows.withColumn(text_column, F.when(F.col(gone).isNull(), F.col(text_column)).otherwise(F.get(rest, F.lit(0))))
    return rows.where(F.col(gone).isNull() | F.col(text_column).rlike(W.WORD)).drop(row, gone).select(docs.columns)
