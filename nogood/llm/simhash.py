"""Near-duplicate documents by SimHash and an index in Gray order.

A document's fingerprint has a bit set where most hashes of its word shingles
have it set. Documents whose fingerprints differ in few bits are linked, and
linked documents form a component.

Distinct fingerprints are sorted by their rank in the Gray code, where
neighbours share most bits, and cut into leaves of like size. A tree over them
holds in each node the bits that all fingerprints below share and that its
parent doesn't hold. A search adds up the differences to the nodes on its way
down and drops a whole group once they pass the limit. The tree over the
leaves (``MIN_LEAVES`` to ``MAX_LEAVES``) sends each fingerprint to the leaves that may
hold a partner; in each leaf a tree over its own fingerprints finds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.llm.components import connected_components
from nogood.llm.rows import row_id, small, unused_name
from nogood.llm.stored import stored

LEAF_SIZE = 4096
MIN_LEAVES, MAX_LEAVES = 64, 1 << 16
FANOUT = 8
_SIGN = np.uint64(1 << 63)
_BLOCK = 1 << 16  # words hashed at a time
_AT_ONCE = 256  # fingerprints searched at a time, as each may match a whole leaf


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of a text; zero if it has no word."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    votes, total = np.zeros(64, dtype=np.int64), len(found) - shingle + 1
    for at in range(0, total, _BLOCK):
        part = found[at : at + _BLOCK + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)))
        h = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], dtype=np.uint64)
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``fp`` (the fingerprint as a signed bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                fp = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fp.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, fp bigint")


def gray_rank(fp: Column) -> Column:
    """Place of a fingerprint in the Gray code, as a bigint that sorts alike."""
    rank = reduce(lambda r, n: r.bitwiseXOR(F.shiftrightunsigned(r, n)), (1, 2, 4, 8, 16, 32), fp)
    return rank.bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))


@dataclass
class Tree:
    """Levels from the top down. Node ``i`` has the children ``FANOUT * i`` and
    following on the next level; ``bits`` are those it adds to its parent's."""

    levels: list[tuple[np.ndarray, np.ndarray]]  # value, bits

    @staticmethod
    def over(value: np.ndarray, shared: np.ndarray) -> "Tree":
        """The tree over leaves given by their common value and shared bits."""
        levels = [(value, shared)]
        while len(levels[0][0]) > FANOUT:
            value, shared = levels[0]
            at = np.arange(0, len(value), FANOUT)
            ones = np.bitwise_and.reduceat(value, at)
            any_one = np.bitwise_or.reduceat(value, at)
            levels.insert(0, (ones, np.bitwise_and.reduceat(shared, at) & ~(ones ^ any_one)))
        own = [levels[0], *((v, s & ~np.repeat(up, FANOUT)[: len(s)]) for (_, up), (v, s) in zip(levels, levels[1:]))]
        return Tree(own)

    def near(self, fps: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (index in ``fps``, leaf) that differ in at most ``limit`` shared bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(fps)), top), np.tile(np.arange(top), len(fps))
        apart = np.zeros(len(query), dtype=np.uint8)
        for depth, (value, bits) in enumerate(self.levels):
            if depth:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(value)
                query, apart, node = query[there], apart[there], node[there]
            apart = apart + np.bitwise_count((fps[query] ^ value[node]) & bits[node])
            keep = apart <= limit
            query, apart, node = query[keep], apart[keep], node[keep]
        return query, node


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each node's smallest known partner) after joining ``a`` and ``b``."""
    while True:
        while (parent[parent] != parent).any():
            parent = parent[parent]
        x, y = parent[a], parent[b]
        if (x == y).all():
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _links_of_leaf(member: np.ndarray, fp: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that reached a leaf, each with the smallest one that the
    leaf's links tie it to. ``member`` marks those that the leaf holds, which
    come in Gray order."""
    fps, own = fp.view(np.uint64), np.flatnonzero(member)
    tree = Tree.over(fps[own], np.full(len(own), ~np.uint64(0)))
    parent = np.arange(len(fps))
    for at in range(0, len(fps), _AT_ONCE):
        query, found = tree.near(fps[at : at + _AT_ONCE], limit)
        parent = _roots(parent, query + at, own[found])
    tied = np.flatnonzero(parent != np.arange(len(fps)))
    return fp[tied], fp[parent[tied]]


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that tie together all distinct ``fp`` of a component
    of fingerprints that differ in at most ``max_bits`` bits. Not every pair
    of a close group has a link of its own."""
    ranked = distinct.select("fp", gray_rank(F.col("fp")).alias("rank"))
    count = distinct.count()
    leaves = max(1, min(max(MIN_LEAVES, count // LEAF_SIZE), MAX_LEAVES, count))
    cuts = np.zeros(0, dtype=np.int64)
    if leaves > 1:
        at = [i / leaves for i in range(1, leaves)]
        cuts = np.unique(np.array(ranked.agg(F.percentile_approx("rank", at, 20 * leaves)).first()[0], dtype=np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = np.searchsorted(cuts, b.column(1).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf.astype(np.int32))], ["fp", "rank", "leaf"])

    placed = ranked.mapInArrow(place, "fp bigint, rank bigint, leaf int")
    shared = placed.groupBy("leaf").agg(F.bit_and("fp").alias("ones"), F.bit_or("fp").alias("any")).orderBy("leaf").toPandas()
    ones, any_one = (shared[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("ones", "any"))
    number, tree = shared["leaf"].to_numpy(), Tree.over(ones, ~(ones ^ any_one))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), _AT_ONCE):
                fp, rank, leaf = (c.to_numpy() for c in b.slice(at, _AT_ONCE).columns)
                query, to = tree.near(fp.view(np.uint64), max_bits)
                to = number[to]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), pa.array(to == leaf[query]), pa.array(rank[query]), pa.array(fp[query])],
                    ["leaf", "member", "rank", "fp"],
                )

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        a, b = _links_of_leaf(group["member"].to_numpy(), group["fp"].to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    if not len(number):
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    sent = placed.mapInArrow(send, "leaf int, member boolean, rank bigint, fp bigint")
    return sent.groupBy("leaf").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per input row: the id column, ``fp`` (bigint) and
    ``component_id``, the smallest id that links lead to, the document's own
    included. Texts that are null or have no word share the fingerprint zero
    and are linked like any others. Rows with a null id are kept; they count
    as larger than every other id. An empty table gives an empty result.
    """
    fps = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(named.join(least, "root").select("fp", "component_id"), "components")
    return fps.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component_id")


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, that of smallest id.

    Rows are judged one by one, so of repeated rows one stays, and two texts
    under one id don't share their fate. Null ids count as the largest. Null
    texts and those without a word are copies of each other. An empty table gives
    an empty result.
    """
    row, first = unused_name(docs, "row"), unused_name(docs, "first")
    rows = docs.withColumn(row, row_id(docs, id_column))
    found = near_duplicates(rows, shingle, max_bits, row, text_column)
    seen = found.groupBy(row).agg(F.count("*").alias("n"), F.min("component_id").alias("least"))
    marks = stored(seen.select(row, (F.col(row) == F.col("least")).alias(first), "n").where(f"n > 1 or not {first}").drop("n"), "copies")
    marks = small(marks)
    alone = rows.join(marks, row, "left_anti")
    repeated = rows.join(marks.where(first), row, "left_semi").dropDuplicates([row])
    return alone.union(repeated).select(docs.columns)
