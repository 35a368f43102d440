"""Nearest vectors by inner product with an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of a
few centroids, so that a pair of centroids names a cell. A search visits cells
from the largest summed inner product with the two centroids down, kept in
order by a heap, and ranks the entries of the visited cells by their exact
inner product.

Equal vectors are one entry with its smallest ids, as no search can return
more of them. Cells are packed into blocks of about ``BLOCK_ROWS`` entries, a
cell above that size is split, and the searches that visit a block stream past
it. How many entries a search must visit for the wished recall is measured
with ``TRIAL_SEARCHES`` searches over all entries. The centroids are fitted on
about ``CENTROID_SAMPLE`` vectors.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm.stored import stored

CENTROID_SAMPLE = 20_000
TRIAL_SEARCHES = 200
MAX_CENTROIDS = 1024  # of each half
BLOCK_ROWS = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Index:
    halves: list[np.ndarray]  # centroids of each half
    rows: np.ndarray | None = None  # entries of each cell
    visit: int = 0  # entries that a search visits at least

    def _split(self, x: np.ndarray) -> list[np.ndarray]:
        at = self.halves[0].shape[1]
        return [x[:, :at], x[:, at:]]

    def cells(self, x: np.ndarray) -> np.ndarray:
        near = [((c * c).sum(axis=1) - 2 * h @ c.T).argmin(axis=1) for h, c in zip(self._split(x), self.halves)]
        return near[0] * len(self.halves[1]) + near[1]

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Filled cells from the best pair of centroids down."""
        first, second = (c @ h[0] for h, c in zip(self._split(vector[None]), self.halves))
        a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
        first, second = first[a].tolist(), second[b].tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(b) + int(b[j])
            if self.rows[cell]:
                yield cell
            if j + 1 < len(b):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def visited(self, vector: np.ndarray) -> np.ndarray:
        found, seen = [], 0
        for cell in self.traverse(vector):
            found.append(cell)
            seen += int(self.rows[cell])
            if seen >= self.visit:
                break
        return np.array(found, dtype=np.int64)


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means from a fixed draw of distinct starting points."""
    start = np.unique(sample, axis=0)
    centroids = start[np.random.default_rng(0).permutation(len(start))[:k]]
    for _ in range(rounds):
        own = ((centroids * centroids).sum(axis=1) - 2 * sample @ centroids.T).argmin(axis=1)
        n = np.bincount(own, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, own, sample)
        centroids = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centroids)
    return centroids


def _best(score: np.ndarray, least_id: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` best scores of one row, ties to the smaller id."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return at[np.lexsort((least_id[at], -score[at]))][:k]


def build_index(entries: DataFrame, recall: float, k: int) -> tuple[Index, DataFrame]:
    """An index over ``entries`` (``ids``, ``vector``), and the entries with their ``cell``."""
    n = entries.count()
    drawn = F.xxhash64(F.lit("centroids"), "vector") / 2.0**64 + 0.5 <= CENTROID_SAMPLE / n
    sample = _matrix(entries.where(drawn).select("vector").toArrow()["vector"].combine_chunks())
    sample = sample[np.lexsort(sample.T)]  # whichever task ended first
    half, size = sample.shape[1] // 2, int(np.clip(np.sqrt(n / 50), 4, MAX_CENTROIDS))
    index = Index([fit_centroids(sample[:, :half], size), fit_centroids(sample[:, half:], size)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(index.cells(_matrix(b.column(1))))], ["ids", "vector", "cell"])

    placed = stored(entries.mapInArrow(place, "ids array<bigint>, vector array<float>, cell bigint"), "index-entries")
    rows = np.zeros(len(index.halves[0]) * len(index.halves[1]), dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():  # one row a cell
        rows[r["cell"]] = r["count"]
    index.rows = rows

    trial = sample[np.random.default_rng(1).permutation(len(sample))[:TRIAL_SEARCHES]]

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, cell = trial @ _matrix(b.column(1)).T, b.column(2).to_numpy()
            found = [_best(s, cell, k) for s in scores]
            query = np.repeat(np.arange(len(trial)), [len(f) for f in found])
            at = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cell[at]), pa.array(scores[query, at])], ["query", "cell", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = placed.mapInArrow(search_all, "query bigint, cell bigint, score double").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    wanted: dict[int, list[int]] = {}
    for r in true.collect():  # TRIAL_SEARCHES x k rows
        wanted.setdefault(r["query"], []).append(r["cell"])
    depths: list[int] = []
    for query, cells in wanted.items():
        seen, depth = 0, {}
        for cell in index.traverse(trial[query]):
            seen += int(rows[cell])
            depth[cell] = seen
        depths += [depth[c] for c in cells]
    index.visit = int(np.quantile(depths, recall, method="higher"))
    return index, placed


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each row of ``queries``.

    Both tables have a bigint id and an array of numbers. Returns ``query_id``,
    ``rank`` (from 1; ties to the smaller id), the neighbour's id and
    ``score``, the inner product in double precision. A query doesn't find the
    row of its own id. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those of another length than
    most. With few vectors each query gets all of them. ``recall`` is the
    share of true neighbours that the index is set to find.
    """
    part = F.col("vector")
    usable = ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(part, lambda x: x != 0)
    read = lambda df: df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & usable
    )
    rows = read(vectors)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    schema = f"query_id bigint, rank int, {id_column} bigint, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, asked = (df.where(F.size("vector") == length) for df in (rows, read(queries)))
    # Of equal vectors the k + 1 smallest ids can be neighbours.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = stored(
        rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "vector"),
        "distinct-vectors",
    )
    index, placed = build_index(entries, recall, k + 1)

    # Cells in order fill one block after another; a large cell fills several.
    parts = np.maximum(1, -(-index.rows // BLOCK_ROWS))
    block = np.where(parts > 1, 0, index.rows).cumsum() // BLOCK_ROWS
    large = np.flatnonzero(parts > 1)
    block[large] = block[-1] + 1 + np.cumsum(parts[large]) - parts[large]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, ids = b.column(2).to_numpy(), b.column(0)
            least = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(b) + 1, dtype=np.int32)), pa.array(cell))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[cell] + least % parts[cell]), pa.array(np.zeros(len(b), bool)), ids, b.column(1), cells], names
            )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, vector in enumerate(_matrix(b.column(1))):
                cells = index.visited(vector)
                at = [np.arange(block[c], block[c] + parts[c]) for c in cells]
                each, to = np.repeat(cells, [len(a) for a in at]), np.concatenate(at)
                order = np.argsort(to, kind="stable")
                each, to = each[order], to[order]
                first = np.flatnonzero(np.diff(to, prepend=-1))
                rows = pa.array(np.full(len(first), row))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(to)).astype(np.int32)), pa.array(each))
                yield pa.RecordBatch.from_arrays([pa.array(to[first]), pa.array(np.ones(len(first), bool)), b.column(0).take(rows), b.column(1).take(rows), lists], names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's entries come first, then the searches that visit it."""
        held, now = [], None
        for b in batches:
            number, search = b.column(0).to_numpy(), b.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(number) != 0) | (np.diff(search.astype(int)) != 0)) + 1
            for lo, hi in zip([0, *edges], [*edges, len(b)]):
                piece = b.slice(lo, hi - lo)
                if number[lo] != now:
                    held, now, ready = [], number[lo], None
                if not search[lo]:
                    held.append(piece)
                elif held:
                    ready = ready or _ready(held)
                    yield from _rank(ready, piece, k)

    names, types = ["block", "search", "ids", "vector", "cells"], "block bigint, search boolean, ids array<bigint>, vector array<float>, cells array<bigint>"
    # Equal queries are searched once, under the smallest of their ids.
    once = asked.groupBy("vector").agg(F.min("id").alias("asked"))
    both = placed.mapInArrow(store, types).union(once.select(F.array("asked").alias("ids"), "vector").mapInArrow(visit, types))
    found = both.repartition("block").sortWithinPartitions("block", "search").mapInArrow(rank, "asked bigint, id bigint, score double")
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", best).where(F.col("rank") <= k + 1).drop("rank")
    each = asked.join(once, "vector").select(F.col("id").alias("query_id"), "asked").join(found, "asked")
    each = each.where(F.col("query_id") != F.col("id")).select("query_id", F.col("id").alias(id_column), "score")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def _ready(held: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(held).combine_chunks()
    ids, vectors, cells = (table[c].combine_chunks() for c in ("ids", "vector", "cells"))
    offsets = ids.offsets.to_numpy()
    return _matrix(vectors), cells.flatten().to_numpy(), ids.values.to_numpy(), offsets, ids.values.to_numpy()[offsets[:-1]]


def _rank(entries: tuple, searches: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    vectors, cell, ids, offsets, least = entries
    for at in range(0, len(searches), 256):
        part = searches.slice(at, 256)
        scores = _matrix(part.column(3)) @ vectors.T
        asked, found, value = [], [], []
        for row, (score, visited) in enumerate(zip(scores, part.column(4))):
            own = np.flatnonzero(np.isin(cell, visited.values.to_numpy()))
            best = own[_best(score[own], least[own], k + 1)]
            for e in best:
                same = ids[offsets[e] : offsets[e + 1]]
                asked += [row] * len(same)
                found.append(same)
                value += [score[e]] * len(same)
        if found:
            yield pa.RecordBatch.from_arrays([part.column(2).flatten().take(pa.array(asked)), pa.array(np.concatenate(found)), pa.array(value)], ["asked", "id", "score"])
