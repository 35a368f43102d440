"""Compressing vectors to short codes, in whole numbers throughout.

Components are scaled to whole numbers and each vector is cut into equal parts.
Every part position has a codebook, trained by rounds of assigning parts to
their nearest entry and moving the entries to the mean of their parts. A
vector's code names the entry of each of its parts.

Nearest entries are found on Walsh-Hadamard transforms of the zero-padded
parts. The transform multiplies squared distances by the padded length, and
puts most of a difference into the first numbers if they are taken by sequency
(the number of sign changes). So squared differences are added up in that
order, and an entry is dropped once its sum passes the whole distance of a good
first guess. No step rounds, so codes are the same on every machine.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm.count_table import gather_counts
from nogood.operators.joins import join_small

SCALE = 256
_AT_ONCE = 1 << 12  # vectors compared at a time
_FOR_ALL = 2  # numbers of the transform compared before the first entries are dropped


@lru_cache(maxsize=8)
def _by_sequency(size: int) -> np.ndarray:
    """Order of the transform's numbers by their rows' sign changes."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1), kind="stable")


def walsh(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, padded with zeros to a power of
    two, by sequency."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    x = np.zeros((len(parts), size), dtype=np.int64)
    x[:, : parts.shape[1]] = parts
    half = 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x[:, _by_sequency(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every part, the lowest of equal ones, and
    the squared distance to it."""
    x, e = walsh(parts), walsh(entries)
    first = np.square(x[:, :1] - e[:, 0])
    for k in range(1, min(_FOR_ALL, x.shape[1])):
        first += np.square(x[:, k : k + 1] - e[:, k])
    limit = np.square(x - e[first.argmin(axis=1)]).sum(axis=1)
    row, entry = np.nonzero(first <= limit[:, None])
    apart = first[row, entry]
    for k in range(_FOR_ALL, x.shape[1]):
        apart = apart + np.square(x[row, k] - e[entry, k])
        near = apart <= limit[row]
        row, entry, apart = row[near], entry[near], apart[near]
    # The guess itself is always left, so every part has a run of rows.
    begin = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(apart, begin) if len(x) else apart
    best = np.flatnonzero(apart == least[row])
    best = best[np.unique(row[best], return_index=True)[1]]
    return entry[best], least // x.shape[1]


@dataclass
class Codebooks:
    """``entries[p, i]`` is entry ``i`` of part position ``p``."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[2]

    def whole_numbers(self, column: pa.Array) -> np.ndarray:
        """Vectors as whole numbers, by part: ``floor(256 x)``. Missing
        components are zero. So large ones that squares would leave 64 bits are
        taken as the largest that don't."""
        parts, _, width = self.entries.shape
        out = np.zeros((len(column), parts * width))
        size = np.diff(column.offsets.to_numpy())
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(np.arange(len(column)), size), at] = column.flatten().to_numpy(zero_copy_only=False)
        limit = (1 << 30) // (1 << (width - 1).bit_length())
        return np.clip(np.floor(out * SCALE), -limit, limit).astype(np.int64).reshape(-1, parts, width)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each part of every vector, and the sum of squared distances."""
        found = [nearest_entries(vectors[:, p], e) for p, e in enumerate(self.entries)]
        return np.stack([i for i, _ in found], axis=1), sum(d for _, d in found)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector and all of its components are there and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & F.forall(vector_column, finite))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), _AT_ONCE):
        yield batch.slice(at, _AT_ONCE)


def train_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, id_column: str = "vec_id", vector_column: str = "embedding") -> Codebooks:
    """Codebooks of ``size`` entries, starting from the vectors of smallest id.

    An entry without parts stays as it is. Fewer vectors than ``size`` give
    fewer entries, none give none. Shorter vectors count as filled up with
    zeros to the longest one, and that to a multiple of ``parts``.
    """
    vectors = usable_vectors(vectors, vector_column).select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-length // parts))
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(size).toArrow()["vector"].combine_chunks()
    books = Codebooks(np.zeros((parts, len(first), width), dtype=np.int64))
    books.entries = books.whole_numbers(first).transpose(1, 0, 2)
    if not len(first):
        return books
    # Of every entry the number of its parts and their sum.
    shape = (parts, len(first), width + 1)
    for _ in range(rounds):

        def add(batch: pa.RecordBatch, table: np.ndarray, books: Codebooks = books) -> None:
            for block in _blocks(batch):
                numbers = books.whole_numbers(block.column(0))
                codes, _ = books.encode(numbers)
                for total, code, part in zip(table.reshape(shape), codes.T, numbers.transpose(1, 0, 2)):
                    np.add.at(total, code, np.insert(part, 0, 1, axis=1))

        seen = gather_counts(vectors.select("vector"), int(np.prod(shape)), add).reshape(shape)
        count, total = seen[:, :, :1], seen[:, :, 1:]
        books = Codebooks(np.where(count > 0, total // np.maximum(count, 1), books.entries))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Code of every usable vector: its id, ``label``, ``code`` (two hex digits
    for each part) and ``error`` (squared distance to what the code stands for)."""
    rows = usable_vectors(vectors, vector_column).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    digits = 2 * len(books.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                codes, error = books.encode(books.whole_numbers(block.column(2)))
                text = codes.astype(np.uint8).tobytes().hex()
                code = [text[at : at + digits] for at in range(0, len(text), digits)]
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(code, pa.string()), pa.array(error, pa.int64())], ["id", "label", "code", "error"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in (id_column, label_column)]
    return rows.mapInArrow(run, f"id {kinds[0]}, label {kinds[1]}, code string, error bigint").withColumnRenamed("id", id_column)


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the sum of errors over equal labels. Null
    counts as one label."""
    key = F.struct("label")  # equal for two nulls
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).select(F.to_json(key).alias("_label"), "label_error")
    return join_small(coded.withColumn("_label", F.to_json(key)), totals, ["_label"]).drop("_label")
