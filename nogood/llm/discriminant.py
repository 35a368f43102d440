"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics on log or root scales. Good and bad
documents are each described by a normal distribution whose covariance is
shrunk towards the common one and towards a sphere, and a text is scored by
the difference of the two log densities. The distributions come from sums over
all labelled rows; nothing is sampled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.llm.stored import stored

SHRINK_TO_COMMON, SHRINK_TO_SPHERE = 0.1, 0.01
STATISTICS = (
    "words", "word length", "word length spread", "distinct words", "words like the one before",
    "capitals", "digits", "symbols", "sentence marks", "other marks", "lines", "distinct lines",
)
_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>@^_~=+\\{}[]",
    "sentence marks": b".,",
    "other marks": b"!?;:\"'()/-",
}


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return np.diff(total[edges])


def _distinct(group: np.ndarray, codes: np.ndarray, groups: int) -> np.ndarray:
    """Number of distinct codes of each group."""
    pairs = np.unique(group.astype(np.uint64) << np.uint64(40) | codes >> np.uint64(24))
    return np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=groups)


def statistics(column: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of every text, one row a text. A null or empty text has zeros."""
    data, offsets = W.text_bytes(column)
    found = W.words_of_bytes(data, offsets)
    n, text, h = found.counts, found.text_of_word(), W.word_hashes(found)
    some, length = np.maximum(n, 1), (found.end - found.start).astype(float)
    mean = _sums(length, found.first) / some
    spread = np.sqrt(np.maximum(_sums(length**2, found.first) / some - mean**2, 0))
    again = np.zeros(len(h))
    again[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    breaks = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    owner = np.searchsorted(offsets, breaks[:-1], side="right") - 1
    line_hash = W.span_hashes(data.astype(np.uint64) + np.uint64(1), breaks[:-1], breaks[1:])
    lines = np.bincount(owner, minlength=len(column))
    kinds = []
    for chars in _KINDS.values():
        table = np.zeros(256)
        table[list(chars)] = 1
        kinds.append(np.sqrt(_sums(table[data], offsets) / some))
    return np.column_stack([
        np.log1p(n), np.log1p(mean), np.log1p(spread), _distinct(text, h, len(column)) / some, np.sqrt(_sums(again, found.first) / some),
        *kinds, np.log1p(lines), _distinct(owner, line_hash, len(column)) / np.maximum(lines, 1),
    ])


@dataclass
class Model:
    """Per class the mean, the inverse Cholesky factor and the log of its
    determinant, and the log odds of a good document."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_dets: list[float]
    log_odds: float

    def score(self, x: np.ndarray) -> np.ndarray:
        density = [d - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -30, 30)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> Model | None:
    """From each class's count, sum and sum of outer products; None unless
    both classes have rows."""
    if len(moments) < 2:
        return None
    means = [s / n for n, s, _ in (moments[0], moments[1])]
    covariances = [moments[c][2] / moments[c][0] - np.outer(means[c], means[c]) for c in (0, 1)]
    n = [moments[c][0] for c in (0, 1)]
    common = (n[0] * covariances[0] + n[1] * covariances[1]) / sum(n)
    factors, log_dets = [], []
    for c in covariances:
        c = (1 - SHRINK_TO_COMMON) * c + SHRINK_TO_COMMON * common
        c = (1 - SHRINK_TO_SPHERE) * c + SHRINK_TO_SPHERE * (np.trace(common) / len(c) + 1e-9) * np.eye(len(c))
        factor = np.linalg.inv(np.linalg.cholesky(c))
        factors.append(factor)
        log_dets.append(float(np.log(np.diag(factor)).sum()))
    return Model(means, factors, log_dets, float(np.log(n[1] / n[0])))


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    d = len(STATISTICS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for b in batches:
            x, y = b.column(1).flatten().to_numpy().reshape(-1, d), b.column(0).to_numpy()
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        c, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(at), pa.array(total[c, at])], ["quality", "at", "total"])

    # One number a class and moment.
    sums = rows.select(F.col("quality").cast("int"), "x").mapInArrow(add, "quality bigint, at bigint, total double")
    out = np.zeros((2, 1 + d + d * d))
    for r in sums.groupBy("quality", "at").agg(F.sum("total").alias("total")).collect():
        out[r["quality"], r["at"]] = r["total"]
    return {c: (m[0], m[1 : d + 1], m[d + 1 :].reshape(d, d)) for c, m in enumerate(out) if m[0]}


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher for better texts) of every row, beside its id.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad); other values
    are not used. If a class has no labelled row, every score is 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                x = statistics(part.column(1))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "x"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = stored(rows.mapInArrow(measure, f"id {kind}, x array<double>"), "text-statistics")
    labelled = labels.where("quality in (0, 1)").select(F.col(id_column).alias("id"), "quality").distinct()
    model = fit(_moments(measured.join(labelled, "id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy().reshape(len(b), -1)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(x) if model else np.full(len(b), 0.5))], ["id", "score"])

    return measured.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
