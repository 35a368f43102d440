"""Drawing documents that resemble a target set, by importance resampling.

A document's features are its words and pairs of neighbouring words, hashed
into a fixed number of buckets. A bucket's *gain* says how much more often its
features occur in the target texts than in all documents. A document's weight
is the mean gain of its features. To each weight a random number from a Gumbel
distribution is added, made from the document's id; the documents with the
highest sums are a sample without replacement in proportion to the weights.

Weights are whole numbers (thousandths of a nat), so that a bucket's gain and a
document's score are the same however the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
import math
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.llm.count_table import gather_counts
from nogood.llm.ngram_table import NgramTable, joined_words
from nogood.llm.stored import stored

BUCKETS = 10_000
_AT_ONCE = 1 << 16  # words whose features are looked up together
_SCALE = 1000

# Words are runs of digits, letters and characters outside ASCII.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[ord("0") : ord("9") + 1] = _BETWEEN[ord("a") : ord("z") + 1] = _BETWEEN[128:] = False
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, NgramTable, np.ndarray]]:
    """For runs of words: the text of each word, the text of each feature, the
    table of features, and the bucket of each of its slots."""
    data, offsets = W.text_bytes(column)
    data = _SMALL[data]
    found = W.words_of_bytes(data, offsets, _BETWEEN)
    text = found.text_of_word()
    for at in range(0, len(text), _AT_ONCE):
        # The next run's first word ends this one's last pair.
        own = slice(at, at + _AT_ONCE + 1)
        joined, begin = joined_words(data, found.start[own], found.end[own])
        size, of = found.end[own] - found.start[own], text[own]
        pair = np.flatnonzero(of[1:] == of[:-1])
        n = min(len(of), _AT_ONCE)
        start = np.concatenate([begin[:n], begin[pair]])
        table = NgramTable.of(joined, start, np.concatenate([size[:n], begin[pair + 1] + size[pair + 1] - begin[pair]]))
        yield of[:n], np.concatenate([of[:n], of[pair]]), table, np.array([crc32(g) % buckets for g in table.ngrams()], dtype=np.int64)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batch: pa.RecordBatch, seen: np.ndarray) -> None:
        for part in W.slices(batch, text_column, W.SLICE_BYTES * 4):
            for _, _, table, bucket in _features(part.column(0), buckets):
                np.add.at(seen, bucket, table.count)

    return gather_counts(texts.select(text_column), buckets, count)


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket from its counts in all documents and in the target,
    each with one feature more in every bucket."""
    n, m = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(_SCALE * math.log((t + 1.0) * n / ((s + 1.0) * m))) for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def gumbel(name: str, seed: int) -> int:
    """A number from the standard Gumbel distribution, the same for each name."""
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-_SCALE * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", W.SLICE_BYTES * 4):
                n_words, n_features, total = np.zeros((3, len(part)), dtype=np.int64)
                for of_word, of, table, bucket in _features(part.column(2), len(gains)):
                    n_words += np.bincount(of_word, minlength=len(part))
                    n_features += np.bincount(of, minlength=len(part))
                    # Whole numbers below 2**53 are exact as doubles.
                    total += np.bincount(of, gains[bucket][table.slot], minlength=len(part)).astype(np.int64)
                weight = total // np.maximum(n_features, 1)
                noise = np.array([gumbel(name, seed) for name in part.column(1).to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_features, weight, weight + noise))], names)

    names = ["id", "n_words", "n_features", "weight", "score"]
    return rows.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint, score bigint")


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    ``target`` holds texts to resemble, in a column of the same name. One row per
    input row: the id column, ``n_features``, ``weight``, ``score`` and ``rank``
    (1 for the highest score drawn; null if not drawn). Equal scores are ranked
    by id. Null and empty texts have no features and weight 0; repeated rows are
    drawn and ranked each on its own. Without target texts every bucket counts
    as seen once there.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    scored = stored(weigh_documents(docs, gains, seed, id_column, text_column), "document-scores")
    wanted = F.col("n_words") >= least_words
    # Scores are whole numbers within some ten thousands, so this table is small.
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    per_score = stored(scored.where(wanted).groupBy("score").agg(F.count("*").alias("n")).select("score", "n", above.alias("above")), "score-counts")
    drawn = (per_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    placed = scored.join(F.broadcast(per_score.where(F.col("above") < drawn).select("score", "above")), "score", "left")
    near = wanted & F.col("above").isNotNull()
    # Few documents share a score: the random part alone spreads them.
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = placed.where(near).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(~near).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
