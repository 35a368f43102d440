"""Scoring documents by how much better a target model predicts them.

Two bigram models, one of target documents and one of all others, share one
vocabulary, one smoothing and, by scaling the counts, one size. A document's
score is the mean over its words of the loss under the target model less the
loss under the background model; the lower, the closer to the target.

Documents are split into two halves by a hash of their text, and each half is
scored by models of the other one, so that no document is scored by what it
taught.

Every word and every pair of words has a count of its own, under a 64-bit hash.
Documents are dealt to *parts* of one half each, and hashes to *ranges*. A part
sends each range the hashes it holds, once each, with their counts; the range
adds them up and answers with the other half's counts in the same order. So a
common word costs a range no more than one entry for each part, and no task
holds more than a part or a range, however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.operators.joins import join_small

PART_BYTES = 1 << 23  # of text in a part, and behind a range
LEAST_PARTS = 64
SMOOTHING = 20.0
_KIND = np.uint64(1)  # lowest bit of a hash: 0 for a word, 1 for a pair


def _hashes(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of every text; hashes of every word, of the word before
    it (0 for the start of a text) and of both."""
    counts, words, befores = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for batch in texts.select(["text"]).to_batches():
        for part in W.slices(batch, "text"):
            found = W.split_words(part.column(0))
            h = W.word_hashes(found) & ~_KIND
            before = np.zeros_like(h)
            before[1:] = h[:-1]
            before[found.first[:-1][found.counts > 0]] = 0
            counts.append(found.counts)
            words.append(h)
            befores.append(before)
    word, before = np.concatenate(words), np.concatenate(befores)
    return np.concatenate(counts), word, before, W.mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | _KIND


def _losses(pair: np.ndarray, word: np.ndarray, before: np.ndarray, scale: float, total: float, vocabulary: int) -> np.ndarray:
    alone = (word * scale + 0.5) / (total + 0.5 * vocabulary)
    return -np.log((pair * scale + SMOOTHING * alone) / (before * scale + SMOOTHING))


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: high bytes are mostly
    zero, and long runs of them take next to no room in a shuffle."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    planes = (np.frombuffer(v.as_buffer(), dtype=np.uint8).reshape(8, -1) for v in column)
    return [np.ascontiguousarray(p.T).view(dtype).ravel() for p in planes]


def score_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Losses and score of every document.

    ``target`` holds the ids of the target documents. One row per input row:
    the id column, ``n_words``, ``target_loss`` and ``background_loss`` (nats a
    word) and ``score``, their difference. The last three are null for a text
    without words, and if there is no target or no other document to learn from.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_PARTS, size // PART_BYTES)
    marked = join_small(docs, target.select(F.col(id_column).alias("id"), F.lit(1).alias("wanted")).distinct(), ["id"], "left")
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, ranges // 2))) * 2 + half
    parts = marked.select("id", "text", F.coalesce("wanted", F.lit(0)).alias("wanted"), part.alias("part"))

    def count(texts: pa.Table) -> pa.Table:
        n, word, _, pair = _hashes(texts)
        wanted = texts["wanted"].to_numpy().astype(bool)
        of_word = np.repeat(wanted, n)
        keys, at = np.unique(np.concatenate([np.zeros(np.count_nonzero(n), np.uint64), word, pair]), return_inverse=True)
        own = np.concatenate([wanted[n > 0], of_word, of_word])
        seen = np.stack([np.bincount(at[own == m], minlength=len(keys)) for m in (False, True)]).astype(np.int64)
        # Every range hears from every part, as its totals must reach them all.
        cuts = np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=np.uint64)
        edges = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
        return pa.table({
            "part": pa.array(np.full(ranges, texts["part"][0].as_py())),
            "range": pa.array(np.arange(ranges)),
            "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(edges, edges[1:])], pa.binary()),
            "seen": pa.array([_pack(seen[:, a:b].ravel()) for a, b in zip(edges, edges[1:])], pa.binary()),
        })

    def add(sent: pa.Table) -> pa.Table:
        half, keys = sent["part"].to_numpy() % 2, [np.cumsum(steps, dtype=np.uint64) for steps in _unpack(sent["keys"], np.uint64)]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros((2, 2, len(found)), dtype=np.int64)  # half, model, key
        edges = np.cumsum([0, *map(len, keys)])
        places = [at[a:b] for a, b in zip(edges, edges[1:])]
        for h, place, seen in zip(half, places, _unpack(sent["seen"], np.int64)):
            total[h][:, place] += seen.reshape(2, -1)
        words = found & _KIND == 0
        sizes = total[:, :, words].sum(axis=2)
        return pa.table({
            "part": sent["part"],
            "range": sent["range"],
            "vocabulary": pa.array(np.full(len(half), np.count_nonzero(words))),
            "background": pa.array(sizes[1 - half, 0]),
            "target": pa.array(sizes[1 - half, 1]),
            "seen": pa.array([_pack(total[1 - h][:, place].ravel()) for h, place in zip(half, places)], pa.binary()),
        })

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        n, word, before, pair = _hashes(texts)
        answers = answers.sort_by("range")
        vocabulary, background, wanted = (int(answers[c].to_numpy().sum()) for c in ("vocabulary", "background", "target"))
        means = np.full((2, len(n)), np.nan)
        if background and wanted and len(word):
            seen = np.concatenate([s.reshape(2, -1) for s in _unpack(answers["seen"], np.int64)], axis=1)
            keys = np.unique(np.concatenate([np.zeros(1, np.uint64), word, pair]))
            places = [np.searchsorted(keys, k) for k in (pair, word, before)]
            text, rows = np.repeat(np.arange(len(n)), n), n > 0
            for m, scale in ((0, wanted / background), (1, 1.0)):
                loss = _losses(*(seen[m][p] for p in places), scale, wanted, vocabulary)
                means[m, rows] = np.bincount(text, loss, minlength=len(n))[rows] / n[rows]
        losses = (pa.array(x, from_pandas=True) for x in (means[1], means[0], means[1] - means[0]))
        return pa.table([texts["id"], pa.array(n), *losses], ["id", "n_words", "target_loss", "background_loss", "score"])

    sent = parts.groupBy("part").applyInArrow(count, "part bigint, range bigint, keys binary, seen binary")
    answers = sent.groupBy("range").applyInArrow(add, "part bigint, range bigint, vocabulary bigint, background bigint, target bigint, seen binary")
    out = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, f"id {kind}, n_words bigint, target_loss double, background_loss double, score double"
    )
    return out.withColumnRenamed("id", id_column)
