"""Removing passages that stand more than once in a corpus.

A window is a run of ``length`` consecutive words of one text. Each word is
removed that lies in a window whose words also start anywhere else. Windows
grow level by level: first those of half the length are counted, and only
where these repeat are windows of the full length looked at.

At half the length not every window is needed. Each full window names the one
of smallest hash among those that it holds; equal windows name equal ones, so
a full window can only repeat if the window that it names does. Which ones do
is kept in a bit table of fixed size; what it lets through wrongly ends at the
full length, where counts are exact. Equal texts are searched once.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W
from nogood.llm.bit_table import BitTable
from nogood.llm.stored import stored

TABLE_BITS = 1 << 27


def _named(found: W.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all full windows, the start of the half window that each
    names, and the hashes of half windows by their start."""
    h, half = W.word_hashes(found), (length + 1) // 2
    full = W.windows(found, length)
    if not len(full):
        return full, full, h
    starts = np.arange(len(h) - half + 1)
    halves = W.span_hashes(h, starts, starts + half)
    held = np.lib.stride_tricks.sliding_window_view(halves, length - half + 1)
    return full, full + held.argmin(axis=1)[full], halves


def _repeated_halves(docs: DataFrame, length: int) -> BitTable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                _, named, halves = _named(W.split_words(part.column(0)), length)
                yield pa.RecordBatch.from_arrays([pa.array(halves[np.unique(named)].view(np.int64))], ["key"])

    keys = docs.select("text").mapInArrow(run, "key bigint").groupBy("key").count().where("count > 1").select("key")
    return BitTable.of(keys, TABLE_BITS)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def repeated_passages(docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is removed from every text, and what is left.

    One row per input row: the id column, ``n_words``, ``n_removed``,
    ``kept_sha256`` (SHA-256 of the kept words joined by one space) and
    ``removed``, the removed runs of words as (``start``, ``end``) counted from
    0, the end not included. Windows are judged on the texts as given. A null
    text has no words; a text shorter than a window keeps all of its own.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spark = docs.sparkSession
    halves = spark.sparkContext.broadcast(_repeated_halves(docs, length))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts in which no window can repeat are finished here."""
        for batch in batches:
            for part in W.slices(batch, "text"):
                found = W.split_words(part.column(1))
                full, named, hashes = _named(found, length)
                at = full[halves.value.holds(hashes[named].view(np.int64))]
                open_ = np.zeros(len(part), dtype=bool)
                open_[np.searchsorted(found.first, at, side="right") - 1] = True
                texts = part.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(found.counts.astype(np.int64)),
                        pa.array([None if o else _digest((t or "").encode().split()) for t, o in zip(texts, open_)], pa.string()),
                        pa.array([t if o else None for t, o in zip(texts, open_)], pa.string()),
                    ],
                    ["id", "n_words", "whole", "text"],
                )

    searched = docs.mapInArrow(search, f"id {kind}, n_words bigint, whole string, text string")
    searched = stored(searched.withColumn("key", F.when(F.col("text").isNotNull(), F.xxhash64("text"))), "searched-texts")
    texts = stored(searched.where("key is not null").groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "open-texts")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                found = W.split_words(part.column(1))
                full, named, hashes = _named(found, length)
                at = full[halves.value.holds(hashes[named].view(np.int64))]
                text = np.searchsorted(found.first, at, side="right") - 1
                full_hash = W.span_hashes(W.word_hashes(found), at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full_hash.view(np.int64)),
                        part.column(0).take(pa.array(text)),
                        pa.array((at - found.first[text]).astype(np.int32)),
                        part.column(2).take(pa.array(text)),
                    ],
                    ["window", "key", "start", "copies"],
                )

    rows = texts.select("key", "text", "copies").mapInArrow(windows, "window bigint, key bigint, start int, copies bigint")
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    starts = rows.select("window", "key", "start").join(repeated, "window").groupBy("key").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, at in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                at = at.values.to_numpy() if at.is_valid else np.zeros(0, np.int32)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + length, -1)
                gone = np.append(np.cumsum(edge[:-1]) > 0, False)
                turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                runs = list(zip(turns[::2], turns[1::2]))
                out.append((int(gone.sum()), _digest([w for w, g in zip(words, gone.tolist()) if not g]), [{"start": a, "end": b} for a, b in runs]))
            n, kept, removed = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(kept, pa.string()), pa.array(removed, runs_type)], ["key", "n", "kept", "removed"])

    runs_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    done = texts.join(starts, "key", "left").select("key", "text", "starts")
    done = stored(done.mapInArrow(cut, "key bigint, n bigint, kept string, removed array<struct<start:int,end:int>>"), "cut-texts")
    return searched.select("id", "n_words", "whole", "key").join(done, "key", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
        F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"),
    )
