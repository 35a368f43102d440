"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash

from nogood.llm import importance
from nogood.llm.ngram_table import NgramTable, hash_spans
from sample import documents, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(found), found + [f"{a} {b}" for a, b in zip(found, found[1:])]


def expected(docs, target, percent):
    bucket = lambda f: crc32(f.encode()) % 10000
    seen = [Counter(bucket(f) for t in texts for f in features(t)[1]) for texts in ([t for _, t in docs], target)]
    total = [sum(c.values()) for c in seen]
    gain = lambda b: math.floor(1000 * math.log((seen[1][b] + 1) * (total[0] + 10000) / ((seen[0][b] + 1) * (total[1] + 10000))))
    out, scores = [], []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score))
        if n >= 20:
            scores.append((-score, doc_id))
    drawn = sorted(scores)[: percent * len(scores) // 100]
    return sorted(out), sorted(drawn)


def test_draw_equals_plain_version(spark):
    target = [r[1] for r in rows()[20:30]] + [None, ""]
    found = importance.draw_documents(documents(spark), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    out, drawn = expected([(r[0], r[1]) for r in rows()], target, 25)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in found) == out
    ranked = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(-r.score, r.doc_id) for r in ranked] == drawn


def test_empty_tables_and_missing_ids(spark):
    none = documents(spark, lambda r: False)
    assert importance.draw_documents(none, none).count() == 0
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20)], "doc_id bigint, text string")
    found = importance.draw_documents(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2]


def test_table_tells_ngrams_of_equal_hash_apart(monkeypatch):
    data = np.frombuffer(b"ab ab cd ab cde " + bytes(8), np.uint8).copy()
    start, size = np.array([0, 3, 6, 9, 12, 0]), np.array([2, 2, 2, 2, 3, 5])
    spans = [data[a : a + n].tobytes() for a, n in zip(start, size)]
    assert hash_spans(data, start, size).tolist() == [xxhash.xxh64_intdigest(s) for s in spans]
    monkeypatch.setattr("nogood.llm.ngram_table.hash_spans", lambda data, start, size: np.full(len(start), 5, np.uint64))
    table = NgramTable.of(data, start, size)
    assert [table.ngrams()[i] for i in table.slot] == spans
    assert dict(zip(table.ngrams(), table.count.tolist())) == Counter(spans)


def test_hash_of_long_spans():
    data = np.random.default_rng(1).integers(0, 256, 4000, dtype=np.uint8)
    start, size = np.arange(100), np.arange(1, 101)
    assert hash_spans(data, start, size).tolist() == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(start, size)]
