"""Vector codes against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from nogood.llm import queries, vector_codes
from nogood.llm.stored import stored


def plain(rows, parts, size, rounds):
    """Codes, errors and codebooks of ``(id, vector)`` rows."""
    numbers = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    first = [cut(numbers[i]) for i in sorted(numbers)[:size]]
    books = [[v[p] for v in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min(range(len(book)), key=lambda i: (apart(part, book[i]), i))
    for _ in range(rounds):
        for p, book in enumerate(books):
            of = {}
            for v in numbers.values():
                of.setdefault(near(cut(v)[p], book), []).append(cut(v)[p])
            books[p] = [[sum(c) // len(of[i]) for c in zip(*of[i])] if i in of else e for i, e in enumerate(book)]
    codes = {i: [near(x, b) for x, b in zip(cut(v), books)] for i, v in numbers.items()}
    errors = {i: sum(apart(x, b[k]) for x, b, k in zip(cut(numbers[i]), books, c)) for i, c in codes.items()}
    return {i: "".join(f"{k:02x}" for k in c) for i, c in codes.items()}, errors, books


def test_query_equals_plain_version(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(i * 3, [rnd.choice([-0.5, 0.0, 0.1, 0.25]) + rnd.random() / 9 for _ in range(48)], rnd.choice([None, 1, 2]), "x") for i in range(150)]
    rows[7] = (21, rows[8][1], 1, "x")  # two equal vectors
    odd = [(500, None, 1, "x"), (501, [0.1] * 47 + [None], 1, "x"), (502, [float("nan")] * 48, None, "x"), (503, [float("inf")] * 48, 2, "x")]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, code string").repartition(3).write.parquet(path)
    codes, errors, books = plain([r[:2] for r in rows], 16, 64, 2)
    total = {k: sum(errors[r[0]] for r in rows if r[2] == k) for k in (None, 1, 2)}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = queries.compress_embeddings(spark, str(tmp_path)).collect()
    assert sorted(found) == sorted((r[0], codes[r[0]], errors[r[0]], total[r[2]], digest) for r in rows)


def test_nearest_entries_of_any_width():
    numbers = np.random.default_rng(3)
    for width in (1, 2, 3, 5, 8):
        parts, entries = numbers.integers(-6, 7, (300, width)), numbers.integers(-6, 7, (20, width))
        apart = np.square(parts[:, None] - entries).sum(axis=2)
        entry, error = vector_codes.nearest_entries(parts, entries)
        assert entry.tolist() == apart.argmin(axis=1).tolist() and error.tolist() == apart.min(axis=1).tolist()


def test_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    for rows in ([], [(1, [], 1)], [(1, [1.0], 1), (1, [1.0], 1), (None, [1.0, 2.0, 1e300], None)]):
        vectors = spark.createDataFrame(rows, schema)
        books = vector_codes.train_codebooks(vectors, parts=2, size=2, rounds=1)
        coded = vector_codes.with_label_errors(stored(vector_codes.encode_vectors(vectors, books), "codes"))
        assert coded.count() == len(rows)
