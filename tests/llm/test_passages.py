from __future__ import annotations

import hashlib
from collections import Counter

from nogood.llm import passages
from sample import documents, rows, words


def test_removed_words_equal_brute_force(spark):
    length = 35
    texts = [(r[0], words(r[1])) for r in rows()]
    seen = Counter(tuple(w[i : i + length]) for _, w in texts for i in range(len(w) - length + 1))
    expected = {}
    for doc, w in texts:
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        kept = hashlib.sha256(" ".join(x for x, g in zip(w, gone) if not g).encode()).hexdigest()
        expected[doc] = (len(w), sum(gone), kept)
    found = passages.repeated_passages(documents(spark), length).collect()
    assert len(found) == len(rows())
    for r in found:
        assert (r.n_words, r.n_removed, r.kept_sha256) == expected[r.doc_id]
        assert sum(x.end - x.start for x in r.removed) == r.n_removed
    assert expected[10][1] == 60 and expected[13][1] == 80


def test_empty_table(spark):
    assert passages.repeated_passages(documents(spark).where("doc_id < 0")).count() == 0
