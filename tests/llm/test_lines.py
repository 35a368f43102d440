from __future__ import annotations

import random

from nogood.llm import lines
from sample import documents, rows, sentence, words


def check(found: dict, texts: list[tuple]) -> int:
    """A line is removed if and only if it matches an earlier one, removed or not."""
    seen, removed = [], 0
    for doc, text in texts:
        for i, line in enumerate((text or "").split("\n")):
            own = set(words(line))
            if not own:
                assert i not in found[doc]
                continue
            gone = i in found[doc]
            assert gone == any(9 * len(own & other) >= 4 * (len(own) + len(other)) for other in seen)
            seen.append(own)
            removed += gone
    return removed


def test_removed_lines_match_earlier_ones(spark):
    texts = sorted({r[0]: r[1] for r in rows()}.items())
    found = {r.doc_id: set(r.repeated_lines) for r in lines.count_repeated_lines(documents(spark)).collect()}
    assert set(found) == {d for d, _ in texts}
    assert check(found, texts) >= 8
    kept = lines.without_repeated_lines(documents(spark))
    assert kept.columns == documents(spark).columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert 5 not in left and left[14] is None and left[0] == texts[0][1]


def test_many_variants_of_one_line(spark):
    rnd = random.Random(4)
    base = sentence(rnd, "en", 30).split()
    texts = []
    for i in range(200):
        line = list(base)
        for _ in range(rnd.randint(0, 5)):
            line[rnd.randrange(30)] = sentence(rnd, "en", 1)
        texts.append((i, " ".join(line) + "\n" + sentence(rnd, "en", rnd.randint(1, 6))))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.doc_id: set(r.repeated_lines) for r in lines.count_repeated_lines(docs).collect()}
    assert check(found, texts) > 100


def test_chains_of_variants(spark):
    """The third line of a chain matches the second one only, which goes itself."""
    rnd = random.Random(9)
    texts = []
    for i in range(0, 120, 3):
        line = [f"{w}{i}x{k}" for k, w in enumerate(sentence(rnd, "en", 30).split())]
        for k in range(3):
            line[3 * k : 3 * k + 3] = [f"new{i}x{k}x{n}" for n in range(3)]
            texts.append((i + k, " ".join(line)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.doc_id: set(r.repeated_lines) for r in lines.count_repeated_lines(docs).collect()}
    assert check(found, texts) == 80


def test_empty_table(spark):
    assert lines.count_repeated_lines(documents(spark).where("doc_id < 0")).count() == 0


def test_short_lines_of_few_words(spark):
    """Many short lines of the same few words, each a set of its own."""
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(14)]
    texts = [(i, "\n".join(" ".join(rnd.sample(vocabulary, rnd.randint(1, 10))) for _ in range(5))) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.doc_id: set(r.repeated_lines) for r in lines.count_repeated_lines(docs).collect()}
    assert check(found, texts) > 50
    assert lines.short_size(0.8) == 8
