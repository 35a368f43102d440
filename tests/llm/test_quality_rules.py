from __future__ import annotations

import re
from math import comb

from pyspark.sql import functions as F

from nogood.llm import quality_rules as Q
from sample import documents, rows, words


def plain_counts(text):
    found = words(text)
    starts: dict = {}
    for i in range(len(found) - 4):
        starts.setdefault(tuple(found[i : i + 5]), []).append(i)
    covered = {i + k for at in starts.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    texts = {r[0]: r[1] for r in rows()}
    found = Q.measure(documents(spark)).collect()
    assert len(found) == len(rows())
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300), (3, 400), (10, 1000), (20, 1500), (0, 1), (5, 20)]
    frame = spark.createDataFrame(cases, "k int, n int")
    for r in frame.withColumn("p", Q.binomial_at_most(F.col("k"), F.col("n"), 0.02)).collect():
        exact = sum(comb(r.n, j) * 0.02**j * 0.98 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == 1 if r.k >= 0.02 * r.n else abs(r.p - exact) < 1e-9


def test_cutoffs_keep_the_promised_share(spark):
    # Good rows have low levels, bad ones high; one good row in 200 is high, too.
    data = [(0, True, 30 if i % 200 == 0 else i % 5, 0, 0) for i in range(3000)] + [(0, False, 20, 0, 0)] * 100
    data += [(1, True, 0, 0, 0)] * 20 + [(1, False, 30, 30, 30)] * 20  # too few for a guarantee
    levels = spark.createDataFrame(data, "stratum int, good boolean, symbols int, capitals int, repeated_lines int")
    found = {r.stratum: r for r in Q.learn_cutoffs(levels, risk=0.05, error=0.1).collect()}
    assert 4 <= found[0].symbols_limit < 20 and found[0].capitals_limit is None and 1 not in found


def test_few_labels_leave_the_base_rules(spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1)], "doc_id bigint, quality int")
    for given in (labels, labels.where("doc_id < 0")):
        found = Q.apply_quality_rules(documents(spark), given).collect()
        assert len(found) == len(rows()) and all(r.kept != r.base_failed for r in found)
        assert {13, 14, 15, 16, 17} <= {r.doc_id for r in found if r.base_failed}
    assert Q.apply_quality_rules(documents(spark).where("doc_id < 0"), labels).count() == 0
