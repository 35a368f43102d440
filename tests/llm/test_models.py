"""Language, quality and cross-entropy models, by accuracy on rows kept back."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from nogood.llm import cross_entropy, discriminant, language
from sample import LETTERS, documents, rows, sentence


def test_language_of_held_out_texts(spark):
    rnd = random.Random(5)
    texts = [(i, sentence(rnd, lang, 40), lang) for i, lang in enumerate(list(LETTERS) * 80)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language.learn(docs.where("doc_id >= 60"))
    found = {r.doc_id: r for r in language.predict(docs.where("doc_id < 60"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in texts[:60]) >= 57
    assert (model.weights == 0).mean() > 0.5  # the penalty leaves most weights out
    odd = {r.doc_id: r for r in language.predict(documents(spark), model).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0.0) for i in (14, 15, 16)) and odd[18].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_language_without_labels(spark):
    docs = documents(spark).where("lang is null")
    assert language.learn(docs) is None
    assert [r.lang_pred for r in language.predict(docs, None).collect()] == ["und"]
    assert language.predict(docs.where("doc_id < 0"), None).count() == 0


def junk(rnd: random.Random, n: int) -> str:
    return " ".join(w.upper() + "!!" for w in sentence(rnd, "en", n).split())


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(6)
    texts = [(i, sentence(rnd, "en", rnd.randint(5, 200)) if i % 3 else junk(rnd, rnd.randint(5, 200))) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None), (301, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100, 300)] + [(5, None)], "doc_id bigint, quality int")
    score = {r.doc_id: r.score for r in discriminant.score_quality(docs, labels).collect()}
    assert len(score) == 302 and all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= 0.5) == (i % 3 > 0) for i in range(100)) >= 97
    one_class = discriminant.score_quality(documents(spark), labels.where("quality = 1"))
    assert {r.score for r in one_class.collect()} == {0.5} and one_class.count() == len(rows())


def test_discriminant_equals_the_normal_densities():
    rng = np.random.default_rng(0)
    x = [rng.normal(size=(500, 3)) * s + m for s, m in ((1.0, 0.0), (0.5, 1.0))]
    model = discriminant.fit({c: (len(v), v.sum(axis=0), v.T @ v) for c, v in enumerate(x)})
    for mean, factor, log_det in zip(model.means, model.factors, model.log_dets):
        covariance = np.linalg.inv(factor.T @ factor)
        d = np.array([0.3, -0.2, 0.9]) - mean
        assert ((factor @ d) ** 2).sum() == pytest.approx(d @ np.linalg.solve(covariance, d))
        assert log_det == pytest.approx(-0.5 * np.linalg.slogdet(covariance)[1])


def test_target_like_texts_score_lower(spark):
    rnd = random.Random(7)
    spoken = [sentence(rnd, "en", 1) for _ in range(60)], [sentence(rnd, "en", 1) for _ in range(60)]
    texts = [(i, " ".join(rnd.choice(spoken[i % 2]) for _ in range(80))) for i in range(200)]
    docs = spark.createDataFrame([*texts, (200, None)], "doc_id bigint, text string")
    target = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id bigint")
    found = {r.doc_id: r for r in cross_entropy.score_documents(docs, target).collect()}
    assert max(found[i].score for i in range(100, 200, 2)) < min(found[i].score for i in range(101, 200, 2))
    assert found[200].score is None and found[3].score == pytest.approx(found[3].target_loss - found[3].background_loss)
    assert all(r.score is None for r in cross_entropy.score_documents(docs, target.where("doc_id < 0")).collect())
    assert cross_entropy.score_documents(documents(spark), target).count() == len(rows())


def test_losses_equal_plain_counts_of_many_words(spark):
    # Made-up words; some 400,000 different words and pairs.
    rnd = random.Random(8)
    texts = [(i, " ".join(f"w{int(rnd.paretovariate(0.3)) % 900_000}" for _ in range(6000))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    target = spark.createDataFrame([(i,) for i in range(0, 200, 3)], "doc_id bigint")
    half = {r.doc_id: r.half for r in docs.selectExpr("doc_id", "pmod(xxhash64('half', text), 2) as half").collect()}
    seen, vocabulary = {(h, m): Counter() for h in (0, 1) for m in (False, True)}, {""}
    for i, text in texts:
        found = text.split()
        vocabulary.update(found)
        seen[half[i], i % 3 == 0].update(["", *found, *zip(["", *found], found)])
    assert len(set().union(*seen.values())) > 400_000
    size = {k: sum(n for w, n in c.items() if isinstance(w, str)) for k, c in seen.items()}
    found = {r.doc_id: r for r in cross_entropy.score_documents(docs, target).collect()}
    for i, text in texts[:20]:
        words, other = text.split(), 1 - half[i]
        for wanted, loss in ((True, found[i].target_loss), (False, found[i].background_loss)):
            count, scale = seen[other, wanted], size[other, True] / size[other, wanted]
            alone = lambda w: (count[w] * scale + 0.5) / (size[other, True] + 0.5 * len(vocabulary))
            chance = [(count[b, w] * scale + 20 * alone(w)) / (count[b] * scale + 20) for b, w in zip(["", *words], words)]
            assert loss == pytest.approx(-sum(map(math.log, chance)) / len(words))
