"""Missing and repeated ids, repeated rows and clashing column names, in the
operators that return documents."""

from __future__ import annotations

import random

from nogood.llm import language, lines, mixing, simhash
from sample import sentence

SCHEMA = "doc_id bigint, text string, source string, lang string, row string, first int, gone string, mixed_at int, n int, least int"
RND = random.Random(12)
A, B, C, D = ("\n".join(sentence(RND, "en", 30) for _ in range(3)) for _ in range(4))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "s", None, "r", 1, "g", 2, 3, 4) for i, text in rows], SCHEMA).repartition(3)


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_one_row_of_repeated_rows_and_both_texts_of_one_id(spark):
    docs = table(spark, [(1, A), (1, A), (1, A), (2, A), (3, B), (3, C), (None, C), (None, D), (None, D), (4, None), (5, "")])
    found = simhash.one_of_each_group(docs)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, A), (3, B), (3, C), (None, D), (4, None)], key=str)


def test_lines_go_from_their_own_row_only(spark):
    first, last = C.split("\n")[0], D.split("\n")[-1]
    docs = table(spark, [(1, A), (2, B), (2, A.split("\n")[0] + "\n" + first), (None, last), (None, A), (3, None), (4, " ")])
    found = lines.without_repeated_lines(docs)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, A), (2, B), (2, first), (None, last), (3, None), (4, " ")], key=str)


def test_mix_tells_rows_of_one_id_apart(spark):
    docs = table(spark, [(1, A), (1, B), (1, B), (None, C), (2, None)])
    found = mixing.mixed_documents(docs, [((0.0, 1.0), (1.0, 1.0))], max_repeats=1)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, A), (1, B), (1, B), (None, C), (2, None)], key=str)


def test_corpus_without_languages_keeps_its_texts(spark):
    docs = table(spark, [(1, A), (None, B), (None, "12 34"), (2, None), (3, "")])
    found = language.in_known_language(docs, language.learn(docs), 0.5)
    assert found.columns == docs.columns and kept(found) == sorted([(1, A), (None, B)], key=str)
    assert language.in_known_language(docs.where("doc_id < 0"), None, 0.5).count() == 0
