"""Golden values of the five-rule set, and the small fixtures of the library."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nogood.functions.bits import covers
from nogood.operators import frontier as fr
from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.plans.enumerate import enumerate_sets
from nogood.queries.text_jobs import word_counts
from nogood.sources.tables import RuleSources
from rulesets import FIVE_RULES, brute_force, clean_frame, sets_frame

FIVE = {1: (9, FIVE_RULES)}


@pytest.fixture(scope="module")
def five(spark):
    clean = clean_frame(spark, FIVE)
    return clean, R.masks(clean), sets_frame(spark, FIVE)


def test_masks(five):
    _, masks, _ = five
    got = {(r.pos, r.neg, r.top) for r in masks.collect()}
    assert got == {(256, 17, 9), (72, 128, 8), (289, 0, 9), (8, 384, 9), (1, 272, 9)}


def test_literal_sets_block_or_pass(spark, five):
    _, masks, _ = five
    recs = spark.createDataFrame([("blocked", 256, 17), ("passes", 1 | 16, 256)], "name string, rpos bigint, rneg bigint")
    hits = recs.crossJoin(masks).where(covers(F.col("rpos"), F.col("rneg"), F.col("pos"), F.col("neg")))
    assert {r.name for r in hits.collect()} == {"blocked"}


def test_state_of_next_feature(spark, five):
    _, masks, _ = five
    ids = [1, 0, 2, 16, 128, 136]
    frontier = spark.createDataFrame([(1, 8, i, 9) for i in ids], "problem_id bigint, level int, id bigint, n int")
    states = {r.id: r.state for r in fr.next_state(frontier, masks, 9).collect()}
    assert states == {1: 2, 0: 1, 2: 1, 16: 3, 128: 1, 136: 1}


def test_survivors_at_level_8(spark, five):
    _, masks, sets = five
    level8 = fr.drop_blocked(fr.seed(sets, 8), masks, upto_level=True)
    assert level8.count() == 224


@pytest.mark.parametrize("strategy", ["onepass", "lookahead"])
@pytest.mark.parametrize("seed_level", [0, 1, 6, 9, 12])
def test_solutions(spark, five, strategy, seed_level):
    _, masks, sets = five
    run = enumerate_sets(spark, masks, sets, strategy=strategy, seed_level=seed_level)
    ids = sorted(r.id for r in run.solutions().collect())
    assert len(ids) == 256
    assert ids[:6] == [0, 2, 4, 6, 16, 17]
    assert ids == brute_force(9, FIVE_RULES)


def test_scores_and_order(spark, five):
    clean, _, sets = five
    s = O.scores(clean, sets)
    got = {r.var: round(r.score, 6) for r in s.collect()}
    for var, want in {9: 1.852795, 1: 1.630403, 4: 1.40801, 6: 1.185618, 2: 0.963225}.items():
        assert got[var] == pytest.approx(want, abs=1e-6)
    order = [r.var for r in O.ranks(s).orderBy("rank").collect()]
    assert order == [9, 1, 4, 5, 8, 6, 7, 2, 3]


def test_unit_rule_scores_infinite(spark):
    sets = {1: (3, [[2], [1, 3]])}
    s = O.scores(clean_frame(spark, sets), sets_frame(spark, sets))
    got = {r.var: r.score for r in s.collect()}
    assert got[2] == float("inf")
    assert [r.var for r in O.ranks(s).orderBy("rank").collect()][0] == 2


def test_word_count_golden(spark):
    docs = spark.createDataFrame([("a b c d",), ("a c d e",), ("a d e f",)], "text string")
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {"a": 3, "b": 1, "c": 2, "d": 3, "e": 2, "f": 1}


def _sources(spark, semantics: str, lines, literal_rows=()):
    t0 = dt.datetime(2025, 12, 1)
    sets = spark.createDataFrame(
        [(1, "five-text", "text", "/rules/five.cnf", None, semantics, "a.b", t0),
         (2, "five-table", "table", None, 9, semantics, None, t0)],
        "problem_id bigint, name string, origin string, path string, n_vars int, semantics string, owner string, created_at timestamp",
    )
    text = spark.createDataFrame([("/rules/five.cnf", i + 1, v) for i, v in enumerate(lines)], "path string, line_no int, value string")
    lits = spark.createDataFrame([(2, rid, lit, t0) for rid, lit in literal_rows], "problem_id bigint, rule_id bigint, lit int, loaded_at timestamp")
    return RuleSources(sets, text, lits)


FIVE_TEXT = ["c five rules", "p cnf 9 5"] + [" ".join(map(str, r)) + " 0" for r in FIVE_RULES] + ["%", "0"]
FIVE_ROWS = [(100 + i, lit) for i, r in enumerate(FIVE_RULES) for lit in r]


def test_text_and_table_load_agree(spark):
    load = R.load_rules(_sources(spark, "forbid", FIVE_TEXT, FIVE_ROWS))
    got = {}
    for r in load.clean.collect():
        got.setdefault(r.problem_id, set()).add(tuple(r.lits))
    want = {tuple(sorted(set(r), key=lambda x: (abs(x), x))) for r in FIVE_RULES}
    assert got == {1: want, 2: want}
    assert load.bad_lines.count() == 0 and load.bad_literals.count() == 0


def test_cnf_semantics_complements_codes(spark):
    load = R.load_rules(_sources(spark, " CNF ", FIVE_TEXT))
    masks = R.masks(load.clean)
    run = enumerate_sets(spark, masks, R.mask_sets(load).where("problem_id = 1"))
    ids = sorted(r.id for r in run.solutions().collect())
    assert ids == sorted(511 - i for i in brute_force(9, FIVE_RULES))


def test_malformed_lines(spark):
    lines = [
        "p cnf 20 1",  # stale header: the last one counts
        "c any comment",
        "%",
        "",
        "0",
        "1 -2 3 0",
        "3 1 -2 1 0",
        "1 -1 2 0",
        "1 2 3",
        "1 2 0 3 4 0",
        "1 99 0",
        "5 0",
        "  4\t-6   0\r",
        "4\u00a0-6 0",  # a non-breaking space is not a separator
        "p cnf 9 7",
    ]
    load = R.load_rules(_sources(spark, "forbid", lines))
    bad = {r.value: r.reason for r in load.bad_lines.collect()}
    assert bad == {
        "1 2 3": "no_terminator",
        "1 2 0 3 4 0": "inner_zero",
        "1 99 0": "out_of_range",
        "4\u00a0-6 0": "not_integer",
    }
    clean = sorted(tuple(r.lits) for r in load.clean.where("problem_id = 1").collect())
    assert clean == sorted([(1, -2, 3), (5,), (4, -6)])
    n = {r.problem_id: r.n for r in load.sets.collect()}
    assert n[1] == 9


def test_raw_rule_files(spark, tmp_path):
    from nogood.sources.rule_text import headers, read_rule_files

    path = tmp_path / "five.cnf"
    path.write_text("\r\n".join(FIVE_TEXT) + "\r\n")
    lines = read_rule_files(spark, str(path))
    rows = {r.line_no: r.value for r in lines.collect()}
    assert rows[2].rstrip("\r") == "p cnf 9 5"
    head = headers(lines).collect()
    assert [(r.header_n, r.declared) for r in head] == [(9, 5)]
