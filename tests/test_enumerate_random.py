"""Every enumeration strategy against brute force on random rule sets.

Many small sets are searched together in one run, as the library does with the
sets of a table; unit rules, repeated rules and rules with both signs of a
feature are included, and some sets are unsatisfiable.
"""

from __future__ import annotations

import random

import pytest

from nogood.operators import frontier as fr
from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.operators.rules import RuleLoad
from nogood.plans.enumerate import enumerate_sets
from nogood.plans.ordered import enumerate_in_order
from nogood.session import new_run_dir
from rulesets import brute_force, brute_force_level, clean_frame, sets_frame


def random_sets(seed: int, count: int):
    rnd = random.Random(seed)
    out = {}
    for pid in range(count):
        n = rnd.randint(1, 10)
        rules = []
        for _ in range(rnd.randint(0, 3 * n)):
            k = rnd.choice([1, 2, 2, 3, 3, 3, 4])
            rules.append([rnd.choice([-1, 1]) * rnd.randint(1, n) for _ in range(k)])
        if rules and rnd.random() < 0.3:
            rules.append(list(rules[0]))
        out[pid + 1] = (n, rules)
    return out


SETS = random_sets(7, 40)


def expected():
    return {(pid, c) for pid, (n, rules) in SETS.items() for c in brute_force(n, rules)}


@pytest.fixture(scope="module")
def inputs(spark):
    clean = clean_frame(spark, SETS)
    return clean, R.masks(clean), sets_frame(spark, SETS)


@pytest.mark.parametrize("strategy,seed_level", [("onepass", 0), ("onepass", 4), ("lookahead", 3), ("lookahead", 11)])
def test_strategies_match_brute_force(spark, inputs, strategy, seed_level):
    _, masks, sets = inputs
    run = enumerate_sets(spark, masks, sets, strategy=strategy, seed_level=seed_level)
    got = {(r.problem_id, r.id) for r in run.solutions().collect()}
    assert got == expected()


def test_ordered_matches_brute_force(spark, inputs):
    clean, _, sets = inputs
    order = O.ranks(O.scores(clean, sets))
    load = RuleLoad(sets=sets, read=None, bad_lines=None, bad_literals=None, clean=clean)
    ordered = enumerate_in_order(spark, load, order, new_run_dir(spark, "ordered-test"), seed_level=2)
    got = {(r.problem_id, r.id) for r in ordered.solutions().collect()}
    assert got == expected()


def test_partial_frontier_is_closed_form(spark, inputs):
    _, masks, sets = inputs
    run = enumerate_sets(spark, masks, sets, seed_level=2, stop_at=6)
    got = {(r.problem_id, r.level, r.id) for r in run.frontier().collect()}
    want = set()
    for pid, (n, rules) in SETS.items():
        lv = min(n, 6)
        want |= {(pid, lv, c) for c in brute_force_level(n, rules, lv)}
    assert got == want


def test_lookahead_never_drops_a_solution_prefix(spark, inputs):
    _, masks, sets = inputs
    rules = fr.rule_table(masks)
    groups = fr.lookahead_groups(fr.lookahead_rules(rules))
    level5 = fr.drop_blocked(fr.seed(sets, 5), rules, upto_level=True)
    dead = {(r.problem_id, r.id) for r in fr.dead_ids(level5, groups).collect()}
    prefixes = {(pid, c & 31) for pid, (n, rs) in SETS.items() if n > 5 for c in brute_force(n, rs)}
    assert not dead & prefixes
