"""Small hand-built rule sets and a brute-force reference for them."""

from __future__ import annotations

import itertools
from typing import Dict, List, Sequence, Tuple

from pyspark.sql import DataFrame, SparkSession

# The five-rule set of the unit tests: each rule forbids the combination of
# all its literals; 9 features.
FIVE_RULES = [[9, -5, -1], [-8, 4, 7], [9, 6, 1], [-8, 4, -9], [1, -5, -9]]

CLEAN_SCHEMA = "problem_id bigint, lits array<int>, k int, n_vars int"


def normalise(rule: Sequence[int]) -> List[int]:
    return sorted(set(rule), key=lambda x: (abs(x), x))


def clean_frame(spark: SparkSession, sets: Dict[int, Tuple[int, List[List[int]]]]) -> DataFrame:
    """Clean rules ``problem_id, lits, k, n_vars`` from ``{pid: (n, rules)}``
    (rules with both signs of a feature are left out, as a load does)."""
    rows = []
    for pid, (n, rules) in sets.items():
        seen = set()
        for r in rules:
            lits = normalise(r)
            if any(-x in lits for x in lits) or tuple(lits) in seen:
                continue
            seen.add(tuple(lits))
            rows.append((pid, lits, len(lits), n))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def sets_frame(spark: SparkSession, sets: Dict[int, Tuple[int, List[List[int]]]]) -> DataFrame:
    return spark.createDataFrame([(pid, n) for pid, (n, _) in sets.items()], "problem_id bigint, n int")


def blocked(code: int, rule: Sequence[int]) -> bool:
    return all(((code >> (abs(x) - 1)) & 1) == (1 if x > 0 else 0) for x in rule)


def brute_force(n: int, rules: List[List[int]]) -> List[int]:
    """Every code over features 1..n that no rule blocks."""
    usable = [r for r in rules if not any(-x in r for x in r)]
    return [c for c in range(1 << n) if not any(blocked(c, r) for r in usable)]


def brute_force_level(n: int, rules: List[List[int]], level: int) -> List[int]:
    """Codes over features 1..level blocked by no rule within those features."""
    usable = [r for r in rules if not any(-x in r for x in r) and max(abs(x) for x in r) <= level]
    return [c for c in range(1 << level) if not any(blocked(c, r) for r in usable)]


def all_codes(n: int):
    return itertools.product((0, 1), repeat=n)
