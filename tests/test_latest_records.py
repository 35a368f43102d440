"""The latest version of each record: which one it is, and what finding it costs."""

from __future__ import annotations

from nogood.sources import profiles as P

SCHEMA = "record_id bigint, site string, lits array<int>, problem_id bigint"


def versions(spark, rows):
    same = ["timestamp'2026-01-01' as observed_at", "timestamp'2026-01-01' as ingested_at"]
    return spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).selectExpr("*", *same)


def test_missing_values_and_ties(spark):
    rows = [(1, None, None), (2, "", []), (3, "a", [1, None, -2]), (4, None, [5]), (4, "b", None), (5, "a", [10]), (5, "a", [9])]
    found = {r.record_id: (r.site, r.lits) for r in P.latest(versions(spark, rows)).collect()}
    assert found == {1: (None, None), 2: ("", []), 3: ("a", [1, None, -2]), 4: ("b", None), 5: ("a", [9])}


def test_every_value_is_shuffled_once(spark):
    plan = P.latest(versions(spark, [(1, "a", [1])]))._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan  # it would carry each version beside its sort key
