"""Verdicts by rules as they were known when a record arrived."""

from __future__ import annotations

import datetime as dt

from nogood.operators import history
from nogood.session import new_run_dir
from nogood.sources import snapshots


def test_rules_as_known_at_a_time(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    literals = spark.createDataFrame(
        [(1, 1, 1, at(1)), (1, 1, 2, at(5)), (1, 2, 3, at(3)), (1, 2, -3, at(6)), (1, 3, 9, at(1)), (2, 4, -1, at(2))],
        "problem_id bigint, rule_id bigint, lit int, loaded_at timestamp",
    )
    sets = spark.createDataFrame([(1, 4, "forbid"), (2, 4, "cnf")], "problem_id bigint, n int, semantics string")
    versions = history.rule_versions(literals, sets)
    assert sorted((r.problem_id, r.lits, r.until is None) for r in versions.collect()) == [
        (1, [1], False), (1, [1, 2], True), (1, [3], False), (2, [1], True)]
    records = [(1, 1, [1], at(1), True), (2, 1, [1], at(5), False), (3, 1, [1, 2], at(5), True), (4, 1, [3], at(2), False),
               (5, 1, [3], at(4), True), (6, 1, [3], at(7), False), (7, 2, [1], at(2), True), (8, 2, [1], at(1), False)]
    frame = spark.createDataFrame([r[:4] for r in records], "record_id bigint, problem_id bigint, lits array<int>, seen timestamp_ntz")
    frame = frame.withColumn("at", history.utc_micros(frame, "seen"))
    blocked = {r.record_id for r in history.blocked_at(frame, versions, "at", 1).collect()}
    assert blocked == {r[0] for r in records if r[4]}


def test_csv_snapshots(spark):
    rows = [(1, 8, 3), (1, 8, 5), (2, 8, 7), (2, 9, 300)]
    path = new_run_dir(spark, "csv-snapshot")
    snapshots.write_csv(spark.createDataFrame(rows, "problem_id bigint, level int, id bigint"), path)
    assert sorted(map(tuple, snapshots.read_csv(spark, path).collect())) == rows
    assert sorted(map(tuple, snapshots.read_csv(spark, path, level=8).collect())) == rows[:3]
