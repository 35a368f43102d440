"""Stops at any point: a second call gives the whole result and keeps what was done."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from nogood.operators import rules as R
from nogood.plans import enumerate as E
from nogood.session import new_run_dir
from nogood.sources import profiles, rule_merge, snapshots
from nogood.sources.committed import CommittedTables
from rulesets import brute_force, clean_frame, sets_frame

SETS = {1: (12, [[1, 2], [-3, 4, 5], [-6], [7, -8], [9, 10, -11], [12]]), 2: (4, [[1], [-1]]), 3: (10, [])}


def codes(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.problem_id, []).append(r.id)
    return {p: sorted(v) for p, v in out.items()}


def expected(sets):
    return {p: found for p, (n, rules) in sets.items() if (found := brute_force(n, rules))}


class Stop(Exception):
    pass


def stop_after(monkeypatch, target, name, calls):
    """Let ``target.name`` work ``calls`` times, then fail."""
    real, left = getattr(target, name), [calls]

    def stopping(*args, **kwargs):
        if not left[0]:
            raise Stop()
        left[0] -= 1
        return real(*args, **kwargs)

    monkeypatch.setattr(target, name, stopping)


@pytest.mark.parametrize("calls", [0, 3])
def test_search_goes_on_from_the_last_saved_feature(spark, monkeypatch, calls):
    masks, sets = R.masks(clean_frame(spark, SETS)), sets_frame(spark, SETS)
    folder = new_run_dir(spark, "stopped-search")
    with monkeypatch.context() as m, pytest.raises(Stop):
        stop_after(m, E, "_write_step", calls)
        E.enumerate_sets(spark, masks, sets, run_dir=folder, levels_per_step=1)
    saved = E._progress(spark, folder)
    assert len(saved) == calls
    run = E.enumerate_sets(spark, masks, sets, run_dir=folder, levels_per_step=1)
    assert {k: run.attempts[k] for k in saved} == saved
    assert codes(run.write_solutions()) == expected(SETS)


def test_large_steps_are_spread_and_empty_ones_end_the_search(spark):
    sets = {1: (16, [[1, 16]]), 2: (12, [[7], [-7]])}
    run = E.enumerate_sets(spark, R.masks(clean_frame(spark, sets)), sets_frame(spark, sets))
    step = run.read_step(16)
    sizes = [sum(1 for _ in part) for part in step.rdd.glom().collect()]
    assert sum(sizes) == 3 << 14 and len([s for s in sizes if s]) >= 4 and max(sizes) <= 2 * sum(sizes) / len([s for s in sizes if s])
    only = {2: sets[2]}
    assert E.enumerate_sets(spark, R.masks(clean_frame(spark, only)), sets_frame(spark, only), levels_per_step=1).steps[-1] == 7


@pytest.fixture
def rule_files(tmp_path):
    (tmp_path / "one+two.cnf").write_text("c made up for the test\np cnf 9 3\n1 -2 0\n3 0\n-9 4 0\n")
    (tmp_path / "three.cnf").write_text("p cnf 7 2\n1 0\n-1 0\n")
    return str(tmp_path)


def literals(spark, rows):
    return spark.createDataFrame([(1, rule, lit, dt.datetime(2026, 1, day, hour)) for rule, lit, day, hour in rows],
                                 "problem_id bigint, rule_id bigint, lit int, loaded_at timestamp")


def test_rule_merge_takes_late_rows_and_survives_a_stop(spark, monkeypatch):
    sets = spark.createDataFrame([(1, "table", 5, "forbid")], "problem_id bigint, origin string, n_vars int, semantics string")
    folder = new_run_dir(spark, "merge")
    early = [(1, 2, 1, 6), (2, 3, 2, 6)]
    rows = literals(spark, early)
    with monkeypatch.context() as m, pytest.raises(Stop):
        stop_after(m, type(spark), "createDataFrame", 0)  # data written, not yet recorded
        rule_merge.merge_daily(spark, rows, sets, folder)
    lits = lambda df: {r.rule_id: r.lits for r in df.collect()}
    assert lits(rule_merge.merge_daily(spark, literals(spark, early), sets, folder)) == {1: [2], 2: [3]}
    late = [*early, (1, -4, 1, 20), (3, 5, 1, 21)]
    for _ in range(2):
        assert lits(rule_merge.merge_daily(spark, literals(spark, late), sets, folder)) == {1: [2, -4], 2: [3], 3: [5]}


def version(record, day, *lits):
    at = dt.datetime(2026, 1, day)
    return (record, 1, "a", at, at, list(lits))


RECORDS = "record_id bigint, problem_id bigint, site string, observed_at timestamp_ntz, ingested_at timestamp_ntz, lits array<int>"


def latest(df):
    return {r.record_id: r.lits for r in df.collect()}


def test_record_table_ignores_what_was_not_committed(spark, monkeypatch):
    monkeypatch.setattr(profiles, "COMPACT_EVERY", 2)
    folder = new_run_dir(spark, "records")
    batch = lambda *rows: spark.createDataFrame(list(rows), RECORDS)
    assert latest(profiles.upsert_latest(spark, batch(version(1, 1, 1), version(2, 1, 2)), folder)) == {1: [1], 2: [2]}
    half = batch(version(1, 9, 9))
    with monkeypatch.context() as m, pytest.raises(Stop):
        stop_after(m, type(spark), "createDataFrame", 0)
        profiles.upsert_latest(spark, half, folder)
    assert latest(profiles.latest_table(CommittedTables(spark, folder))) == {1: [1], 2: [2]}
    for day, lits in ((2, [3]), (3, [4]), (3, [4])):
        assert latest(profiles.upsert_latest(spark, batch(version(1, day, *lits)), folder)) == {1: lits, 2: [2]}


def test_snapshot_is_never_overwritten(spark):
    frame = spark.createDataFrame([(1, 8, 3)], "problem_id bigint, level int, id bigint")
    path = new_run_dir(spark, "snapshot") + "/level-8"
    snapshots.write(frame, path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        snapshots.write(frame, path)
    assert snapshots.read(spark, path).count() == 1
