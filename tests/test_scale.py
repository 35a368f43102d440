"""How the work of single jobs is shared out, which their results do not show."""

from __future__ import annotations

import re
from pathlib import Path

from nogood.operators import rules as R
from nogood.operators import screen as SC
from nogood.queries import rule_jobs
from nogood.sources.tables import RuleSources


def test_rule_files_are_written_by_many_tasks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(rule_jobs, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    lines = rule_jobs.rules_to_text(spark, small_dir)
    files = list(Path(tmp_path).rglob("part-*.txt"))
    assert len(files) == lines.select("problem_id").distinct().count() > 1
    assert len({re.match(r"part-\d+", f.name)[0] for f in files}) > 1


def test_long_form_shuffles_no_pairs_of_records_and_rules(spark):
    records = spark.createDataFrame([(1, 7, [1, -2, 3]), (2, 7, [1, 2]), (3, 8, [1])], "record_id bigint, problem_id bigint, lits array<int>")
    clean = spark.createDataFrame([(7, [1, -2], 2), (7, [3], 1), (7, [1, 2, 3], 3)], "problem_id bigint, lits array<int>, k int")
    found = SC.violations_longform(records, clean)
    assert {(r.record_id, tuple(r.lits)) for r in found.collect()} == {(1, (1, -2)), (1, (3,))}
    assert not re.search(r"hashpartitioning\(record_id", found._jdf.queryExecution().executedPlan().toString())


def test_rule_lines_are_parsed_once(spark, small_dir):
    clean = R.load_rules(RuleSources.from_folder(spark, small_dir)).clean
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") <= 4  # the rule lines, and headers for each of three uses of the sets
