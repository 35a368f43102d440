"""Saved searches in plain id files: what is read, rejected and finished."""

from __future__ import annotations

from nogood.operators import order as O
from nogood.plans.id_files import finish_id_files
from nogood.session import new_run_dir
from rulesets import FIVE_RULES, brute_force, clean_frame, sets_frame


def write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def signed(code, n=9):
    return tuple(v if code >> (v - 1) & 1 else -v for v in range(1, n + 1))


def test_ids_by_rank_and_as_given(spark, tmp_path):
    sets = {7: (9, FIVE_RULES), 8: (9, FIVE_RULES), 9: (4, [[1, 2]])}
    clean, known = clean_frame(spark, sets), sets_frame(spark, sets)
    write(tmp_path / "7" / "9out3or", "part-0.csv", "3\n3\n8\nx\n")
    write(tmp_path / "7" / "9out3or", "part-0.txt", "0\n")
    write(tmp_path / "7" / "9out4or", "part-1.csv", "3\n")  # reached from level 3 as well
    write(tmp_path / "8" / "9out2", "ids.csv", "1\n")
    write(tmp_path / "9" / "5out2", "ids.csv", "1\n")
    write(tmp_path / "9" / "4out2", "ids.csv", "3\n2\n")
    found = finish_id_files(spark, str(tmp_path), clean, known, new_run_dir(spark, "id-files"))
    profiles = [(r.problem_id, tuple(r.lits)) for r in found.profiles.collect()]
    assert len(profiles) == len(set(profiles))

    rank = {r.var: r["rank"] for r in O.ranks(O.scores(clean, known)).where("problem_id = 7").collect()}
    first = {v: 3 >> (k - 1) & 1 for v, k in rank.items() if k <= 3}
    allowed = brute_force(9, FIVE_RULES)
    wanted = {(7, signed(c)) for c in allowed if all(c >> (v - 1) & 1 == x for v, x in first.items())}
    assert len(wanted) == 32
    wanted |= {(8, signed(c)) for c in allowed if c & 3 == 1} | {(9, signed(c, 4)) for c in range(16) if c & 3 == 2}
    assert set(profiles) == wanted
    rejected = sorted((r.problem_id, r.value, r.reason) for r in found.rejected.collect())
    assert rejected == [(7, "8", "out_of_range"), (7, "x", "unreadable"), (9, "1", "other_n"), (9, "3", "blocked")]


def test_no_files(spark, tmp_path):
    sets = {9: (4, [[1, 2]])}
    found = finish_id_files(spark, str(tmp_path), clean_frame(spark, sets), sets_frame(spark, sets), new_run_dir(spark, "id-files"))
    assert found.profiles.count() == 0 and found.rejected.count() == 0
