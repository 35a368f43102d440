from __future__ import annotations

import pytest

from nogood.llm import mixing
from sample import documents, rows, words

SCHEDULES = (((0.0, 7.0), (1.0, 3.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
WEIGHTS = (5, 2, 1)


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    total, target = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in rest)
        full = [s for s in rest if share * weight[s] > 3 * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in rest}
        target |= {s: 3.0 * sizes[s] for s in full}


def test_targets_and_amounts(spark):
    # Without the one huge document no source dwarfs the others' room.
    docs = documents(spark)
    source, sizes = {r[0]: r[3] for r in rows()}, {}
    for r in rows():
        sizes[r[3]] = sizes.get(r[3], 0) + len(words(r[1]))
    target = plain_targets(sizes)
    found = mixing.plan_mix(docs, SCHEDULES).collect()
    assert len(found) == len(rows())
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(target[s]) and 0 <= r.taken <= 3 * r.size
        assert all(0 <= t <= 1 for t in r.positions)
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    positions = [r.position for r in found if r.position is not None]
    assert positions == sorted(positions)
    again = mixing.plan_mix(docs.repartition(5), SCHEDULES).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in again) == sorted((r.doc_id, r.size, r.taken) for r in found)


def test_positions_follow_the_weight(spark):
    # One source with falling weight: half of its words come before the time
    # at which the integral of 2 - 2t reaches one half.
    docs = spark.createDataFrame([(i, "a b c d", "s") for i in range(1000)], "doc_id bigint, text string, source string")
    times = sorted(r.position for r in mixing.plan_mix(docs, [((0.0, 2.0), (1.0, 0.0))], max_repeats=1).collect())
    assert times[500] == pytest.approx(1 - 0.5**0.5, abs=0.01)


def test_documents_come_once_for_each_copy(spark):
    docs = documents(spark)
    mixed = mixing.mixed_documents(docs, SCHEDULES)
    assert mixed.columns == docs.columns
    copies: dict = {}
    for r in mixed.collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    assert max(n for d, n in copies.items() if d != 3) <= 3
    assert mixing.mixed_documents(docs.where("doc_id < 0"), SCHEDULES).count() == 0
