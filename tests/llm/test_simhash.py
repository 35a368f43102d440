from __future__ import annotations

import numpy as np
import xxhash

from nogood.llm import simhash
from nogood.llm.components import connected_components
from sample import documents, rows


def plain_fingerprint(text, shingle=3):
    found = (text or "").encode().lower().split()
    runs = [found[i : i + shingle] for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node that each node reaches, by repeated relaxation."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_equal_brute_force(spark):
    docs = documents(spark)
    fp = {r[0]: plain_fingerprint(r[1]) for r in rows()}
    linked = [(a, b) for a in fp for b in fp if a < b and (fp[a] ^ fp[b]).bit_count() <= 2]
    low = groups(fp, linked)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows())
    for r in found:
        assert (r.fp % (1 << 64), r.component_id) == (fp[r.doc_id], low[r.doc_id])
    assert low[5] == 4 and low[16] == low[15] == 14
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(low.values())


def test_close_and_random_fingerprints_over_many_leaves(spark):
    rnd = np.random.default_rng(3)
    near = np.uint64(12345) ^ (np.uint64(1) << rnd.integers(0, 64, 300).astype(np.uint64))
    fps = np.unique(np.concatenate([near, rnd.integers(0, 2**63, 700).astype(np.uint64)])).view(np.int64)
    frame = spark.createDataFrame([(int(f),) for f in fps], "fp bigint")
    roots = {r.node: r.root for r in connected_components(simhash.near_fingerprints(frame, 2)).collect()}
    u = fps.view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(u[:, None] ^ u[None, :]) <= 2)
    low = groups(fps.tolist(), [(int(fps[x]), int(fps[y])) for x, y in zip(a, b) if x < y])
    assert all(roots.get(f, f) == low[f] for f in fps.tolist())


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark).where("doc_id < 0")).count() == 0
