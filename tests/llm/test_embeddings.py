"""The pivot index against all pairs, on vectors made up for this test."""

from __future__ import annotations

import numpy as np

from trendwise.llm.embeddings import PivotIndex, near_embeddings


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in rng.choice([0, 0.05, 0.14, 0.3], 8)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    links = {r[0]: set() for r in rows}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and i not in range(1000, 1007)]
    for i, a, x in usable:
        links[i] = {j for j, b, y in usable if i != j and x == y and a @ b >= 0.98}
    smallest = {i: i for i in links}
    for _ in links:
        for i, near in links.items():
            smallest[i] = min([smallest[i], *(smallest[j] for j in near)])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block in (1500, 40):
        found = near_embeddings(table, PivotIndex(block=block)).collect()
        told = sum(r.n_links for r in found)
        assert told >= 0.98 * sum(map(len, links.values())) and all(r.n_links <= len(links[r.vec_id]) for r in found)
        assert np.mean([r.component_id == smallest[r.vec_id] for r in found]) > 0.98
        assert all(r.kept == (r.component_id == r.vec_id) for r in found)
    assert near_embeddings(table.limit(0)).count() == 0
