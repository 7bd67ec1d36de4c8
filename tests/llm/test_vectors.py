"""Similar vectors and connected components against brute force."""

from __future__ import annotations

import numpy as np

from tickvault.llm.links import connected_components
from tickvault.llm.similar_vectors import similar_vectors


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    rows = [(i, [float(x) for x in centres[i % 150] + rng.normal(size=16) * 0.12 * (i % 3)], i % 150 % 4) for i in range(1500)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [inf] * 16, [nan] + [1.0] * 15, [None] + [1.0] * 15, rows[0][1][:8]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [2 * x for x in rows[0][1]], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    x = np.array([r[1] for r in rows[:1500]] + [rows[-1][1]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in rows[:1500]] + [0]), [*range(1500), 3001]
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    want = dict(zip(ids, near.sum(1) - 1))
    found = {r.vec_id: r for r in similar_vectors(df, leaf=100).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= n for i, n in want.items())
    assert sum(found[i].n_links for i in ids) >= 0.9 * sum(want.values())
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in [*range(2000, 2007), 3000])
    assert similar_vectors(df.where("false")).count() == 0


def test_components(spark):
    rng = np.random.default_rng(8)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (300, 2))] + [(i, i + 1) for i in range(1000, 1060)]
    group = {n: n for p in links if p[0] != p[1] for n in p}
    for a, b in links:
        if a != b and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    df = spark.createDataFrame([*links, (None, 3), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(df).collect()} == group
