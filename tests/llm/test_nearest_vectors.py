"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, cell string"


def made_vectors(n: int = 1500) -> list[tuple]:
    """Random vectors, a dense cluster of a third, copies of one vector, and rows that take no part."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 24))
    x[::3] = x[0] + rng.normal(size=(len(x[::3]), 24)) * 0.01
    x[4:200:7] = x[4]
    rows = [(i, v.tolist(), 1, 2, "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23]
    return rows + [(10_000 * k, v, None, None, None) for k, v in enumerate(odd, 1)] + [(None, [1.0] * 24, 1, 1, "")]


def nearest(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for i in np.flatnonzero(ids % 10 == 0):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        found[ids[i]] = [(ids[j], d[j]) for j in np.lexsort((ids, d)) if j != i][:k]
    return found


@pytest.mark.parametrize("block", [50_000, 100])
def test_recall_and_order(spark, monkeypatch, block):
    monkeypatch.setattr(nv, "BLOCK", block)
    rows = made_vectors()
    want, got = nearest(rows[:1500], 10), {}
    for r in nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert set(got) == set(want)
    hits = 0
    copies = list(range(4, 200, 7))
    for q, found in got.items():
        assert len(found) == 10 and q not in dict(found) and found == sorted(found, key=lambda f: (f[1], f[0]))
        known = dict(want[q])
        assert all(math.isclose(s, known[i], rel_tol=1e-12, abs_tol=1e-12) for i, s in found if i in known)
        hits += len(dict(found).keys() & known.keys())
    assert hits >= 0.9 * 10 * len(want)
    # Copies of one vector are equally near: the smaller ids come first.
    assert [i for i, _ in got[60]] == [i for i in copies if i != 60][:10]


def test_few_vectors(spark):
    data = [(0, [1.0, 0.0], 1, 1, ""), (1, [0.0, 1.0], 1, 1, ""), (2, [5.0, 5.0], 1, 1, ""), (10, [1.0, 2.0, 3.0], 1, 1, "")]
    got = nv.nearest_vectors(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2)]
    assert nv.nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_close_codes_are_found():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 30))
    coder = nv.learn_coder(x, 5, 0.95)
    codes = coder.codes(x)
    parts = nv._DIFFERENCES[codes[:, None] ^ codes]
    for radius in (3, 7, 15):
        assert (parts.min(2)[parts.sum(2) <= radius] <= radius // 4).all()
