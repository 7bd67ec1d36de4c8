"""The Merkle manifest against a tree built level by level over small rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickvault.llm.merkle_manifest import digest_of, folded_root, merkle_manifest, siblings

COLUMNS = ["doc_id", "text", "n"]
SCHEMA = "doc_id long, text string, lang string, n int, leaf string, root string, place long, size long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[3])))


def tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The root and, for each leaf, its siblings from the leaf's level up."""
    paths, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + fan_out, len(leaves))) for k in range(0, len(leaves), fan_out)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf] += [leaves[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        leaves = [sha(*(leaves[k] for k in run)) for run in runs]
    return leaves[0], paths


def rows() -> list[tuple]:
    made = [(i * 37 % 101, None if i % 9 == 0 else "日" * (i % 5), None if i % 7 == 0 else "xyÄ"[i % 3], i if i % 4 else None, "clash", "r", 1, 2)
            for i in range(101)]
    return [*made, made[5], made[5], (None, "no id", "x", 1, "", "", 0, 0), (500, "alone", "z", 1, "", "", 0, 0)]


@pytest.mark.parametrize(("fan_out", "height"), [(2, 12), (2, 1), (2, 3), (3, 2)])
def test_manifest(spark, fan_out, height):
    data = rows()
    got = merkle_manifest(spark.createDataFrame(data, SCHEMA), COLUMNS, fan_out=fan_out, height=height).select(
        "doc_id", "leaf", "subroot", "root", siblings("proof").alias("s"), (folded_root("leaf", "proof") == F.col("root")).alias("ok")).collect()
    groups: dict = {}
    for r in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf_of(r) for r in groups[g]], fan_out) for g in names}
    root, tops = tree([trees[g][0] for g in names], fan_out)
    want = [(r[0], leaf_of(r), trees[g][0], root, "".join(path + top), True)
            for g, top in zip(names, tops) for r, path in zip(groups[g], trees[g][1])]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    data = spark.createDataFrame(rows(), SCHEMA).where("doc_id IS NOT NULL")
    changed = data.withColumn("seen", F.when(F.col("doc_id") % 5 == 0, digest_of("doc_id", F.concat("text", F.lit("!")), "n")).otherwise(digest_of(*COLUMNS)))
    found = merkle_manifest(changed, COLUMNS, keep=["seen", "text"]).withColumn("ok", folded_root("seen", "proof") == F.col("root"))
    for r in found.collect():
        assert r.ok == (r.doc_id % 5 != 0 or r.text is None)


def test_one_row_and_none(spark):
    one = merkle_manifest(spark.createDataFrame(rows()[:1], SCHEMA), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == leaf_of(rows()[0]) and one.proof == []
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
