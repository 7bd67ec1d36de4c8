"""Near copies among embeddings, found with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.frames import read_table, stored
from tickvault.llm.links import connected_components

#: A tree is a list of levels: directions (one a node) and the thresholds that halve the sample there.
Tree = list[tuple[np.ndarray, np.ndarray]]


def grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Splits the sample ``depth`` times in half, each node along a random direction."""
    node, levels = np.zeros(len(sample), np.int64), []
    for level in range(depth):
        directions = rng.normal(size=(1 << level, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        along = np.einsum("ij,ij->i", sample, directions[node])
        thresholds = np.array([np.median(along[node == k]) if (node == k).any() else 0.0 for k in range(1 << level)])
        levels.append((directions, thresholds))
        node = node * 2 + (along > thresholds[node])
    return levels


def leaves(tree: Tree, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf a vector falls in; within ``spill`` of a threshold it goes both ways."""
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for directions, thresholds in tree:
        over = np.einsum("ij,ij->i", vectors[row], directions[node]) - thresholds[node]
        right, left = over > -spill, over <= spill
        row, node = np.concatenate([row[left], row[right]]), np.concatenate([node[left] * 2, node[right] * 2 + 1])
    return row, node


def similar_vectors(vectors: DataFrame, least: float = 0.93, trees: int = 8, spill: float = 0.02, leaf: int = 500,
                    most_samples: int = 20_000, seed: int = 11, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Groups of vectors of one label whose cosine is at least ``least``.

    Returns ``id_col``, n_links (other vectors linked directly), component_id (the smallest id reachable by links) and
    kept (whether that is the row's own).  Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do those with a null label.  Vectors of different lengths never link.  Repeated vectors are
    indexed once and count as many times as they occur.  Other columns are ignored.

    The trees are fitted on at most ``most_samples`` vectors and index every vector, so that leaves hold
    about ``leaf``.  Each leaf compares all its vectors of a label, and a pair counts in the first leaf it shares.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.size("v") > 0
    for bad in (float("inf"), float("-inf"), float("nan")):
        sound &= ~F.coalesce(F.array_contains("v", F.lit(bad)), F.lit(False))
    sound &= ~F.exists("v", lambda x: x.isNull()) & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull()
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    distinct = stored(usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    count = distinct.count()
    depth = int(min(max(0, np.ceil(np.log2(max(1, count) / leaf))), np.log2(most_samples / 16)))
    sample = distinct.orderBy(F.xxhash64("first")).limit(most_samples).select("v").toPandas()["v"] if depth else []
    forests: dict[int, list[Tree]] = {}
    for length in {len(v) for v in sample}:
        some = np.stack([v for v in sample if len(v) == length]).astype(np.float64)
        some /= np.linalg.norm(some, axis=1, keepdims=True)
        rng = np.random.default_rng(seed)
        forests[length] = [grow(some, depth, rng) for _ in range(trees)]
    held = vectors.sparkSession.sparkContext.broadcast(forests)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).to_pylist()
            for length in {len(v) for v in values}:
                own = np.flatnonzero([len(v) == length for v in values])
                x = np.array([values[i] for i in own], np.float64)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = [leaves(t, x, spill) for t in held.value.get(length, [[]])]
                row = np.concatenate([r for r, _ in found])
                cell = np.concatenate([(t << 32) + n for t, (_, n) in enumerate(found)])
                order = np.lexsort((cell, row))
                row, cell = row[order], cell[order]
                ends = np.searchsorted(row, np.arange(len(own) + 1))
                cells = pa.array([cell[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                unit = pa.array([v.tobytes() for v in x], pa.binary())
                at = pa.array(own[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), batch.column(3).take(at), pa.array(np.full(len(row), length), pa.int64()),
                     pa.array(cell), cells.take(pa.array(row)), unit.take(pa.array(row))],
                    ["label", "first", "copies", "length", "cell", "cells", "unit"])

    def compare(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(table.num_rows, -1)
        first, copies = table["first"].to_numpy(), table["copies"].to_numpy()
        cells, here = [np.frombuffer(c, np.int64) for c in table["cells"].to_pylist()], table["cell"][0].as_py()
        # Leaves before this one: a pair that shares any of them has been counted there.
        before = [c[c < here] for c in cells]
        names = np.unique(np.concatenate(before)) if before else np.zeros(0)
        shared = np.zeros((len(x), max(1, len(names))), np.float32)
        for i, c in enumerate(before):
            shared[i, np.searchsorted(names, c)] = 1
        links, group = np.zeros(len(x), np.int64), np.arange(len(x))
        for a in range(0, len(x), 512):
            near = x[a: a + 512] @ x.T >= least
            near[np.arange(len(near)), np.arange(a, a + len(near))] = False
            new = near & (shared[a: a + 512] @ shared.T == 0)
            links[a: a + 512] = new @ copies
            for i in np.flatnonzero(near.any(1)):
                joined = np.unique(group[near[i]])
                if (joined != group[a + i]).any():
                    group[np.isin(group, [*joined, group[a + i]])] = min(joined[0], group[a + i])
        some = (links > 0) | (group != np.arange(len(x)))
        return pa.table({"id": first[some], "links": links[some], "to": first[group][some]})

    kind = rows.schema["label"].dataType.simpleString()
    cells = distinct.select("label", "first", "v", "copies").mapInArrow(
        index,
        f"label {kind}, first long, copies long, length long, cell long, cells binary, unit binary")
    found = stored(cells.groupBy("label", "length", "cell").applyInArrow(compare, "id long, links long, to long"), "links")
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")).distinct())
    near = found.groupBy("id").agg(F.sum("links").alias("near"))
    named = (distinct.join(near, distinct["first"] == near["id"], "left").drop("id")
             .join(linked, distinct["first"] == linked["node"], "left")
             .select("label", "v", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("c")))
    component = F.coalesce("c", "id")
    return rows.join(named, ["label", "v"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in ``embeddings``."""
    return similar_vectors(read_table(spark, root, "embeddings"))
