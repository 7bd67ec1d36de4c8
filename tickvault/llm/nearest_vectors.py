"""Nearest neighbours of vectors through binary codes that are indexed in parts.

A learned rotation turns each vector into 64 signs.  The code is cut into four parts, and each part has an index.  If two codes
differ in at most r signs, one of the four parts differs in at most r / 4: looking up all values that close in each index finds every code
within the radius.  What is found is ranked by the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import read_table, stored

PARTS, BITS = 4, 16
#: How many of 16 signs differ, by the exclusive or of two parts.
_DIFFERENCES = np.bitwise_count(np.arange(1 << BITS, dtype=np.uint16))
#: Vectors that a task compares at most with its queries, and that it compares at once.
BLOCK, STEP = 50_000, 2048
FOUND = "query_id long, vec_id long, score double"


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    sound = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()) & F.exists(vector, lambda x: x != 0)
    for bad in (float("inf"), float("-inf"), float("nan")):
        sound &= ~F.coalesce(F.array_contains(vector, F.lit(bad).cast("double")), F.lit(False))
    return F.coalesce(sound, F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


@dataclass
class Coder:
    """Codes for vectors of one length, and how far to look for the neighbours of one."""

    centre: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    near: np.ndarray  # distances to the last neighbour wanted, ascending
    radius: np.ndarray  # and how many signs of a part may differ when it is that far

    def codes(self, x: np.ndarray) -> np.ndarray:
        """The parts of each vector's code."""
        signs = (x - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1, bitorder="little").view(np.uint16)

    def radii(self, x: np.ndarray, k: int) -> np.ndarray:
        """How many signs of a part may differ, judged by how near the ``k`` closest vectors of the sample are."""
        if len(self.sample) <= k + 1 or not len(self.near):
            return np.full(len(x), BITS, np.int64)
        last = np.concatenate([np.partition(distances(x[i: i + 256], self.sample), k, axis=1)[:, k] for i in range(0, len(x), 256)])
        return self.radius[np.minimum(np.searchsorted(self.near, last), len(self.near) - 1)]


def learn_coder(sample: np.ndarray, k: int, recall: float, seed: int = 5, turns: int = 30) -> Coder:
    """Learns the rotation whose signs keep most of the sample, and how far its neighbours' codes are apart."""
    rng, centre = np.random.default_rng(seed), sample.mean(0)
    rotations = []
    while sum(r.shape[1] for r in rotations) < PARTS * BITS:
        _, axes = np.linalg.eigh((sample - centre).T @ (sample - centre))
        axes = axes[:, ::-1][:, : PARTS * BITS]
        flat = (sample - centre) @ axes
        turned = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(np.where(flat @ turned > 0, 1.0, -1.0).T @ flat)
            turned = (left @ right).T
        rotations.append(axes @ turned)
    coder = Coder(centre, np.concatenate(rotations, 1)[:, : PARTS * BITS], sample, np.zeros(0), np.zeros(0, np.int64))
    if len(sample) <= k + 1:
        return coder
    codes, some = coder.codes(sample), rng.permutation(len(sample))[:1000]
    last, needed = np.zeros(len(some)), np.zeros((len(some), k), np.int64)
    for i in range(0, len(some), 100):
        own = some[i: i + 100]
        d = distances(sample[own], sample)
        d[np.arange(len(own)), own] = np.inf
        close = np.argpartition(d, k - 1, axis=1)[:, :k]
        last[i: i + 100] = np.take_along_axis(d, close, 1).max(1)
        needed[i: i + 100] = _DIFFERENCES[codes[close] ^ codes[own][:, None]].min(2)
    order = np.argsort(last)
    # Of vectors whose neighbours are about as far, enough neighbours must be within the radius.
    groups = np.array_split(order, max(1, len(order) // 50))
    radius = [int(np.quantile(needed[g], recall, method="higher")) for g in groups]
    coder.near, coder.radius = np.array([last[g].max() for g in groups]), np.maximum.accumulate(radius)
    return coder


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest scores of each query, smaller ids first among equal ones; an id counts once a query."""
    order = np.lexsort((ids, score, query))
    q, i = query[order], ids[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (i[1:] != i[:-1])
    order, q = order[new], q[new]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def search(rows: dict[str, np.ndarray], queries: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, distance): the ``k`` nearest ``rows`` of each query among those whose part of the code is within its radius."""
    order = np.argsort(rows["part"], kind="stable")
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for i in range(0, len(order), STEP):
        ids, part, x = (rows[c][order[i: i + STEP]] for c in ("id", "part", "x"))
        able = _DIFFERENCES[queries["part"][:, None] ^ part] <= queries["radius"][:, None]
        able &= queries["id"][:, None] != ids
        who = np.flatnonzero(able.any(1))
        for w in np.array_split(who, -(-len(who) // 512)) if len(who) else []:
            d = np.where(able[w], distances(queries["x"][w], x), np.inf)
            last = np.partition(d, min(k, d.shape[1]) - 1, axis=1)[:, min(k, d.shape[1]) - 1]
            # Rounding may order near ties wrongly, so a little more is measured exactly.
            q, r = np.nonzero((d <= last[:, None] + 1e-9 * (1 + d.min(1, initial=np.inf, where=d < np.inf)[:, None] + (x * x).sum(1).max())) & (d < np.inf))
            exact = np.sqrt(((queries["x"][w[q]] - x[r]) ** 2).sum(1))
            held = [np.concatenate(pair) for pair in zip(held, (queries["id"][w[q]], ids[r], exact))]
            keep = best(*held, k)
            held = [h[keep] for h in held]
    return tuple(held)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, most_samples: int = 5000,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; ties go to the smaller id.  A query gets all other vectors if there are
    fewer than ``k``.  Vectors that are null, empty, zero or hold null or non-finite components take no part, nor do null ids;
    vectors of different lengths are never compared.  Rows that share an id count once, with one of their vectors.  Other columns are ignored.

    The rotation and the search radius are learned from at most ``most_samples`` vectors; every vector is indexed.  The radius of a query depends on
    how near its neighbours in the sample are and aims to find ``recall`` of the true ones.  Queries that find too few search without a radius.
    """
    spark = vectors.sparkSession
    kind = "float" if "float" in vectors.schema[vector_col].dataType.simpleString() else "double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = rows.where(F.col("id").isNotNull() & is_usable(F.col("v").cast("array<double>")))
    sample = [np.array(r.v, np.float64) for r in usable.orderBy(F.xxhash64("id"), "id").limit(most_samples).select("v").toLocalIterator()]
    lengths = {len(v) for v in sample}
    coders = spark.sparkContext.broadcast({n: learn_coder(np.stack([v for v in sample if len(v) == n]), k, recall) for n in lengths})
    raw = np.dtype(np.float32 if kind == "float" else np.float64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            sizes = np.diff(values.offsets.to_numpy())
            flat = values.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            for n in np.unique(sizes):
                own = np.flatnonzero(sizes == n)
                x = flat[(ends[own] - n)[:, None] + np.arange(n)].astype(raw)
                coder, asks = coders.value.get(int(n)), batch.column(2).to_numpy(zero_copy_only=False)[own]
                codes, radius = np.zeros((len(own), PARTS), np.uint16), np.full(len(own), BITS)
                if coder is not None:
                    codes = coder.codes(x.astype(np.float64))
                    radius[asks] = coder.radii(x[asks].astype(np.float64), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), pa.array(np.full(len(own), n), pa.int32()), pa.array([r.tobytes() for r in x], pa.binary()),
                     pa.array(asks), pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())), pa.array(radius, pa.int32())],
                    ["id", "length", "x", "asks", "codes", "radius"])

    coded = stored(usable.mapInArrow(encode, "id long, length int, x binary, asks boolean, codes array<int>, radius int"), "codes")
    # The first bits of a part name its cell of the index.
    bits = int(np.clip(np.ceil(np.log2(max(1, coded.count()) / BLOCK)) + 2, 0, BITS))
    entries = coded.select("*", F.posexplode("codes").alias("nth", "part")).withColumn("cell", F.shiftright("part", BITS - bits)).drop("codes")

    def dealt(table: DataFrame, key: list[str], most: int, name: str) -> DataFrame:
        """Keys with more than ``most`` rows, and how many tasks (``name``) share them."""
        return stored(table.groupBy(key).count().where(F.col("count") > most).select(*key, F.ceil(F.col("count") / most).alias(name)), name)

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sides = [{"id": t["id"].to_numpy(), "part": t["part"].to_numpy().astype(np.uint16), "radius": t["radius"].to_numpy(),
                  "x": np.frombuffer(b"".join(t["x"].to_pylist()), raw).reshape(len(t), -1).astype(np.float64)} for t in (own, asked)]
        query, ids, score = search(*sides, k)
        return pa.table({"query_id": query, "vec_id": ids, "score": score})

    def ranked(indexed: DataFrame, queries: DataFrame) -> DataFrame:
        """The nearest vectors of the queries over all tasks.

        A query goes to every cell within its radius.  The vectors of a large cell are dealt into blocks, and each block meets all the cell's queries;
        if those are many, they are dealt into crowds, and each crowd meets the block.
        """
        cell, block = ["length", "nth", "cell"], ["length", "nth", "cell", "block"]
        blocks = dealt(indexed, cell, BLOCK, "blocks")
        one, first = F.lit(1).cast("long"), F.lit(0).cast("long")
        own = indexed.join(blocks, cell, "left").withColumn("block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", one))).drop("blocks")
        reached = F.filter(F.sequence(F.lit(0), F.lit((1 << bits) - 1)), lambda c: F.bit_count(c.bitwiseXOR(F.col("cell"))) <= F.col("radius"))
        asked = queries.withColumn("cell", F.explode(reached)).join(blocks, cell, "left").withColumn(
            "block", F.explode(F.sequence(first, F.coalesce("blocks", one) - 1))).drop("blocks")
        crowds = dealt(asked, block, BLOCK, "crowds")
        own = own.join(crowds, block, "left").withColumn("crowd", F.explode(F.sequence(first, F.coalesce("crowds", one) - 1)))
        asked = asked.join(crowds, block, "left").withColumn("crowd", F.pmod(F.xxhash64("id"), F.coalesce("crowds", one)))
        task, data = [*block, "crowd"], ["id", "x", "part", "radius"]
        found = own.select(*task, *data).groupBy(task).cogroup(
            asked.select([F.col(c).alias(c) for c in [*task, *data]]).groupBy(task)).applyInArrow(compare, FOUND)
        once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(F.col("rank") <= k)

    columns = ["query_id", "rank", "vec_id", "score"]
    near = stored(ranked(entries, entries.where("asks")).select(columns), "neighbours")
    others = coded.groupBy("length").agg((F.count_distinct("id") - 1).alias("others"))
    full = near.groupBy("query_id").count()
    short = coded.where("asks").join(others, "length").join(full, F.col("id") == F.col("query_id"), "left").where(
        F.coalesce("count", F.lit(0)) < F.least(F.lit(k), "others")).select("id").distinct()
    if short.isEmpty():
        return near
    first = entries.where("nth = 0")
    again = ranked(first, first.where("asks").join(short, "id", "left_semi").withColumn("radius", F.lit(BITS)))
    return near.join(short, F.col("query_id") == F.col("id"), "left_anti").select(columns).union(again.select(columns))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one in ``embeddings``."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
