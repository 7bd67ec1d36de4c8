"""A Merkle tree over a dataset: one digest names all rows, and each row carries the proof that it belongs to them.

The tree is worked off in the order of its nodes' labels (level, then place), as time-forward processing does: a priority queue
ordered by label hands each node the digests of its children.  A second sweep in reversed order hands each
node the rest of its proof.  One task holds the queue of a block of neighbouring leaves; what blocks send to
one another waits in stored tables, which Spark sorts, so that no task sees more than a block.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import stored

#: A proof names, level by level, the digests before and after the node on the way to the root.
Step = tuple[str, str]
PROOF = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and the value; a null is a dash."""
    def part(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the dataset's if anything in the row changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def siblings(proof: str | Column) -> Column:
    """All digests of a proof, from the leaf's level up, each level from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def climb(leaves: list[str], fan_out: int, levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest that ``leaves`` have after ``levels`` levels, and the children of every node by its (level, place).

    After those levels one node must be left.
    """
    queue = [(1, place // fan_out, place, digest) for place, digest in enumerate(leaves)] if levels else []
    heapify(queue)
    children: dict[tuple[int, int], list[str]] = {}
    digest = leaves[0]
    while queue:
        label = level, node = queue[0][:2]
        run = []
        while queue and queue[0][:2] == label:
            run.append(heappop(queue)[3])
        children[label] = run
        digest = hashlib.sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, node // fan_out, node, digest))
    return digest, children


def descend(children: dict[tuple[int, int], list[str]], fan_out: int, levels: int, proof: list[Step]) -> list[list[Step]]:
    """Every leaf's proof, given the nodes of :func:`climb` and the ``proof`` of the node they lead to."""
    if not levels:
        return [proof]
    queue, proofs = [(-levels, 0, proof)], []
    while queue:
        level, node, rest = heappop(queue)
        run = children[-level, node]
        for k in range(len(run)):
            own = [("".join(run[:k]), "".join(run[k + 1:])), *rest]
            if level == -1:
                proofs.append(own)
            else:
                heappush(queue, (level + 1, node * fan_out + k, own))
    return proofs


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (group_key and more) with each row's ``place`` within its group in the given order and the group's ``size``.

    The rows are sorted over all tasks together; only the row counts of a task's groups are added up, so a large group is never in one task.
    """
    ordered = stored(rows.repartitionByRange("group_key", *order).sortWithinPartitions("group_key", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33)
    counts = ordered.groupBy(part.alias("part"), "group_key").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group_key")
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("part", "group_key", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return ordered.withColumn("part", part).join(counts, ["part", "group_key"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(size: int, fan_out: int, most: int) -> int:
    """How many levels above ``size`` nodes a block of ``most`` levels works off."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // fan_out), levels + 1
    return levels


def _forest(leaves: DataFrame, fan_out: int, height: int) -> list[DataFrame]:
    """``leaves`` (group_key, place, size, digest and more) and, above them, the nodes that stand for blocks of
    ``fan_out ** height`` of the table before, until each group has one node."""
    block = fan_out ** height

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        digest, _ = climb(table["digest"].to_pylist(), fan_out, _levels(size, fan_out, height))
        return pa.table({"group_key": table["group_key"][:1], "place": [table["place"][0].as_py() // block],
                         "size": [-(-size // block)], "digest": [digest]})

    tables = [leaves]
    while True:
        below = tables[-1].select("group_key", "place", "size", "digest", F.floor(F.col("place") / block).alias("block"))
        above = stored(below.groupBy("group_key", "block").applyInArrow(up, "group_key string, place long, size long, digest string"), "nodes")
        tables.append(above)
        if above.where("size > 1").isEmpty():
            return tables


def _prove(tables: list[DataFrame], roots: DataFrame, fan_out: int, height: int) -> DataFrame:
    """The leaves of ``_forest`` with the columns of ``roots`` (group_key, subroot, root, proof), the proof led on to the leaf."""
    block = fan_out ** height

    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = _levels(nodes["size"][0].as_py(), fan_out, height)
        rest = [(s["before"], s["after"]) for s in above["proof"][0].as_py()]
        proofs = descend(climb(nodes["digest"].to_pylist(), fan_out, levels)[1], fan_out, levels, rest)
        flat = [step for proof in proofs for step in proof]
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        steps = pa.StructArray.from_arrays([pa.array([b for b, _ in flat], pa.string()), pa.array([a for _, a in flat], pa.string())],
                                           ["before", "after"])
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
        return nodes.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)).drop_columns("block")

    proven = tables[-1].join(roots, "group_key").select("group_key", "place", "subroot", "root", "proof")
    for nodes in reversed(tables[:-1]):
        keyed = nodes.withColumn("block", F.floor(F.col("place") / block))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
        above = proven.select("group_key", F.col("place").alias("block"), "subroot", "root", "proof")
        proven = keyed.groupBy("group_key", "block").cogroup(above.groupBy("group_key", "block")).applyInArrow(
            down, f"{fields}, subroot string, root string, proof {PROOF}")
        if nodes is not tables[0]:
            proven = stored(proven, "proofs")
    return proven


def merkle_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", keep: list[str] | None = None,
                    fan_out: int = 2, height: int = 12) -> DataFrame:
    """Every row's place in a Merkle tree over ``docs``.

    A row's leaf is :func:`digest_of` its ``columns``.  The rows of each ``group_col`` form a tree in ascending order of
    ``id_col``, in which up to ``fan_out`` neighbours have one parent, level by level, until one node is left; a last run may be
    shorter.  Its top is the group's subroot.  The subroots, ordered by group, form the top tree.

    Returns ``id_col``, leaf, subroot, root, proof (see :func:`folded_root` and :func:`siblings`) and the columns named by ``keep``.
    Nulls count in digests; rows with a null group form the first group, and null ids come first.  Rows that share an id are ordered
    by their digest; repeated rows are leaves of their own.  Of a lone row leaf, subroot and root are the same and the
    proof is empty.  An empty table gives no rows.  Other columns are ignored.  A task holds ``fan_out ** height`` leaves.
    """
    kept = {f"kept_{k}": name for k, name in enumerate(keep or [])}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # a null comes before every value
    leaves = numbered(docs.select(group.alias("group_key"), F.col(id_col).alias("id"), digest_of(*columns).alias("digest"),
                                  *[F.col(name).alias(k) for k, name in kept.items()]), ["id", "digest"])
    trees = _forest(leaves, fan_out, height)
    subroots = trees[-1].select(F.lit("").alias("group_key"), F.col("group_key").alias("of"), "digest")
    top = _forest(numbered(subroots, ["of"]), fan_out, height)
    root = top[-1].select("group_key", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    roots = stored(_prove(top, root, fan_out, height).select(F.col("of").alias("group_key"), F.col("digest").alias("subroot"), "root", "proof"), "roots")
    return _prove(trees, roots, fan_out, height).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(k).alias(name) for k, name in kept.items()])
