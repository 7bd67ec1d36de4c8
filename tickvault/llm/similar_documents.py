"""Near copies of documents: sketched word shingles, banding, and exact comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import read_table, stored, text_slices
from tickvault.llm.links import connected_components
from tickvault.llm.shingles import shingle_sets, similarity_sketches

#: Coordinates of a sketch, and how many of them make a band.  Sets of similarity 0.8 share no band
#: once in 20,000 pairs, sets of 0.85 once in 2 million.
SKETCH, BAND = 125, 5
#: A group of candidates with more texts than this is compared band by band, in blocks of about so many texts and shingles at most.
LARGE_GROUP, BLOCK_SHINGLES = 2000, 4_000_000
BUCKET = ["band", "value"]
#: Bits of the filter that finds the rows of wanted ids (4 MB).
FILTER_BITS = 1 << 25


def first_shared(same: np.ndarray) -> np.ndarray:
    """The first band that two sketches share, given where they agree; 0 if there is none."""
    return same.reshape(len(same), SKETCH // BAND, BAND).all(2).argmax(1)


def similar_groups(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None, band: int | None = None) -> np.ndarray:
    """The group of each set (sorted hashes) when all pairs of ``percent`` similarity are joined.

    A pair that earlier links connect already is skipped, and so is one whose sets begin in the same ``group``.  The others are compared in full unless their sketches
    agree on so few coordinates that they cannot be similar (4 standard deviations).  With ``band``, pairs whose first shared band is another are
    left to the task of that band.
    """
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = similarity_sketches(np.concatenate(sets), begins, SKETCH).astype(np.uint32)
    size, share = np.diff(begins), percent / 100
    least = SKETCH * (share - 4 * (share * (1 - share) / SKETCH) ** 0.5)
    group = np.arange(len(sets)) if group is None else group.copy()
    for i in range(1, len(sets)):
        able = np.flatnonzero((group[:i] != group[i]) & (np.minimum(size[:i], size[i]) * 100 >= percent * np.maximum(size[:i], size[i])))
        same = sketches[able] == sketches[i]
        if band is not None:
            here = first_shared(same) == band
            able, same = able[here], same[here]
        agree = same.sum(1)
        near = np.argsort(-agree, kind="stable")[: int((agree >= least).sum())]
        for j in able[near]:
            if group[i] != group[j]:
                both = np.searchsorted(sets[j], sets[i])
                common = int((sets[j][np.minimum(both, size[j] - 1)] == sets[i]).sum())
                if 100 * common >= percent * (size[i] + size[j] - common):
                    group[group == group[i]] = group[j]
    return group


def likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose id is in ``wanted``, and few others: a join after it need not shuffle the rest.

    The ids are marked in a bitmap of fixed size, however many there are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = wanted.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("marks"))
    placed = rows.withColumns({"part": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    marked = F.expr("shiftright(cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) & 1 = 1")
    return placed.join(F.broadcast(marks), "part").where(marked).select(rows.columns)


def _blocks() -> Column:
    """How many blocks the texts of a group make."""
    return F.ceil(F.greatest(F.count("*") / LARGE_GROUP, F.sum("n_shingles") / BLOCK_SHINGLES))


def blocks(members: DataFrame) -> DataFrame:
    """``members`` (id, band, value, least, n_shingles) with each bucket dealt into blocks: a task compares one.

    The text ``least`` of a bucket is in all its blocks, so that what is similar to it comes together.
    """
    sizes = members.groupBy(BUCKET).agg(_blocks().alias("blocks"), F.min("least").alias("centre"))
    zero = F.lit(0).cast("long")
    dealt = members.join(sizes, BUCKET).where("id <> centre").select(
        "id", F.col("id").alias("component"), *BUCKET, F.pmod(F.xxhash64("id"), "blocks").alias("x"), zero.alias("y"))
    return dealt.union(sizes.select("centre", "centre", *BUCKET, F.explode(F.sequence(zero, F.col("blocks") - 1)), zero))


def block_pairs(members: DataFrame) -> DataFrame:
    """Tasks in which any two members of a bucket and of different components meet.

    The texts outside a bucket's largest component are dealt into the first blocks, and that component into the others.  Each of
    the first blocks meets every block; two blocks of the largest component never meet.
    """
    parts = members.groupBy(*BUCKET, "component").agg(F.count("*").alias("n"))
    main = parts.groupBy(BUCKET).agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    marked = members.join(main, BUCKET).withColumn("rest", F.col("component") != F.col("main"))
    sizes = marked.groupBy(*BUCKET, "rest").agg(_blocks().alias("blocks")).groupBy(BUCKET).agg(
        F.max(F.when(F.col("rest"), F.col("blocks"))).alias("firsts"), F.max(F.when(~F.col("rest"), F.col("blocks"))).alias("others"))
    block = F.xxhash64("id")
    dealt = marked.join(sizes, BUCKET).withColumn(
        "own", F.when(F.col("rest"), F.pmod(block, "firsts")).otherwise(F.col("firsts") + F.pmod(block, "others")))
    last = F.col("firsts") + F.when(F.col("rest"), F.col("others")).otherwise(0) - 1
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return met.select("id", "component", *BUCKET, F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"))


def partners(table: pa.Table, percent: int) -> pa.Table:
    """The rows of a task whose text may be similar to one of another component, judged by their short sketches.

    A pair that shares several bands counts in the first alone, so it is compared in full only once.
    """
    band, share = table["band"][0].as_py(), percent / 100
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), SKETCH)
    least = SKETCH * (share - 4 * (share * (1 - share) / SKETCH) ** 0.5)
    names, component, sizes = np.unique(table["component"].to_numpy(), return_inverse=True, return_counts=True)
    rest, needed = np.flatnonzero(component != sizes.argmax()), np.zeros(len(table), bool)
    for i in rest:
        same = sketches == sketches[i]
        able = np.flatnonzero((component != component[i]) & (same.sum(1) >= least))
        first = first_shared(same[able])
        needed[able[first == band]] = True
        needed[i] |= bool((first == band).any())
    return table.filter(pa.array(needed)).drop_columns("sketch")


def link_large(members: DataFrame, compare: Callable[..., DataFrame], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect ``members`` (id, band, value, least, n, n_shingles) as all similar pairs within buckets would.

    First each text is compared within a block of its largest bucket.  What is still apart in a bucket
    meets block by block: ``choose`` picks the texts that may link there, and only those are compared in full.
    """
    home = members.groupBy("id").agg(F.max(F.struct("n", "band", "value", "least", "n_shingles")).alias("h")).select("id", "h.*")
    links = stored(compare(blocks(home)), "links")
    named = connected_components(links)
    now = stored(members.join(named, members["id"] == named["node"], "left").select(
        "id", *BUCKET, "n_shingles", F.coalesce("component", "id").alias("component")), "members")
    return links.union(compare(choose(block_pairs(now)), True))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of texts whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Returns ``id_col``, n_shingles, component_id (the smallest id reachable by links) and kept (whether that is
    the row's own).  A-Z count as a-z.  A text with fewer words is one shingle; null texts and texts without words have none and
    link with nothing; rows with null ids keep a null component.  Repeated rows share a result.  Other columns are ignored.

    Texts with equal sets are joined first.  Texts that share a band of their sketches are candidates; each group of
    candidates meets in one task, which compares the full sets.  Large groups are spread over tasks of bounded size.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches, most=2 << 20):
            values, begins = shingle_sets(raw, offsets, words)
            sketches = similarity_sketches(values, begins, SKETCH)
            bands = [[int.from_bytes(hashlib.blake2b(s[b: b + BAND].tobytes(), digest_size=8).digest(), "little", signed=True)
                      for b in range(0, SKETCH, BAND)] if n else None for s, n in zip(sketches, np.diff(begins))]
            same = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() if b > a else None
                    for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(begins), pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array([s.tobytes() for s in sketches.astype(np.uint8)], pa.binary())],
                ["id", "n_shingles", "same", "bands", "sketch"])

    def compare(table: pa.Table, one_band: bool) -> pa.Table:
        ids, sets = table["id"].to_pylist(), []
        for _, raw, offsets in text_slices(iter(table.combine_chunks().to_batches()), most=2 << 20):
            values, begins = shingle_sets(raw, offsets, words)
            sets += np.split(values, begins[1:-1])
        before = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        group = similar_groups(sets, percent, before, table["band"][0].as_py() if one_band else None)
        # One text of each component is linked with the smallest such text of its group.
        ids, one = np.array(ids), np.unique(before, return_index=True)[1]
        order = one[np.lexsort((ids[one], group[one]))]
        _, first, place = np.unique(group[order], return_index=True, return_inverse=True)
        a, b = ids[order], ids[order][first][place]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    def compared(tasks: DataFrame, one_band: bool = False) -> DataFrame:
        tasks = stored(tasks, "tasks")
        return likely(rows, tasks).join(tasks, "id").groupBy(*BUCKET, "x", "y").applyInArrow(lambda table: compare(table, one_band), "a long, b long")

    def chosen(tasks: DataFrame) -> DataFrame:
        task = ["id", "component", *BUCKET, "x", "y"]
        tasks = stored(tasks, "tasks")
        short = likely(sketched.select("id", "sketch"), tasks).dropDuplicates(["id"])
        return tasks.join(short, "id").select(*task, "sketch").groupBy(*BUCKET, "x", "y").applyInArrow(
            lambda table: partners(table, percent), "id long, component long, band int, value long, x long, y long")

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(rows.mapInArrow(sketch, "id long, n_shingles long, same binary, bands array<long>, sketch binary"), "sketches")
    # One text stands for all with its set.
    first = sketched.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("first"), F.first("bands").alias("bands"),
                                                                      F.first("n_shingles").alias("n_shingles"))
    first = stored(first, "sets")
    banded = first.select("first", "n_shingles", F.posexplode("bands").alias("band", "value"))
    bucket = Window.partitionBy("value", "band")
    members = stored(banded.withColumns({"least": F.min("first").over(bucket), "n": F.count("*").over(bucket)}).where("n > 1"), "bands")
    groups = connected_components(members.select(F.col("first").alias("a"), F.col("least").alias("b")).distinct())
    large = groups.groupBy("component").count().where(F.col("count") > LARGE_GROUP).select("component")
    zero = F.lit(0).cast("long")
    links = compared(groups.join(large, "component", "left_anti").select(
        F.col("node").alias("id"), F.col("node").alias("component"), F.lit(-1).alias("band"), F.col("component").alias("value"),
        zero.alias("x"), zero.alias("y")))
    if not large.isEmpty():
        in_large = groups.join(large, "component", "left_semi").select(F.col("node").alias("first"))
        links = links.union(link_large(stored(members.join(in_large, "first", "left_semi").select(
            F.col("first").alias("id"), *BUCKET, "least", "n", "n_shingles"), "large"), compared, chosen))
    linked = connected_components(links)
    named = first.join(linked, first["first"] == linked["node"], "left").select(
        "same", F.coalesce("component", "first").alias("component_id"))
    every = sketched.select("id", "n_shingles", "same").join(named, "same", "left")
    component = F.coalesce("component_id", "id")
    return every.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles are at least 85 % similar."""
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=85)
