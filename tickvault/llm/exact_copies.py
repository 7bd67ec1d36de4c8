"""Exact copies of texts, found with counting quotient filters and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.frames import partitions, read_table, stored

#: DuckDB: each document with the copy of its text that stays.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with the sum of each one's counts.

    The stable sort merges runs that are sorted already, so joining filters costs one pass over them.
    """
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])[: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def pack(fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> dict[int, tuple[bytes, bytes]]:
    """The filter as one run per occupied quotient: sorted remainders and their counters."""
    rest = np.uint64(64 - quotient_bits)
    quotient = (fingerprints >> rest).astype(np.int64) if quotient_bits else np.zeros(len(fingerprints), np.int64)
    remainder = fingerprints & np.uint64((1 << int(rest)) - 1)
    cuts = np.flatnonzero(np.diff(quotient)) + 1
    return {int(quotient[a]): (remainder[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
            for a, b in zip([0, *cuts], [*cuts, len(quotient)]) if b > a}


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of column ``fp`` (64-bit) that occur more than once.

    Each partition builds a counting quotient filter.  Runs of one quotient range meet in
    one task, where their sorted remainders merge without loss and the counters add up.
    """
    bits = max(1, (partitions(fingerprints.sparkSession) - 1).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        values = np.concatenate(held)
        runs = pack(*counted(values, np.ones(len(values), np.int64)), bits)
        if runs:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(runs), pa.int64()), pa.array([r for r, _ in runs.values()], pa.binary()),
                 pa.array([c for _, c in runs.values()], pa.binary())], ["quotient", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        remainders, counts = counted(remainders, counts)
        quotient = np.uint64(table["quotient"][0].as_py()) << np.uint64(64 - bits)
        return pa.table({"fp": (remainders[counts > 1] | quotient).view(np.int64)})

    runs = fingerprints.select("fp").mapInArrow(build, "quotient long, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInArrow(merge, "fp long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document the copy of its text that stays: the one with the largest id.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256.  Texts are equal when
    their bytes are; a null text counts as empty, and empty texts are copies of one another.  Only texts whose
    fingerprint a quotient filter counted more than once are compared by their bytes.  Repeated
    rows of one document count towards group_size and share its result; a null id is
    kept only if no other copy has one.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("fp", F.xxhash64("body"))
    repeated = repeated_fingerprints(rows.select("fp"))
    suspects = stored(rows.join(repeated, "fp"), "suspects")
    groups = suspects.groupBy("fp", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    copies = (suspects.join(groups.where("n > 1"), ["fp", "body"]).select("id", "fp", "keep_id", "n")
              .dropDuplicates(["id", "fp"]).withColumnsRenamed({"id": "copy_id", "fp": "copy_fp"}))
    every = rows.select("id", "fp", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
    found = every.join(copies, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("fp") == F.col("copy_fp")), "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays for every row of ``documents``."""
    return exact_copies(read_table(spark, root, "documents"))
