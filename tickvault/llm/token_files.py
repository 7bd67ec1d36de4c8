"""Token files: the ids of a corpus in document order, range coded in blocks that can be read alone."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm import bpe
from tickvault.llm.frames import read_table
from tickvault.llm.token_coder import decode_blocks, encode_blocks
from tickvault.session import checkpoint_root

#: Ids of one row of a file, coded together: the more, the faster.  A document longer than this has a row of its own.
GROUP = 8_000_000
FILE_SCHEMA = ("part int, nth int, doc_ids array<long>, counts array<long>, n_ids long, "
               "block_sizes array<long>, block_sums array<long>, data binary")


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Writes the ids of every text, each followed by ``end_id``, in ascending order of ``id_col``.

    The files are Parquet; ``part`` and ``nth`` order their rows.  A row holds whole documents: their ids and token counts, and the
    coded blocks with their sizes and checksums.  A null text is empty, and an empty text has only its end id.  Null ids come first; repeated
    rows are written again.  A vocabulary with ids from 65,536 on raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, nth = bpe.load(vocabulary), 0
        if max(len(vocab.table) - 1, end_id) > 0xFFFF:
            raise ValueError("token files hold ids below 65,536; this vocabulary has larger ones")
        held: list[tuple[int, int, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate([i for *_, i in held])
            data, sizes, sums = encode_blocks(ids)
            return pa.RecordBatch.from_pylist([{
                "part": held[0][0], "nth": nth, "doc_ids": [d for _, d, _ in held], "counts": [len(i) for *_, i in held],
                "n_ids": len(ids), "block_sizes": sizes.tolist(), "block_sums": sums.tolist(), "data": data}], schema)

        size = 0
        for batch in batches:
            for part, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(vocab.encode_array(text or ""), end_id).astype(np.uint16)
                if held and size + len(ids) > GROUP:
                    yield row()
                    held, size, nth = [], 0, nth + 1
                held.append((part, doc, ids))
                size += len(ids)
        if held:
            yield row()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("doc_ids", longs), ("counts", longs), ("n_ids", pa.int64()),
                        ("block_sizes", longs), ("block_sums", longs), ("data", pa.binary())])
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc").select(F.spark_partition_id(), "doc", "text"))
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, keep_ids: bool = True, id_col: str = "doc_id") -> DataFrame:
    """The documents of token files: ``id_col``, start (ids before it), n_tokens, ids_crc32 and, with ``keep_ids``, ids.

    ids_crc32 is over the ids as little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # Where each part begins is a sum over one row a part; where each row begins, a sum within its part.
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("of_part"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("of_part").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = rows.select("part", "nth", "n_ids").join(parts, "part").select(
        "part", "nth", (F.col("part_start") + F.coalesce(
            F.sum("n_ids").over(before.partitionBy("part").orderBy("nth")), F.lit(0))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                r = batch.slice(k, 1).to_pylist()[0]
                ids = decode_blocks(r["data"], np.array(r["block_sizes"]), np.array(r["block_sums"]), r["n_ids"]).astype("<u4")
                ends = np.cumsum(r["counts"])
                each = np.split(ids, ends[:-1])
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(r["start"] + ends - r["counts"], pa.int64()),
                           pa.array(r["counts"], pa.int64()), pa.array([zlib.crc32(i.tobytes()) for i in each], pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "start", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids
    schema = f"`{id_col}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return rows.join(starts, ["part", "nth"]).select(
        "doc_ids", "counts", "n_ids", "block_sizes", "block_sums", "data", "start").mapInArrow(run, schema)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all ``documents`` as token files under the shared checkpoint folder and reads them back."""
    path = f"{checkpoint_root(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, root, "documents"), path, bpe.default_vocabulary())
    return read_tokens(spark, path, keep_ids=False)
