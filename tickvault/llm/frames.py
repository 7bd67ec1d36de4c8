"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickvault.session import checkpoint_root

#: White space between words: the space and the control characters TAB to CR.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the cluster's shared checkpoint folder and read back.

    Cuts the lineage with a table that survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """How many shuffle partitions the session is sized for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                most: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of about ``most`` bytes of text: the rows, all text bytes, and where each text begins (and the last ends).

    A null text has no bytes.  A text longer than ``most`` comes alone.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1])
        ends = np.cumsum(sizes)
        at = 0
        while at < len(column):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = column.slice(at, to - at)
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + len(part) + 1]
            data = part.buffers()[2]
            raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
            yield batch.slice(at, to - at), raw, offsets - offsets[0]
            at = to
