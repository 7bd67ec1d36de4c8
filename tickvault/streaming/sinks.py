"""Stream sinks with checkpoints and exactly-once output tables.

Outputs are Parquet tables under a folder the caller names (by default under
the cluster's shared checkpoint directory), so a restarted query resumes from
its checkpoint and neither loses nor repeats rows:

* append outputs use the file sink, whose commit log makes each micro-batch
  visible exactly once;
* outputs delivered to an external store go through ``foreachBatch``: each
  batch is written to its own ``batch_id=N`` folder with overwrite (a replayed
  batch replaces itself) and then handed to the store, one client per
  partition, never one per row.  A key-value store sees each row at least once, which
  changes nothing in it; a stream store sees each entry once (:func:`stream_append`).

``trigger="available"`` processes what has arrived and stops (offline runs and
tests); a duration such as ``"10 seconds"`` keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.session import scratch_dir

ClientFactory = Callable[[], object]
Deliver = Callable[[object, Iterable[Row]], None]


def _trigger(writer, trigger: str):
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; new ones under the shared checkpoint directory when not given."""
    if output is None or checkpoint is None:
        base = scratch_dir(spark, name)
        output = output or f"{base}/output"
        checkpoint = checkpoint or f"{base}/checkpoint"
    return output, checkpoint


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which state of several variables needs."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def append_to_table(
    stream: DataFrame, output: str, checkpoint: str, trigger: str = "available", name: str | None = None
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table through the file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def _deliver_partitions(client_factory: ClientFactory, deliver: Deliver):
    def run(rows: Iterable[Row]) -> None:
        client = client_factory()
        try:
            deliver(client, rows)
        finally:
            close = getattr(client, "close", None)
            if callable(close):
                close()

    return run


def batches_to_table(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = "append",
    trigger: str = "available",
    client_factory: ClientFactory | None = None,
    deliver: Deliver | None = None,
    show: bool = False,
    name: str | None = None,
    in_order: bool = False,
) -> StreamingQuery:
    """Write each micro-batch to ``output/batch_id=N`` and optionally deliver it to an external store.

    ``mode`` is the streaming output mode: ``append`` for rows that never
    change, ``update`` for keyed rows that later batches replace.  ``in_order`` hands over the messages of each topic partition together, by
    offset.  ``show`` prints some rows of each micro-batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        folder, schema = f"{output}/batch_id={batch_id}", batch.schema
        batch.write.mode("overwrite").parquet(folder)
        batch = batch.sparkSession.read.schema(schema).parquet(folder)  # deliver what was written, without computing it again
        if client_factory is not None and deliver is not None:
            if in_order:
                batch = batch.repartition("topic_partition").sortWithinPartitions("topic_partition", "topic_offset")
            batch.foreachPartition(_deliver_partitions(client_factory, deliver))
        if show:
            batch.show(20, truncate=False)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def _send(client, rows: Iterable[Row], put: Callable, size: int = 1000) -> None:
    """Hand rows to a client one by one, or through its pipeline in pieces of ``size``."""
    rows = iter(rows)
    while piece := list(islice(rows, size)):
        pipe = client.pipeline() if hasattr(client, "pipeline") else client
        for r in piece:
            put(pipe, r)
        if pipe is not client:
            pipe.execute()


def store_set(client, rows: Iterable[Row]) -> None:
    """Deliver (key, value) rows to a key-value client with ``set``."""
    _send(client, rows, lambda pipe, r: pipe.set(r["key"], r["value"]))


def store_push(list_name: str) -> Deliver:
    """Deliver payloads to the end of a list."""
    return lambda client, rows: _send(client, rows, lambda pipe, r: pipe.rpush(list_name, r["payload"]))


def stream_append(stream_name: str, fields: list[str]) -> Deliver:
    """Append each row to an external stream as a map of ``fields``, once, even if its batch is delivered again.

    Each topic partition has its own stream, ``stream_name:partition``, whose entry ids are the messages' offsets: what the stream already holds is
    skipped.  The rows must come in order (``in_order``).  Null fields are left out.
    """
    def deliver(client, rows: Iterable[Row]) -> None:
        for partition, part in groupby(rows, key=lambda r: r["topic_partition"]):
            name = f"{stream_name}:{partition}"
            newest = client.xrevrange(name, count=1)
            entry = newest[0][0] if newest else "0-0"
            held = int((entry.decode() if isinstance(entry, bytes) else entry).split("-")[0])
            # Ids begin at 1, as an entry cannot be named 0-0.
            _send(client, (r for r in part if r["topic_offset"] + 1 > held), lambda pipe, r: pipe.xadd(
                name, {f: str(r[f]) for f in fields if r[f] is not None}, id=f"{r['topic_offset'] + 1}-0"))

    return deliver


def read_appended(spark: SparkSession, output: str, schema) -> DataFrame:
    """All rows of an append table (empty with ``schema`` when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """All rows written by ``batches_to_table`` in append mode, without the batch column."""
    return read_appended(spark, output, schema).select(*schema.fieldNames())


def read_latest(spark: SparkSession, output: str, schema, keys: list[str]) -> DataFrame:
    """The final state of an update table: for each key, its row from the latest batch."""
    from pyspark.sql.types import LongType, StructField, StructType

    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    rows = read_appended(spark, output, with_batch)
    rest = [c for c in schema.fieldNames() if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), "batch_id").alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
        .select(*schema.fieldNames())
    )
