"""The warehouse's trades, kept current from the live feed between daily loads.

Messages are appended to the warehouse's ``feed_trades`` as they arrive, each micro-batch to a folder of its own, so a restart neither
loses nor repeats one.  The daily load goes on filling the ``trades`` table from the lake.  :func:`live_trades` puts both together: a trade
that the lake has counts as the lake has it, whichever of the two came first; any other counts as it was first delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.functions.parsing import exact_product
from tickvault.plans.warehouse import Warehouse, skip_loaded_trades
from tickvault.streaming import sinks
from tickvault.streaming.trades import parse_messages

ORDER = ["broker_timestamp", "topic_partition", "topic_offset"]
FEED_TRADES = StructType(schemas.WH_TRADES.fields + [
    schemas.StructField("broker_timestamp", schemas.TS), schemas.StructField("topic_partition", schemas.I),
    schemas.StructField("topic_offset", schemas.L)])


def feed_trades(messages: DataFrame) -> DataFrame:
    """The feed's trades as warehouse rows, with their place in the stream; redeliveries kept."""
    parsed = parse_messages(messages).where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    return parsed.withColumn("quote_qty", exact_product(F.col("price"), F.col("qty"))).select(*FEED_TRADES.fieldNames())


def follow_feed(warehouse: Warehouse, messages: DataFrame, trigger: str = "available") -> StreamingQuery:
    """Append the feed's trades to the warehouse; a later call resumes where this one stopped."""
    return sinks.batches_to_table(feed_trades(messages), f"{warehouse.root}/feed_trades", f"{warehouse.root}/feed_checkpoint", trigger=trigger)


def live_trades(warehouse: Warehouse) -> DataFrame:
    """Every trade once, from the lake where it has landed there, else from the feed, with its ``source``.

    Only partitions of the loaded trades whose ids reach those of the feed are compared with it.
    """
    values = [c for c in schemas.WH_TRADES.fieldNames() if c not in ("symbol", "trade_id")]
    delivered = sinks.read_batches(warehouse.spark, f"{warehouse.root}/feed_trades", FEED_TRADES)
    first = delivered.groupBy("symbol", "trade_id").agg(F.min_by(F.struct(*values), F.struct(*ORDER)).alias("t")).select(
        "symbol", "trade_id", *[f"t.{c}" for c in values])
    ahead = skip_loaded_trades(warehouse, first, delivered.select("symbol", F.col("trade_id").alias("id")))
    columns = schemas.WH_TRADES.fieldNames()
    return warehouse.table("trades").select(*columns, F.lit("lake").alias("source")).union(ahead.select(*columns, F.lit("feed").alias("source")))
