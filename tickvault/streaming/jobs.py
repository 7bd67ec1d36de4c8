"""Streaming jobs over the live trade feed.

Each job reads the message stream (the lake's ``trade_stream`` capture when
given a lake root), runs as a checkpointed Structured Streaming query and
returns the rows it has written.  With ``trigger="available"`` (the default)
the query processes everything that has arrived and stops; pass a duration
to keep it running.  Passing the same ``output`` and ``checkpoint`` again
resumes where the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickvault import config
from tickvault.functions.parsing import DECIMAL, parse_decimal
from tickvault.functions.time import epoch_ms_to_timestamp
from tickvault.plans import training
from tickvault.session import prepare, scratch_dir
from tickvault.sources.lake import first_root, read_lake
from tickvault.streaming import sinks, tickers
from tickvault.streaming import trades as ops
from tickvault.streaming.sources import stream_messages as messages


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


S, L, I, B, TS, D = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType(), DoubleType()
_PARTS = [("year", I), ("month", I), ("day", I), ("hour", I), ("minute", I), ("second", I)]

PARSED = _fields(
    ("topic_partition", I), ("topic_offset", L), ("broker_timestamp", TS), ("event_type", S), ("event_time", TS),
    ("symbol", S), ("trade_id", L), ("price", DECIMAL), ("qty", DECIMAL), ("buyer_order_id", L),
    ("seller_order_id", L), ("trade_time", TS), ("is_buyer_maker", B), ("is_best_match", B),
)
FEATURES = _fields(("topic_partition", I), ("topic_offset", L), ("symbol", S), ("trade_id", L), *_PARTS,
                   ("qty", D), ("price", D))
BARS = _fields(("symbol", S), ("window_start", TS), *_PARTS, ("qty", D), ("price", D), ("n_trades", L))
MINUTES = _fields(("symbol", S), ("window_start", TS), ("window_end", TS), ("n_trades", L), ("volume", DECIMAL))
FIRST = _fields(("symbol", S), ("trade_id", L), ("broker_timestamp", TS), ("event_time", TS), ("price", DECIMAL),
                ("qty", DECIMAL), ("trade_time", TS), ("is_buyer_maker", B), ("deliveries", L))
KEYED = _fields(("key", S), ("symbol", S), ("value", S))
PAYLOADS = _fields(("topic_partition", I), ("topic_offset", L), ("payload", S))
RELAYED = _fields(("topic_partition", I), ("topic_offset", L), ("data", S))
PUBLISHED = _fields(("topic_partition", I), ("topic_offset", L), ("symbol", S), ("value", S))
TICKERS = _fields(("symbol", S), ("open_time", TS), ("close_time", TS), ("open_price", DECIMAL), ("high_price", DECIMAL), ("low_price", DECIMAL),
                  ("last_price", DECIMAL), ("prev_close_price", DECIMAL), ("price_change", DECIMAL), ("price_change_percent", D),
                  ("weighted_avg_price", D), ("volume", DecimalType(38, 10)), ("first_trade_id", L), ("last_trade_id", L), ("trade_count", L))
SCORED_TRADES = _fields(("topic_partition", I), ("topic_offset", L), ("symbol", S), *_PARTS, ("qty", D), ("price", D), ("prediction", D))
SCORED = _fields(("symbol", S), ("window_start", TS), *_PARTS, ("qty", D), ("price", D), ("prediction", D))


def _append_job(spark, stream, schema, name, output, checkpoint, trigger) -> DataFrame:
    output, checkpoint = sinks.locations(spark, name, output, checkpoint)
    q = sinks.append_to_table(stream, output, checkpoint, trigger)
    if trigger == "available":
        q.awaitTermination()
    return sinks.read_appended(spark, output, schema).select(*schema.fieldNames())


def stream_parse_trades(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                        trigger: str = "available") -> DataFrame:
    """Parsed, flattened trade messages (redeliveries kept)."""
    stream = ops.parse_messages(messages(spark, source))
    return _append_job(spark, stream, PARSED, "stream-parse", output, checkpoint, trigger)


def stream_features(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                    trigger: str = "available") -> DataFrame:
    """Per-trade model features of complete messages."""
    stream = ops.trade_features(ops.parse_messages(messages(spark, source)))
    return _append_job(spark, stream, FEATURES, "stream-features", output, checkpoint, trigger)


def stream_second_bars(spark: SparkSession, source, lateness: str = config.STREAM_WATERMARK,
                       output: str | None = None, checkpoint: str | None = None,
                       trigger: str = "available") -> DataFrame:
    """One-second bars, emitted when the lateness bound has passed them."""
    stream = ops.second_bars(ops.parse_messages(messages(spark, source)), lateness)
    return _append_job(spark, stream, BARS, "stream-second-bars", output, checkpoint, trigger)


def stream_minute_counts(spark: SparkSession, source, lateness: str = config.STREAM_WATERMARK,
                         output: str | None = None, checkpoint: str | None = None,
                         trigger: str = "available") -> DataFrame:
    """One-minute trade counts and volumes per symbol."""
    stream = ops.minute_counts(ops.parse_messages(messages(spark, source)), lateness)
    return _append_job(spark, stream, MINUTES, "stream-minute-counts", output, checkpoint, trigger)


def _batch_job(spark, stream, schema, name, output, checkpoint, trigger, mode, keys=None,
               client_factory=None, deliver=None, show=False, in_order=False) -> DataFrame:
    output, checkpoint = sinks.locations(spark, name, output, checkpoint)
    q = sinks.batches_to_table(stream, output, checkpoint, mode, trigger, client_factory, deliver, show, in_order=in_order)
    if trigger == "available":
        q.awaitTermination()
    if keys:
        return sinks.read_latest(spark, output, schema, keys)
    return sinks.read_batches(spark, output, schema)


def stream_dedup_trades(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                        trigger: str = "available") -> DataFrame:
    """One row per trade with its first delivery and delivery count; the table keeps the latest state per key."""
    stream = ops.first_deliveries(ops.parse_messages(messages(spark, source)))
    return _batch_job(spark, stream, FIRST, "stream-dedup", output, checkpoint, trigger, "update",
                      keys=["symbol", "trade_id"])


def stream_ticker_24h(spark: SparkSession, lake: str | Iterable[str], source=None, output: str | None = None, checkpoint: str | None = None,
                      trigger: str = "available") -> DataFrame:
    """Each symbol's ticker of the last 24 hours from the live feed, next to the last one downloaded.

    Null ``downloaded_*`` columns: none was downloaded.  However the feed is cut into micro-batches, the tickers are the same.
    """
    spark = prepare(spark)
    stream = tickers.rolling_tickers(ops.parse_messages(messages(spark, source if source is not None else first_root(lake))))
    with sinks.rocksdb_state(spark):
        live = _batch_job(spark, stream, TICKERS, "stream-ticker", output, checkpoint, trigger, "update", keys=["symbol"])
    downloaded = tickers.newest_downloaded(read_lake(spark, lake, "ticker_24h")).select(
        "symbol", epoch_ms_to_timestamp("closeTime").alias("downloaded_close_time"), parse_decimal("lastPrice").alias("downloaded_last_price"),
        parse_decimal("volume").alias("downloaded_volume"))
    return live.join(downloaded, "symbol", "left")


def stream_keyed_latest(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                        trigger: str = "available", client_factory=None) -> DataFrame:
    """Last trade's ``qty,price`` per symbol and second, written to a key-value store (last write wins)."""
    stream = ops.keyed_latest(ops.parse_messages(messages(spark, source), keep_text=True))
    return _batch_job(spark, stream, KEYED, "stream-keyed", output, checkpoint, trigger, "update", keys=["key"],
                      client_factory=client_factory, deliver=sinks.store_set)


def stream_list_sink(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                     trigger: str = "available", client_factory=None, list_name: str = "trades") -> DataFrame:
    """Every complete message's features as JSON, appended to a list in an external store."""
    stream = ops.list_payloads(ops.trade_features(ops.parse_messages(messages(spark, source))))
    return _batch_job(spark, stream, PAYLOADS, "stream-list", output, checkpoint, trigger, "append",
                      client_factory=client_factory, deliver=sinks.store_push(list_name))


def stream_raw_relay(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                     trigger: str = "available", client_factory=None, stream_name: str = "raw") -> DataFrame:
    """Every raw message, from the earliest offset, appended to an external stream as ``{data: message}``."""
    stream = ops.raw_relay(messages(spark, source))
    return _batch_job(spark, stream, RELAYED, "stream-relay", output, checkpoint, trigger, "append",
                      client_factory=client_factory, deliver=sinks.stream_append(stream_name, ["data"]), in_order=True)


def stream_publish(spark: SparkSession, source, symbols: Sequence[str] = config.DEFAULT_SUBSCRIBED,
                   output: str | None = None, checkpoint: str | None = None, trigger: str = "available",
                   servers: str | None = None, topic: str = "spot.trades.subscribed") -> DataFrame:
    """Well-formed messages of the subscribed symbols, forwarded keyed by symbol.

    With ``servers`` the rows go to a Kafka topic (key = symbol, so each
    symbol's messages stay in one partition and in order); otherwise to a
    Parquet table with the same columns.
    """
    stream = ops.subscribed(messages(spark, source), list(symbols))
    if servers:
        _, checkpoint = sinks.locations(spark, "stream-publish", None, checkpoint)
        q = (
            stream.select(F.col("symbol").alias("key"), "value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
        q = (q.trigger(availableNow=True) if trigger == "available" else q.trigger(processingTime=trigger)).start()
        if trigger == "available":
            q.awaitTermination()
        return stream
    return _append_job(spark, stream, PUBLISHED, "stream-publish", output, checkpoint, trigger)


def score_trade_stream(
    spark: SparkSession,
    lake: str | Iterable[str],
    source=None,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    client_factory=None,
    show: bool = True,
    lateness: str = config.STREAM_WATERMARK,
) -> DataFrame:
    """Score the live stream with the saved price model at the model's grain and deliver the predictions.

    When no saved model is given, one is trained from the lake with the
    default symbol and run date and saved first.  Predictions go to a
    key-value store keyed by ``SYMBOL:second`` (one client per partition) and
    to the returned table; ``show`` prints each micro-batch.
    """
    spark = prepare(spark)
    if model_path is None:
        model_path = scratch_dir(spark, "price-model")
        training.train_and_save(spark, lake, model_path)
    model = training.TrainedModel.load(spark, model_path)
    parsed = ops.parse_messages(messages(spark, source if source is not None else first_root(lake)))
    own = F.col("symbol") == F.lit(model.symbol)
    if model.grain == "second":
        # Filtered after the bars, so that event time follows all symbols as it does for the training bars.
        rows = ops.second_bars(parsed, lateness).where(own)
    else:
        rows = ops.trade_features(parsed).where(own).withColumn(
            "window_start", F.make_timestamp("year", "month", "day", "hour", "minute", "second")
        )
    scored = model.score(rows).select(
        "symbol", "window_start", "year", "month", "day", "hour", "minute", "second", "qty", "price",
        F.col("prediction").cast(DoubleType()).alias("prediction"),
    )
    keyed = scored.withColumn(
        "key", F.concat_ws(":", "symbol", F.date_format("window_start", "yyyy-MM-dd-HH-mm-ss"))
    ).withColumn("value", F.concat_ws(",", "qty", "price", "prediction"))
    out = _batch_job(spark, keyed, StructType(SCORED.fields + [StructField("key", S), StructField("value", S)]),
                     "stream-score", output, checkpoint, trigger, "append",
                     client_factory=client_factory, deliver=sinks.store_set, show=show)
    return out.select(*SCORED.fieldNames())


def append_trade_predictions(
    spark: SparkSession,
    lake: str | Iterable[str],
    source=None,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    client_factory=None,
    stream_name: str = "predictions",
    show: bool = True,
) -> DataFrame:
    """Score every live trade of the model's symbol and append each prediction to an external stream as a map of fields.

    When no saved model is given, one is trained on the single trades of the default symbol and run date and saved first.  Every message
    gives one entry, redeliveries too, and a restart neither loses nor repeats one.  Returns what was appended.
    """
    spark = prepare(spark)
    if model_path is None:
        model_path = scratch_dir(spark, "trade-model")
        training.train_and_save(spark, lake, model_path, grain="trade")
    model = training.TrainedModel.load(spark, model_path)
    if model.grain != "trade":
        raise ValueError(f"the model at {model_path} was trained on rows of one {model.grain}, not on single trades")
    features = ops.trade_features(ops.parse_messages(messages(spark, source if source is not None else first_root(lake))))
    scored = model.score(features.where(F.col("symbol") == F.lit(model.symbol))).select(*SCORED_TRADES.fieldNames())
    fields = [f for f in SCORED_TRADES.fieldNames() if not f.startswith("topic")]
    return _batch_job(spark, scored, SCORED_TRADES, "stream-append-predictions", output, checkpoint, trigger, "append",
                      client_factory=client_factory, deliver=sinks.stream_append(stream_name, fields), show=show, in_order=True)


__all__ = [
    "append_trade_predictions",
    "score_trade_stream", "stream_dedup_trades", "stream_features", "stream_keyed_latest", "stream_list_sink",
    "stream_minute_counts", "stream_parse_trades", "stream_publish", "stream_raw_relay", "stream_second_bars",
    "stream_ticker_24h",
]
