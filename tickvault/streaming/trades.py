"""Operators on the trade-message stream; each works on a streaming or a batch DataFrame.

A trade message is a JSON object whose keys differ only by letter case
(``e``/``E``, ``t``/``T``, ``m``/``M``).  It is parsed with a typed schema that
names all eleven keys exactly and then renamed by position, so no field is
ever looked up by an ambiguous name; a key holding the wrong JSON type reads as
NULL.  A message counts only when the whole text
is one JSON object and its ``e`` is
``"trade"``; control replies and truncated or padded text are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickvault.functions.parsing import DECIMAL, parse_decimal
from tickvault.functions.time import calendar_parts, epoch_ms_to_timestamp
from tickvault.operators.market import bar_aggregates

# The eleven keys of a trade message, as sent, with their JSON types.
MESSAGE_SCHEMA = (
    "STRUCT<e: STRING, E: BIGINT, s: STRING, t: BIGINT, p: STRING, q: STRING, b: BIGINT, a: BIGINT, "
    "T: BIGINT, m: BOOLEAN, M: BOOLEAN>"
)
# The same fields under unambiguous names, matched by position.
RENAMED = (
    "STRUCT<event_type: STRING, event_ms: BIGINT, symbol: STRING, trade_id: BIGINT, price_text: STRING, "
    "qty_text: STRING, buyer_order_id: BIGINT, seller_order_id: BIGINT, trade_ms: BIGINT, "
    "is_buyer_maker: BOOLEAN, is_best_match: BOOLEAN>"
)

PARSED_COLUMNS = [
    "topic_partition", "topic_offset", "broker_timestamp", "event_type", "event_time", "symbol", "trade_id",
    "price", "qty", "buyer_order_id", "seller_order_id", "trade_time", "is_buyer_maker", "is_best_match",
]

FEATURE_COLUMNS = [
    "topic_partition", "topic_offset", "symbol", "trade_id", "year", "month", "day", "hour", "minute",
    "second", "qty", "price",
]


def _text_key(doc: Column, key: str, parsed: Column) -> Column:
    """``parsed`` when the key holds a JSON string; a number or other type there gives NULL.

    The typed reader copies any scalar into a string field, so the key's JSON
    type is read from the variant form of the message.
    """
    kind = F.schema_of_variant(F.variant_get(doc, f"$.{key}", "variant"))
    return F.when(kind == F.lit("STRING"), parsed)


def _as_first_item(value: Column) -> Column:
    """The text as the first item of a list whose second item is ours; the parser stops after the first value of a text."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(', "end"]')))


def _whole_object(value: Column, items: Column) -> Column:
    """The text as a variant when it is one JSON object and nothing else; NULL otherwise.  ``items`` is :func:`_as_first_item`."""
    one = F.ltrim(value).startswith("{") & (F.try_variant_get(items, "$[1]", "string") == F.lit("end"))
    return F.when(one, F.variant_get(items, "$[0]", "variant"))


def parse_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Trade messages parsed and flattened; malformed and control messages dropped."""
    m = F.from_json(F.col("value"), MESSAGE_SCHEMA).cast(RENAMED)
    doc = F.col("doc")
    text = {
        "event_type": _text_key(doc, "e", F.col("m.event_type")),
        "symbol": _text_key(doc, "s", F.col("m.symbol")),
        "price_text": _text_key(doc, "p", F.col("m.price_text")),
        "qty_text": _text_key(doc, "q", F.col("m.qty_text")),
    }
    extra = [text["price_text"].alias("price_text"), text["qty_text"].alias("qty_text")] if keep_text else []
    # A message is one row of a generator, since a filter on plain columns would parse the text again for every use.
    read = F.inline(F.array(F.struct(_as_first_item(F.col("value")).alias("items"), m.alias("m"))))
    return (
        messages.select("topic_partition", "topic_offset", "timestamp", "value", read)
        .select("*", _whole_object(F.col("value"), F.col("items")).alias("doc"))
        .where(doc.isNotNull() & (text["event_type"] == F.lit("trade")))
        .select(
            "topic_partition",
            "topic_offset",
            F.col("timestamp").alias("broker_timestamp"),
            text["event_type"].alias("event_type"),
            epoch_ms_to_timestamp("m.event_ms").alias("event_time"),
            text["symbol"].alias("symbol"),
            "m.trade_id",
            parse_decimal(text["price_text"]).alias("price"),
            parse_decimal(text["qty_text"]).alias("qty"),
            "m.buyer_order_id",
            "m.seller_order_id",
            epoch_ms_to_timestamp("m.trade_ms").alias("trade_time"),
            "m.is_buyer_maker",
            "m.is_best_match",
            *extra,
        )
    )


def complete_trades(parsed: DataFrame) -> DataFrame:
    """Parsed trades with trade time, price and quantity all present."""
    return parsed.where(F.col("trade_time").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull())


def trade_features(parsed: DataFrame) -> DataFrame:
    """Per-trade model features: calendar parts of the trade time, quantity and price as double."""
    return complete_trades(parsed).select(
        "topic_partition",
        "topic_offset",
        "symbol",
        "trade_id",
        *calendar_parts("trade_time"),
        F.col("qty").cast(DoubleType()).alias("qty"),
        F.col("price").cast(DoubleType()).alias("price"),
    )


def distinct_trades(trades: DataFrame, lateness: str) -> DataFrame:
    """Complete trades with redeliveries removed, keeping state only within the lateness bound.

    A redelivery repeats the message text, so it carries the same trade time;
    deduplicating within the watermark bounds the state to the trades of the
    last ``lateness`` of event time.
    """
    return trades.withWatermark("trade_time", lateness).dropDuplicatesWithinWatermark(["symbol", "trade_id"])


def second_bars(trades: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """One-second tumbling windows per symbol, emitted once the watermark passes them.

    Same aggregates as the batch training bars: exact decimal sum of quantity
    and mean price, each rounded half-up to six places, then double.
    """
    bars = (
        distinct_trades(complete_trades(trades), lateness)
        .groupBy("symbol", F.window("trade_time", "1 second").alias("w"))
        .agg(*bar_aggregates())
    )
    return bars.select(
        "symbol", F.col("w.start").alias("window_start"), *calendar_parts("w.start"), "qty", "price", "n_trades"
    )


def minute_counts(trades: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """One-minute windows per symbol: distinct trades and exact volume."""
    counts = (
        distinct_trades(complete_trades(trades), lateness)
        .groupBy("symbol", F.window("trade_time", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_trades"),
            F.sum("qty").try_cast(DECIMAL).alias("volume"),
        )
    )
    return counts.select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_trades", "volume"
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id): the fields of its first delivery and the number of deliveries.

    An aggregation keyed by the trade; in update mode each micro-batch emits
    the keys it touched with their state so far.
    """
    order = F.struct("broker_timestamp", "topic_partition", "topic_offset")
    fields = F.struct("broker_timestamp", "event_time", "price", "qty", "trade_time", "is_buyer_maker")
    return (
        parsed.where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
        .groupBy("symbol", "trade_id")
        .agg(F.min_by(fields, order).alias("f"), F.count(F.lit(1)).cast("bigint").alias("deliveries"))
        .select(
            "symbol", "trade_id", "f.broker_timestamp", "f.event_time", "f.price", "f.qty", "f.trade_time",
            "f.is_buyer_maker", "deliveries",
        )
    )


def keyed_latest(parsed_with_text: DataFrame) -> DataFrame:
    """Per symbol and second: key ``SYMBOL:yyyy-MM-dd-HH-mm-ss`` and the last trade's ``qty,price`` text.

    The last trade is the one with the largest trade id; redeliveries carry the
    same text, so they change nothing.
    """
    t = complete_trades(parsed_with_text)
    second = F.date_format("trade_time", "yyyy-MM-dd-HH-mm-ss")
    return (
        t.groupBy("symbol", second.alias("second"))
        .agg(F.max_by(F.concat_ws(",", "qty_text", "price_text"), "trade_id").alias("value"))
        .select(F.concat_ws(":", "symbol", "second").alias("key"), "symbol", "value")
    )


def list_payloads(features: DataFrame) -> DataFrame:
    """Each complete message's features as JSON text."""
    payload = F.to_json(
        F.struct("symbol", "trade_id", "year", "month", "day", "hour", "minute", "second", "qty", "price"),
        {"ignoreNullFields": "false"},
    )
    return features.select("topic_partition", "topic_offset", payload.alias("payload"))


def subscribed(messages: DataFrame, symbols: list[str]) -> DataFrame:
    """Well-formed messages whose ``s`` is a JSON string in ``symbols`` (exact text); redeliveries kept."""
    doc = F.col("doc")
    s = _text_key(doc, "s", F.variant_get(doc, "$.s", "string"))
    return (
        messages.select("topic_partition", "topic_offset", "value", _whole_object(F.col("value"), _as_first_item(F.col("value"))).alias("doc"))
        .where(doc.isNotNull() & s.isin(*symbols))
        .select("topic_partition", "topic_offset", s.alias("symbol"), "value")
    )


def raw_relay(messages: DataFrame) -> DataFrame:
    """Every message unchanged, as the one field ``data``."""
    return messages.select("topic_partition", "topic_offset", F.col("value").alias("data"))
