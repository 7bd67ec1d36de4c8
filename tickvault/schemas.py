"""Declared schemas of the raw lake and the typed warehouse.

Raw schemas are the exchange's field names plus the lake columns every landed
row carries: ``symbol``, the run date as zero-padded ``year``/``month``/``day``
strings, the ``run_id`` of the ingest run and ``ingested_at``.  Schemas are
always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
DEC = DecimalType(28, 10)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LAKE_COLUMNS = [("year", S), ("month", S), ("day", S), ("run_id", S), ("ingested_at", TS)]

RAW_TRADES = _struct(
    ("symbol", S), ("id", L), ("price", S), ("qty", S), ("quoteQty", S), ("time", L),
    ("isBuyerMaker", B), ("isBestMatch", B), *LAKE_COLUMNS,
)

# One-minute candles as the exchange returns them: twelve positional fields.
RAW_KLINES = _struct(
    ("symbol", S), ("_1", L), ("_2", S), ("_3", S), ("_4", S), ("_5", S), ("_6", S), ("_7", L),
    ("_8", S), ("_9", L), ("_10", S), ("_11", S), ("_12", S), *LAKE_COLUMNS,
)

TICKER_PRICE_FIELDS = [
    "priceChange", "priceChangePercent", "weightedAvgPrice", "prevClosePrice", "lastPrice",
    "lastQty", "bidPrice", "bidQty", "askPrice", "askQty", "openPrice", "highPrice",
    "lowPrice", "volume", "quoteVolume",
]

RAW_TICKER_24H = _struct(
    ("symbol", S), *[(f, S) for f in TICKER_PRICE_FIELDS],
    ("openTime", L), ("closeTime", L), ("firstId", L), ("lastId", L), ("count", L), *LAKE_COLUMNS,
)

RAW_SYMBOL_INFO = _struct(
    ("symbol", S), ("status", S), ("baseAsset", S), ("baseAssetPrecision", I), ("quoteAsset", S),
    ("quotePrecision", I), ("quoteAssetPrecision", I), ("baseCommissionPrecision", I),
    ("quoteCommissionPrecision", I), ("orderTypes", ArrayType(S)), ("icebergAllowed", B),
    ("ocoAllowed", B), ("quoteOrderQtyMarketAllowed", B), ("allowTrailingStop", B),
    ("cancelReplaceAllowed", B), ("isSpotTradingAllowed", B), ("isMarginTradingAllowed", B),
    ("filters", ArrayType(MapType(S, S))), ("permissions", ArrayType(S)),
    ("defaultSelfTradePreventionMode", S), ("allowedSelfTradePreventionModes", ArrayType(S)),
    *LAKE_COLUMNS,
)

RUN_LOG = _struct(("run_id", S), ("started_at", TS), ("finished_at", TS), ("symbol_id", L), ("symbol", S))

TRADE_STREAM = _struct(("topic", S), ("topic_partition", I), ("topic_offset", L), ("timestamp", TS), ("value", S))

# Answers of the exchange's REST interface, one row per request.
EXCHANGE_RESPONSES = _struct(
    ("request_id", L), ("run_id", S), ("endpoint", S), ("symbol", S), ("range_start", L), ("range_end", L), ("attempt", I),
    ("requested_at", TS), ("status", I), ("body", S),
)

RAW = {
    "exchange_responses": EXCHANGE_RESPONSES,
    "trades": RAW_TRADES,
    "klines": RAW_KLINES,
    "ticker_24h": RAW_TICKER_24H,
    "symbol_info": RAW_SYMBOL_INFO,
    "run_log": RUN_LOG,
    "trade_stream": TRADE_STREAM,
}

# ---------------------------------------------------------------- warehouse

WH_TRADES = _struct(
    ("symbol", S), ("trade_id", L), ("price", DEC), ("qty", DEC), ("quote_qty", DEC),
    ("trade_time", TS), ("is_buyer_maker", B), ("is_best_match", B),
)

WH_KLINES = _struct(
    ("symbol", S), ("kline_id", L), ("open_time", TS), ("open_price", DEC), ("high_price", DEC),
    ("low_price", DEC), ("close_price", DEC), ("volume", DEC), ("close_time", TS),
    ("quote_volume", DEC), ("number_of_trades", L), ("taker_buy_base_volume", DEC),
    ("taker_buy_quote_volume", DEC), ("ignored", S),
)

WH_TICKERS = _struct(
    ("symbol", S), ("ticker_id", L), ("price_change", DEC), ("price_change_percent", DEC),
    ("weighted_avg_price", DEC), ("prev_close_price", DEC), ("last_price", DEC), ("bid_price", DEC),
    ("ask_price", DEC), ("open_price", DEC), ("high_price", DEC), ("low_price", DEC), ("volume", DEC),
    ("open_time", TS), ("close_time", TS), ("first_trade_id", L), ("last_trade_id", L), ("trade_count", L),
)

WH_SYMBOLS = _struct(
    ("symbol", S), ("version", L), ("run_id", S), ("status", S), ("base_asset", S), ("quote_asset", S),
    ("default_self_trade_prevention_mode", S), ("base_asset_precision", I), ("quote_precision", I),
    ("quote_asset_precision", I), ("base_commission_precision", I), ("quote_commission_precision", I),
    ("iceberg_allowed", B), ("oco_allowed", B), ("quote_order_qty_market_allowed", B),
    ("allow_trailing_stop", B), ("cancel_replace_allowed", B), ("is_spot_trading_allowed", B),
    ("is_margin_trading_allowed", B),
)


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
