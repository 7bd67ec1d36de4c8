"""Typed warehouse rows from raw lake rows.

The lake is dirty by design: reruns land the same trade, candle or snapshot
again, retried pages repeat rows exactly, and the last candle of a fetch is
usually still open.  Each dataset has a natural key; of several landed copies
the earliest landed one (smallest ``ingested_at``, then ``run_id``) is kept.

For the fact tables the copy is picked with ``min(struct(ingested_at, run_id,
...))`` grouped by the key, which Spark aggregates partially before the
shuffle, so repeated copies in one input split never cross the network.  The
per-symbol dimension tables are small and use a ranking window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from tickvault.functions.parsing import parse_decimal
from tickvault.functions.time import epoch_ms_to_timestamp, timestamp_to_epoch_ms

LANDING_ORDER = ("ingested_at", "run_id")


def _keys_present(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def earliest_copy(df: DataFrame, keys: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """One row per key: the copy first in ``order``; the rest of the row is kept whole.

    Uses a grouped ``min`` over a struct led by the order columns; the remaining
    columns only break ties between identical copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def earliest_copy_ranked(df: DataFrame, keys: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """Like :func:`earliest_copy` for rows holding maps (not orderable): a ranking window."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.where(_keys_present(keys))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def number_within_symbol(df: DataFrame, order: list[Column | str], name: str, base: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = base + 1, 2, ... per symbol in ``order``, without gaps.

    ``base`` holds (symbol, base) for symbols already numbered; absent symbols
    start at 1.  Loads are incremental, so the window covers only the rows of
    one load: a symbol gets at most 1,440 candles or a few snapshots per day,
    whatever its share of the trades.
    """
    w = Window.partitionBy("symbol").orderBy(*order)
    out = df.withColumn("_n", F.row_number().over(w).cast("bigint"))
    if base is None:
        return out.withColumnRenamed("_n", name)
    return (
        out.join(F.broadcast(base), "symbol", "left")
        .withColumn(name, F.coalesce(F.col("base"), F.lit(0)).cast("bigint") + F.col("_n"))
        .drop("_n", "base")
    )


# ------------------------------------------------------------------ trades


# Warehouse trade columns and the raw field each comes from.
TRADE_FIELDS = {
    "trade_id": ("id", lambda: F.col("id")),
    "price": ("price", lambda: parse_decimal("price")),
    "qty": ("qty", lambda: parse_decimal("qty")),
    "quote_qty": ("quoteQty", lambda: parse_decimal("quoteQty")),
    "trade_time": ("time", lambda: epoch_ms_to_timestamp("time")),
    "is_buyer_maker": ("isBuyerMaker", lambda: F.col("isBuyerMaker")),
    "is_best_match": ("isBestMatch", lambda: F.col("isBestMatch")),
}

TRADE_COLUMNS = ["symbol", *TRADE_FIELDS]


def trade_copies(raw_trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw trade rows, one per (symbol, id): the earliest landed copy, raw text kept.

    ``columns`` (warehouse names) limits the raw fields carried through the
    deduplication.  Raw text is not fixed-width, so this is a sort-based
    aggregation; :func:`warehouse_trades` is the hash-based typed path.
    """
    if columns is not None:
        keep = ["symbol", "id", *LANDING_ORDER, *[TRADE_FIELDS[c][0] for c in columns if c in TRADE_FIELDS]]
        raw_trades = raw_trades.select(*dict.fromkeys(keep))
    return earliest_copy(raw_trades, ["symbol", "id"])


def typed_trades(copies: DataFrame, extra: tuple[str, ...] = (), columns: list[str] | None = None) -> DataFrame:
    """Warehouse trade columns from raw trade rows (plus any ``extra`` raw columns)."""
    wanted = [c for c in TRADE_FIELDS if columns is None or c in columns or c == "trade_id"]
    return copies.select("symbol", *[TRADE_FIELDS[c][1]().alias(c) for c in wanted], *extra)


def run_ranks(raw: DataFrame) -> DataFrame:
    """(run_id, run_rank): the runs present, numbered from 1 in run_id order.

    One row per ingest run (a handful per day), so the window and the
    broadcast that uses it stay small whatever the number of trades.
    """
    runs = raw.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    return runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).cast("long").alias("run_rank"))


def landing_key(ranked: DataFrame) -> Column:
    """DECIMAL(38,0) key ordered exactly as (ingested_at, run_id): micros * 10^7 + run rank.

    A NULL run_id ranks 0, before every run, as it would in the pair.
    """
    micros = F.unix_micros(F.col("ingested_at")).cast(DecimalType(18, 0))
    rank = F.coalesce(F.col("run_rank"), F.lit(0)).cast(DecimalType(8, 0))
    return micros * F.lit(Decimal(10**7)).cast(DecimalType(8, 0)) + rank


def warehouse_trades(raw_trades: DataFrame, columns: list[str] | None = None, with_run: bool = False, runs: DataFrame | None = None,
                     shuffle_first: bool = False) -> DataFrame:
    """Typed, deduplicated trades keyed by (symbol, trade_id); all columns, or ``columns`` only.

    Values are typed before the deduplication (decimals, timestamps, booleans
    are fixed-width), and the earliest copy is chosen with ``min_by`` over a
    fixed-width landing key, so the aggregation is hash-based with a partial
    aggregate before the shuffle.  ``with_run`` adds the kept copy's run_id.
    ``runs`` are the :func:`run_ranks` to use, where they are at hand.

    ``shuffle_first`` suits whole rows of a long history.  Copies of a trade mostly come from different runs, so from different
    files: a partial aggregate would hold nearly every row that a task reads and save little of the shuffle.  Rows go
    to their key's task uncompared instead, which sorts them and keeps one landing key for all values.
    """
    runs = run_ranks(raw_trades) if runs is None else runs
    wanted = [c for c in TRADE_FIELDS if columns is None or c in columns or c == "trade_id"]
    values = [c for c in wanted if c != "trade_id"]
    present = raw_trades.where(_keys_present(["symbol", "id"]))
    ranked = present.join(F.broadcast(runs), "run_id", "left")
    keyed = ranked.select(
        "symbol",
        F.col("id").alias("trade_id"),
        landing_key(ranked).alias("_landed"),
        F.coalesce(F.col("run_rank"), F.lit(0)).alias("_run"),
        *[TRADE_FIELDS[c][1]().alias(c) for c in values],
    )
    picked = [*values, *(["_run"] if with_run else [])]
    if shuffle_first:
        first = F.min_by(F.struct(*picked), "_landed").alias("_first")
        kept = keyed.repartition("trade_id", "symbol").groupBy("trade_id", "symbol").agg(first).select("symbol", "trade_id", "_first.*")
    else:
        kept = keyed.groupBy("symbol", "trade_id").agg(*[F.min_by(c, "_landed").alias(c) for c in picked])
    out = kept.select("symbol", *wanted, *(["_run"] if with_run else []))
    if not with_run:
        return out
    back = runs.withColumnRenamed("run_rank", "_run")
    return out.join(F.broadcast(back), "_run", "left").drop("_run")


def warehouse_trades_near(raw_trades: DataFrame, start: Column, end: Column, columns: list[str] | None = None) -> DataFrame:
    """:func:`warehouse_trades` for all trades from ``start`` to ``end`` and some others, without shuffling the whole history.

    A trade's copies may give different times, so those outside the period are needed too.  They share its id: each symbol's smallest and
    largest id in the period (one row a symbol) tell which rows can matter, and only these are deduplicated.
    """
    inside = raw_trades.where((F.col("time") >= F.unix_millis(start)) & (F.col("time") <= F.unix_millis(end)))
    ids = inside.groupBy("symbol").agg(F.min("id").alias("_from"), F.max("id").alias("_to"))
    near = raw_trades.join(F.broadcast(ids), "symbol").where("id BETWEEN _from AND _to").drop("_from", "_to")
    return warehouse_trades(near, columns, runs=run_ranks(raw_trades))


# ------------------------------------------------------------------ candles


def finished_klines(raw_klines: DataFrame) -> DataFrame:
    """Candle copies that were closed when landed: close time before ``ingested_at`` in epoch ms."""
    return raw_klines.where(F.col("_7") < timestamp_to_epoch_ms("ingested_at"))


def kline_copies(raw_klines: DataFrame) -> DataFrame:
    """One finished raw candle per (symbol, open time), the earliest landed."""
    return earliest_copy(finished_klines(raw_klines), ["symbol", "_1"])


def typed_klines(copies: DataFrame) -> DataFrame:
    """Warehouse candle columns (without ``kline_id``) from positional raw candles."""
    return copies.select(
        "symbol",
        epoch_ms_to_timestamp("_1").alias("open_time"),
        parse_decimal("_2").alias("open_price"),
        parse_decimal("_3").alias("high_price"),
        parse_decimal("_4").alias("low_price"),
        parse_decimal("_5").alias("close_price"),
        parse_decimal("_6").alias("volume"),
        epoch_ms_to_timestamp("_7").alias("close_time"),
        parse_decimal("_8").alias("quote_volume"),
        F.col("_9").alias("number_of_trades"),
        parse_decimal("_10").alias("taker_buy_base_volume"),
        parse_decimal("_11").alias("taker_buy_quote_volume"),
        F.col("_12").alias("ignored"),
    )


KLINE_COLUMNS = [
    "symbol", "kline_id", "open_time", "open_price", "high_price", "low_price", "close_price",
    "volume", "close_time", "quote_volume", "number_of_trades", "taker_buy_base_volume",
    "taker_buy_quote_volume", "ignored",
]


def warehouse_klines(raw_klines: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Typed candles, one per (symbol, open_time), numbered per symbol by open time."""
    typed = typed_klines(kline_copies(raw_klines))
    return number_within_symbol(typed, ["open_time"], "kline_id", base).select(*KLINE_COLUMNS)


# ------------------------------------------------------------------ tickers

TICKER_DECIMALS = [
    ("priceChange", "price_change"), ("priceChangePercent", "price_change_percent"),
    ("weightedAvgPrice", "weighted_avg_price"), ("prevClosePrice", "prev_close_price"),
    ("lastPrice", "last_price"), ("bidPrice", "bid_price"), ("askPrice", "ask_price"),
    ("openPrice", "open_price"), ("highPrice", "high_price"), ("lowPrice", "low_price"),
    ("volume", "volume"),
]

TICKER_COLUMNS = [
    "symbol", "ticker_id", *[w for _, w in TICKER_DECIMALS], "open_time", "close_time",
    "first_trade_id", "last_trade_id", "trade_count",
]


def ticker_copies(raw_tickers: DataFrame) -> DataFrame:
    return earliest_copy(raw_tickers, ["symbol", "closeTime"])


def typed_tickers(copies: DataFrame) -> DataFrame:
    return copies.select(
        "symbol",
        *[parse_decimal(r).alias(w) for r, w in TICKER_DECIMALS],
        epoch_ms_to_timestamp("openTime").alias("open_time"),
        epoch_ms_to_timestamp("closeTime").alias("close_time"),
        F.col("firstId").alias("first_trade_id"),
        F.col("lastId").alias("last_trade_id"),
        F.col("count").alias("trade_count"),
    )


def warehouse_tickers(raw_tickers: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Typed 24-hour snapshots, one per (symbol, close_time), numbered by close time."""
    typed = typed_tickers(ticker_copies(raw_tickers))
    return number_within_symbol(typed, ["close_time"], "ticker_id", base).select(*TICKER_COLUMNS)


# ------------------------------------------------------------------ symbol snapshots

SYMBOL_ATTRIBUTES = [
    ("status", "status"), ("baseAsset", "base_asset"), ("quoteAsset", "quote_asset"),
    ("defaultSelfTradePreventionMode", "default_self_trade_prevention_mode"),
    ("baseAssetPrecision", "base_asset_precision"), ("quotePrecision", "quote_precision"),
    ("quoteAssetPrecision", "quote_asset_precision"),
    ("baseCommissionPrecision", "base_commission_precision"),
    ("quoteCommissionPrecision", "quote_commission_precision"),
    ("icebergAllowed", "iceberg_allowed"), ("ocoAllowed", "oco_allowed"),
    ("quoteOrderQtyMarketAllowed", "quote_order_qty_market_allowed"),
    ("allowTrailingStop", "allow_trailing_stop"), ("cancelReplaceAllowed", "cancel_replace_allowed"),
    ("isSpotTradingAllowed", "is_spot_trading_allowed"),
    ("isMarginTradingAllowed", "is_margin_trading_allowed"),
]

SYMBOL_COLUMNS = ["symbol", "version", "run_id", *[w for _, w in SYMBOL_ATTRIBUTES]]


def snapshot_copies(raw_symbol_info: DataFrame) -> DataFrame:
    """One raw metadata snapshot per (symbol, run_id), the earliest landed."""
    return earliest_copy_ranked(raw_symbol_info, ["symbol", "run_id"], ("ingested_at",))


def versioned_snapshots(raw_symbol_info: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Raw snapshots with ``version``: 1, 2, ... per symbol by (ingested_at, run_id).

    Every snapshot gets a version, changed or not; two snapshots on one day get two.
    """
    return number_within_symbol(snapshot_copies(raw_symbol_info), ["ingested_at", "run_id"], "version", base)


def symbol_versions(versioned: DataFrame) -> DataFrame:
    """Warehouse symbol dimension rows from versioned raw snapshots."""
    return versioned.select("symbol", "version", "run_id", *[F.col(r).alias(w) for r, w in SYMBOL_ATTRIBUTES])
