"""Market statistics derived from landed trades.

Candles and 24-hour tickers are normally downloaded; deriving them from the
trades lets the two be reconciled.  Per-second bars are the price model's
feature rows.  Every aggregate groups by symbol *and* a time bucket (or is a
partial aggregate per symbol), so a symbol holding a large share of the trades
is spread over many groups or pre-aggregated before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tickvault.functions.parsing import DECIMAL
from tickvault.functions.time import as_timestamp_literal, calendar_parts
from tickvault.operators.marts import day


def priced(trades: DataFrame) -> DataFrame:
    """Typed trades with a usable price and quantity."""
    return trades.where(F.col("price").isNotNull() & F.col("qty").isNotNull())


def trade_order() -> F.Column:
    """A single DECIMAL(38,0) key ordered as (trade_time, trade_id).

    micros(trade_time) * 10^20 + (trade_id + 2^63): the id term lies in
    [0, 10^20), so the key sorts exactly like the pair.  A fixed-width key
    keeps ``min_by``/``max_by`` in hash aggregation, where a struct key would
    force a sort-based aggregation of every trade.
    """
    micros = F.unix_micros(F.col("trade_time")).cast(DecimalType(18, 0))
    shifted = F.col("trade_id").cast(DecimalType(20, 0)) + F.lit(Decimal(2**63)).cast(DecimalType(20, 0))
    return micros * F.lit(Decimal(10**20)).cast(DecimalType(21, 0)) + shifted


def _first_last(value: str) -> tuple[F.Column, F.Column]:
    order = trade_order()
    return F.min_by(value, order), F.max_by(value, order)


def klines_from_trades(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV candles per symbol and epoch-aligned interval; empty intervals give no row."""
    t = priced(trades)
    opening, closing = _first_last("price")
    taker = ~F.col("is_buyer_maker")
    bars = t.groupBy("symbol", F.window("trade_time", interval).alias("w")).agg(
        opening.alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        closing.alias("close_price"),
        F.sum("qty").alias("volume"),
        F.sum("quote_qty").alias("quote_volume"),
        F.count(F.lit(1)).alias("number_of_trades"),
        F.coalesce(F.sum(F.when(taker, F.col("qty"))), F.lit(0)).alias("taker_buy_base_volume"),
        F.coalesce(F.sum(F.when(taker, F.col("quote_qty"))), F.lit(0)).alias("taker_buy_quote_volume"),
    )
    return bars.select(
        "symbol",
        F.col("w.start").alias("open_time"),
        (F.col("w.end") - F.expr("INTERVAL 0.001 SECONDS")).alias("close_time"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        F.col("volume").try_cast(DECIMAL).alias("volume"),
        F.col("quote_volume").try_cast(DECIMAL).alias("quote_volume"),
        F.col("number_of_trades").cast("bigint").alias("number_of_trades"),
        F.col("taker_buy_base_volume").try_cast(DECIMAL).alias("taker_buy_base_volume"),
        F.col("taker_buy_quote_volume").try_cast(DECIMAL).alias("taker_buy_quote_volume"),
    )


def ticker_from_trades(trades: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Trailing-day ticker per symbol, with the previous close, in one aggregation pass.

    Trades before the window only feed ``prev_close_price``; conditional
    aggregates keep both in a single grouped scan.
    """
    end = as_timestamp_literal(as_of)
    start = end - day()
    t = priced(trades).where(F.col("trade_time") < end)
    inside = F.col("trade_time") >= start
    order = trade_order()
    in_order = F.when(inside, order)
    before_order = F.when(~inside, order)
    agg = t.groupBy("symbol").agg(
        F.min_by("price", in_order).alias("open_price"),
        F.max(F.when(inside, F.col("price"))).alias("high_price"),
        F.min(F.when(inside, F.col("price"))).alias("low_price"),
        F.max_by("price", in_order).alias("last_price"),
        F.sum(F.when(inside, F.col("qty"))).alias("volume"),
        F.sum(F.when(inside, F.col("quote_qty"))).alias("quote_volume"),
        F.min(F.when(inside, F.col("trade_id"))).alias("first_id"),
        F.max(F.when(inside, F.col("trade_id"))).alias("last_id"),
        F.count(F.when(inside, F.lit(1))).alias("trade_count"),
        F.max_by("price", before_order).alias("prev_close_price"),
    )
    change = (F.col("last_price") - F.col("open_price")).cast(DECIMAL)
    open_d = F.col("open_price").cast(DoubleType())
    vol_d = F.col("volume").cast(DoubleType())
    return agg.where(F.col("trade_count") > 0).select(
        "symbol",
        "open_price",
        "high_price",
        "low_price",
        "last_price",
        change.alias("price_change"),
        F.when(open_d != 0, F.lit(100.0) * change.cast(DoubleType()) / open_d).alias("price_change_percent"),
        F.when(vol_d != 0, F.col("quote_volume").cast(DoubleType()) / vol_d).alias("weighted_avg_price"),
        F.col("volume").try_cast(DECIMAL).alias("volume"),
        F.col("quote_volume").try_cast(DECIMAL).alias("quote_volume"),
        "first_id",
        "last_id",
        F.col("trade_count").cast("bigint").alias("trade_count"),
        "prev_close_price",
        F.lit(None).cast(DECIMAL).alias("bid_price"),
        F.lit(None).cast(DECIMAL).alias("ask_price"),
    )


def _round6_double(c: F.Column) -> F.Column:
    return F.round(c, 6).cast(DoubleType())


def bar_aggregates(price: str = "price", qty: str = "qty") -> list[F.Column]:
    """Exact decimal sum of quantity and mean price, each rounded half-up to 6 places, then double.

    The mean is taken as ``sum / count`` at a scale of 18 before rounding, so the
    rounding sees the exact quotient to well past the sixth place.
    """
    mean = F.sum(price).try_cast("decimal(30,10)") / F.count(price).cast("decimal(10,0)")
    return [
        _round6_double(F.sum(qty)).alias("qty"),
        _round6_double(mean).alias("price"),
        F.count(F.lit(1)).cast("bigint").alias("n_trades"),
    ]


def second_bars(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC calendar second: summed quantity, mean price and calendar parts."""
    bars = (
        priced(trades)
        .groupBy("symbol", F.date_trunc("second", "trade_time").alias("window_start"))
        .agg(*bar_aggregates())
    )
    return bars.select("symbol", "window_start", *calendar_parts("window_start"), "qty", "price", "n_trades")


def conversion_rates(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """``trades`` with the ``rate`` of their ``asset``: its latest price made no later than the trade, NULL if there is none.

    ``prices`` holds asset, trade_time, trade_id and price.  Both are ordered within one minute of an asset; the
    price that an earlier minute leaves behind comes from a table of one row a minute, so no task orders all trades of an asset.
    """
    minute = F.date_trunc("minute", "trade_time").alias("_minute")
    events = trades.withColumn("price", F.lit(None).cast(DECIMAL)).withColumn("_trade", F.lit(True)).unionByName(
        prices.withColumn("_trade", F.lit(False)), allowMissingColumns=True).select("*", minute)
    closing = events.groupBy("asset", "_minute").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), trade_order())).alias("_closing"))
    earlier = Window.partitionBy("asset").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select("asset", "_minute", F.last("_closing", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy("asset", "_minute").orderBy("trade_time", "_trade", "trade_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rated = events.withColumn("_latest", F.last("price", ignorenulls=True).over(so_far)).where("_trade")
    return rated.join(carried, ["asset", "_minute"], "left").select(
        *trades.columns, F.coalesce("_latest", "_carried").alias("rate"))


def daily_turnover(trades: DataFrame, symbol_versions: DataFrame, currency: str) -> DataFrame:
    """Per symbol and UTC date: trades, their turnover in ``currency``, and how many could not be converted.

    A quote asset is converted at the latest positive price of the market that trades it against ``currency`` (the smallest symbol if
    there are several).  Trades without a quote quantity only serve as prices.
    """
    assets = symbol_versions.groupBy("symbol").agg(
        F.max_by(F.struct("base_asset", "quote_asset"), "version").alias("_a")).select("symbol", "_a.*")
    markets = (assets.where((F.col("quote_asset") == currency) & (F.col("base_asset") != currency))
               .groupBy(F.col("base_asset").alias("asset")).agg(F.min("symbol").alias("symbol")))
    prices = trades.where((F.col("price") > 0) & F.col("trade_time").isNotNull()).join(F.broadcast(markets), "symbol").select(
        "asset", "trade_time", "trade_id", "price")
    quoted = assets.join(markets.select("asset"), F.col("quote_asset") == F.col("asset"), "left").select("symbol", "quote_asset", "asset")
    sized = trades.where(F.col("quote_qty").isNotNull()).join(F.broadcast(quoted), "symbol", "left")
    plain = sized.where(F.col("asset").isNull()).withColumn("rate", F.when(F.col("quote_asset") == currency, F.lit(1.0)))
    converted = conversion_rates(
        sized.where(F.col("asset").isNotNull()).select("asset", "symbol", "trade_time", "trade_id", "quote_qty"), prices)
    columns = ["symbol", F.to_date("trade_time").alias("trade_date"),
               (F.col("quote_qty").cast(DoubleType()) * F.col("rate").cast(DoubleType())).alias("_value")]
    return plain.select(*columns).union(converted.select(*columns)).groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("_value").alias("turnover"),
        F.count_if(F.col("_value").isNull()).alias("n_unconverted"))


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile price per symbol.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates partially on each executor; its rank error is at most
    ``n / accuracy``, well inside one percent of the group.
    """
    t = trades.where(F.col("price").isNotNull())
    q = t.groupBy("symbol", F.to_date("trade_time").alias("trade_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trades"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "symbol",
        "trade_date",
        "n_trades",
        F.col("_q")[0].cast(DECIMAL).alias("p50"),
        F.col("_q")[1].cast(DECIMAL).alias("p95"),
    )
