"""Dashboard marts.

All marts share one window: the trailing day before ``as_of``, half-open
``[as_of - 24 hours, as_of)``, so consecutive days never share a trade.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tickvault.functions.time import as_timestamp_literal

def day() -> F.Column:
    """A 24-hour interval literal."""
    return F.expr("INTERVAL 24 HOURS")


def trailing_day(df: DataFrame, ts: str, as_of: _dt.datetime) -> DataFrame:
    """Rows with ``as_of - 24 hours <= ts < as_of``."""
    end = as_timestamp_literal(as_of)
    return df.where((F.col(ts) >= end - day()) & (F.col(ts) < end))


def trades_per_symbol(trades: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct trades per symbol in the trailing day; typed trades are already one per key."""
    return (
        trailing_day(trades, "trade_time", as_of)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("number_of_trades"))
    )


def refresh_day(ts_col: str) -> F.Column:
    """The ``as_of`` (a midnight UTC) whose trailing day holds ``ts``: the next midnight."""
    return F.date_trunc("day", F.col(ts_col)) + day()


def daily_trade_counts(trades: DataFrame, as_ofs: Sequence[_dt.datetime]) -> DataFrame:
    """(as_of, symbol, number_of_trades) for midnight ``as_of`` values, in one aggregation.

    A trade belongs to exactly one daily window: the one ending at the next
    midnight after it.  Grouping by that day answers every listed ``as_of`` with
    a single pass instead of one scan per day.
    """
    wanted = sorted({a for a in as_ofs})
    for a in wanted:
        if (a.hour, a.minute, a.second, a.microsecond) != (0, 0, 0, 0):
            raise ValueError(f"daily refreshes run at midnight UTC, got {a}")
    lo = as_timestamp_literal(wanted[0]) - day()
    hi = as_timestamp_literal(wanted[-1])
    in_span = trades.where((F.col("trade_time") >= lo) & (F.col("trade_time") < hi))
    counted = (
        in_span.select("symbol", refresh_day("trade_time").alias("as_of"))
        .groupBy("as_of", "symbol")
        .agg(F.count(F.lit(1)).alias("number_of_trades"))
    )
    listed = F.array(*[as_timestamp_literal(a) for a in wanted])
    return counted.where(F.array_contains(listed, F.col("as_of")))


def as_of_frame(spark: SparkSession, as_ofs: Sequence[_dt.datetime]) -> DataFrame:
    """The distinct refresh instants as a one-column DataFrame (a parameter list, not data)."""
    rows = [(a,) for a in sorted(set(as_ofs))]
    return spark.createDataFrame(rows, StructType([StructField("as_of", TimestampType(), False)]))


def running_total(daily: DataFrame) -> DataFrame:
    """(as_of, daily_trades, total_trades) from one stored count per day.

    One row per refreshed day, so the unpartitioned window covers a handful of rows.
    """
    w = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "as_of",
        F.col("daily_trades").cast(LongType()).alias("daily_trades"),
        F.sum("daily_trades").over(w).cast(LongType()).alias("total_trades"),
    )


def symbol_trade_series(trades: DataFrame, symbol: str, as_of: _dt.datetime) -> DataFrame:
    """One symbol's trailing-day trades ordered by (trade_time, trade_id)."""
    return (
        trailing_day(trades.where(F.col("symbol") == F.lit(symbol)), "trade_time", as_of)
        .select("trade_id", "price", "qty", "trade_time")
        .orderBy("trade_time", "trade_id")
    )


def symbol_candle_series(klines: DataFrame, symbol: str, as_of: _dt.datetime) -> DataFrame:
    """One symbol's trailing-day downloaded candles ordered by open time."""
    return (
        trailing_day(klines.where(F.col("symbol") == F.lit(symbol)), "open_time", as_of)
        .select("open_time", "open_price", "close_price", "high_price", "low_price")
        .orderBy("open_time")
    )
