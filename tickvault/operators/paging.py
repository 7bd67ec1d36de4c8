"""Resume points and request pages of a daily ingest.

An ingest run asks the exchange for each listed symbol's 24-hour ticker, whose
trade id range and time window bound what the run fetches.  Trades resume
after the largest id that earlier runs landed (the high-water mark) and are
requested in pages of 1,000 ids; candles are requested in pages of 720
one-minute candles (12 hours).  Pages are rows, so fetching them is a
distributed scan of a page table, and concatenating pages is a union for free.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.time import as_timestamp_literal

TRADE_PAGE_IDS = 1000
KLINE_PAGE_MS = 720 * 60_000


def one_ticker_per_symbol(tickers: DataFrame) -> DataFrame:
    """A run's ticker responses, one per symbol: the earliest landed if several."""
    if "ingested_at" not in tickers.columns:
        return tickers.dropDuplicates(["symbol"])
    w = Window.partitionBy("symbol").orderBy(F.col("ingested_at").asc_nulls_last())
    return tickers.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def landed_high_water_marks(trades: DataFrame, run_log: DataFrame, before: _dt.datetime | None) -> DataFrame:
    """(symbol, high_water): largest trade id landed by runs started before ``before``.

    A run's start is its smallest logged ``started_at``; runs missing from the
    log count only when ``before`` is None (every landed trade counts).  The
    per-run starts are one row per run, a small broadcast side.
    """
    t = trades.where(F.col("symbol").isNotNull() & F.col("id").isNotNull())
    if before is not None:
        starts = run_log.groupBy("run_id").agg(F.min("started_at").alias("_start"))
        earlier = starts.where(F.col("_start") < as_timestamp_literal(before)).select("run_id")
        t = t.join(F.broadcast(earlier), "run_id", "left_semi")
    return t.groupBy("symbol").agg(F.max("id").alias("high_water"))


def trade_ranges(tickers: DataFrame, marks: DataFrame) -> DataFrame:
    """(symbol, first_id, last_id, start): the inclusive id range still to fetch per symbol.

    ``start`` resumes after the high-water mark, else at the ticker's first id;
    a ticker without trades (-1 ids) gives an empty range (start = NULL).
    """
    j = tickers.select("symbol", F.col("firstId").alias("first_id"), F.col("lastId").alias("last_id")).join(
        marks, "symbol", "left"
    )
    has_trades = (F.col("first_id") >= 0) & (F.col("last_id") >= 0)
    start = F.coalesce(F.col("high_water") + 1, F.col("first_id"))
    return j.select("symbol", "first_id", "last_id", "high_water", F.when(has_trades, start).alias("start"))


def narrow_tickers(tickers: DataFrame, marks: DataFrame) -> DataFrame:
    """Tickers with ``firstId`` moved past the high-water mark and ``count`` recomputed.

    count = greatest(lastId - firstId + 1, 0) with the new firstId, and 0 when lastId is -1.
    """
    j = tickers.join(marks, "symbol", "left")
    first = F.coalesce(F.col("high_water") + 1, F.col("firstId"))
    count = F.when(F.col("lastId") == -1, F.lit(0)).otherwise(F.greatest(F.col("lastId") - first + 1, F.lit(0)))
    return j.withColumn("firstId", first).withColumn("count", count.cast("bigint")).drop("high_water").select(
        *tickers.columns
    )


def trade_pages(ranges: DataFrame, page_ids: int = TRADE_PAGE_IDS) -> DataFrame:
    """(symbol, page_start, page_end, n_ids): pages covering [start, last_id] exactly once.

    ``sequence`` runs only when start <= last_id (it raises otherwise), and
    ``explode`` of NULL yields no row.
    """
    ok = F.col("start").isNotNull() & (F.col("start") <= F.col("last_id"))
    starts = F.when(ok, F.sequence(F.col("start"), F.col("last_id"), F.lit(page_ids).cast("bigint")))
    pages = ranges.select("symbol", "last_id", F.explode(starts).alias("page_start"))
    end = F.least(F.col("page_start") + (page_ids - 1), F.col("last_id"))
    return pages.select("symbol", "page_start", end.alias("page_end"), (end - F.col("page_start") + 1).alias("n_ids"))


def kline_pages(tickers: DataFrame, page_ms: int = KLINE_PAGE_MS) -> DataFrame:
    """(symbol, page_start, page_end) in epoch ms: 12-hour pages covering [openTime, closeTime] once."""
    ok = F.col("closeTime") >= F.col("openTime")
    starts = F.when(ok, F.sequence(F.col("openTime"), F.col("closeTime"), F.lit(page_ms).cast("bigint")))
    pages = tickers.select("symbol", "closeTime", F.explode(starts).alias("page_start"))
    return pages.select(
        "symbol", "page_start", F.least(F.col("page_start") + (page_ms - 1), F.col("closeTime")).alias("page_end")
    )


def clip_trades(fetched: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fetched trades inside their symbol's range; the last page is cut at the ticker's last id.

    Pages are disjoint and each is fetched by one task, so no trade arrives
    twice; the range table has one row per listed symbol and is broadcast.
    """
    r = ranges.where(F.col("start").isNotNull()).select("symbol", "start", "last_id")
    return (
        fetched.join(F.broadcast(r), "symbol")
        .where((F.col("id") >= F.col("start")) & (F.col("id") <= F.col("last_id")))
        .drop("start", "last_id")
    )


def clip_klines(fetched: DataFrame, tickers: DataFrame) -> DataFrame:
    """Fetched candles that opened in the ticker window and closed by its end (none still open)."""
    w = tickers.select("symbol", F.col("openTime").alias("_open"), F.col("closeTime").alias("_close"))
    return (
        fetched.join(F.broadcast(w), "symbol")
        .where((F.col("_1") >= F.col("_open")) & (F.col("_7") <= F.col("_close")))
        .drop("_open", "_close")
    )


def gap_pages(gaps: DataFrame, page_ms: int = KLINE_PAGE_MS) -> DataFrame:
    """(symbol, page_start, page_end) in epoch ms: candle pages that refill each missing-minute run.

    ``gaps`` holds (symbol, gap_start, gap_end) as open times of the first and
    last missing minute; a run's pages cover [gap_start, gap_end + 59,999 ms].
    """
    spans = gaps.select(
        "symbol",
        F.unix_millis("gap_start").alias("openTime"),
        (F.unix_millis("gap_end") + 59_999).alias("closeTime"),
    )
    return kline_pages(spans, page_ms)
