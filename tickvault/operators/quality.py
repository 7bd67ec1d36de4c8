"""Audits of the lake and the ingest runs.

These jobs expose what the daily pipeline gets wrong in practice: repeated and
conflicting copies, unusable values, ids that never landed, missing candle
minutes, trades landed late, and ticker ranges whose pages were lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.parsing import DECIMAL_TEXT, parse_decimal
from tickvault.functions.time import epoch_ms_to_timestamp, timestamp_to_epoch_ms
from tickvault.operators.normalize import finished_klines

TRADE_VALUE_COLUMNS = ["price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch"]


def duplicate_trades(raw_trades: DataFrame) -> DataFrame:
    """(symbol, id) keys landed more than once, with run count and whether copies disagree.

    ``min`` and ``max`` of the value struct are equal (null-safe) exactly when all
    copies agree, which avoids a second distinct aggregate.
    """
    values = F.struct(*TRADE_VALUE_COLUMNS)
    g = raw_trades.groupBy("symbol", "id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return g.where(F.col("n_rows") > 1).select(
        "symbol",
        "id",
        F.col("n_rows").cast("bigint"),
        F.col("n_runs").cast("bigint"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def _unparsable(c: Column) -> Column:
    return c.isNull() | ~c.rlike(DECIMAL_TEXT) | parse_decimal(c).isNull()


def invalid_trade_values(raw_trades: DataFrame) -> DataFrame:
    """Raw trade rows with at least one unusable value, with the reasons sorted ascending."""
    price, qty, quote = F.col("price"), F.col("qty"), F.col("quoteQty")
    # Reasons listed in ascending order, so the array needs no sort.
    reasons = F.array_compact(
        F.array(
            F.when(parse_decimal(price) <= 0, F.lit("price_not_positive")),
            F.when(_unparsable(price), F.lit("price_unparsable")),
            F.when(parse_decimal(qty) <= 0, F.lit("qty_not_positive")),
            F.when(_unparsable(qty), F.lit("qty_unparsable")),
            F.when(_unparsable(quote), F.lit("quote_unparsable")),
        )
    )
    return (
        raw_trades.select("symbol", "id", "run_id", "price", "qty", "quoteQty", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def integer_gaps(df: DataFrame, value: str, bucket_size: int) -> DataFrame:
    """Maximal runs of integers missing strictly between each symbol's smallest and largest value.

    ``df`` holds distinct (symbol, value).  Values are split into buckets of
    ``bucket_size`` so no task holds more than one bucket of one symbol, however
    large the symbol: gaps inside a bucket come from a window over the bucket,
    gaps across buckets from a window over one (min, max) row per bucket.
    Returns (symbol, first_missing, last_missing).
    """
    b = F.floor(F.col(value) / F.lit(bucket_size)).cast("bigint")
    v = df.select("symbol", F.col(value).alias("v"), b.alias("bucket")).repartition("symbol", "bucket")
    inner_w = Window.partitionBy("symbol", "bucket").orderBy("v")
    inner = (
        v.select("symbol", "v", F.lead("v").over(inner_w).alias("nxt"))
        .where(F.col("nxt") - F.col("v") > 1)
        .select("symbol", (F.col("v") + 1).alias("first_missing"), (F.col("nxt") - 1).alias("last_missing"))
    )
    edges = v.groupBy("symbol", "bucket").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    outer_w = Window.partitionBy("symbol").orderBy("bucket")
    across = (
        edges.select("symbol", "hi", F.lead("lo").over(outer_w).alias("nxt"))
        .where(F.col("nxt") - F.col("hi") > 1)
        .select("symbol", (F.col("hi") + 1).alias("first_missing"), (F.col("nxt") - 1).alias("last_missing"))
    )
    return inner.unionByName(across)


def trade_id_gaps(raw_trades: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Ranges of trade ids never landed inside each symbol's landed id span."""
    ids = raw_trades.where(F.col("symbol").isNotNull() & F.col("id").isNotNull()).select("symbol", "id")
    gaps = integer_gaps(ids, "id", bucket_size)
    return gaps.select(
        "symbol",
        F.col("first_missing").alias("first_missing_id"),
        F.col("last_missing").alias("last_missing_id"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("n_missing"),
    )


def candle_gaps(raw_klines: DataFrame, minutes_per_bucket: int = 7 * 1440) -> DataFrame:
    """Runs of missing one-minute candles between each symbol's first and last finished candle."""
    minutes = (
        finished_klines(raw_klines)
        .where(F.col("symbol").isNotNull() & F.col("_1").isNotNull())
        .select("symbol", F.floor(F.col("_1") / F.lit(60_000)).cast("bigint").alias("minute"))
    )
    gaps = integer_gaps(minutes, "minute", minutes_per_bucket)
    return gaps.select(
        "symbol",
        epoch_ms_to_timestamp(F.col("first_missing") * 60_000).alias("gap_start"),
        epoch_ms_to_timestamp(F.col("last_missing") * 60_000).alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_minutes"),
    )


def run_starts(run_log: DataFrame) -> DataFrame:
    """(run_id, run_started_at): the smallest logged start of each run; one row per run."""
    return run_log.groupBy("run_id").agg(F.min("started_at").alias("run_started_at"))


def late_landed_trades(raw_trades: DataFrame, run_log: DataFrame) -> DataFrame:
    """Trades a run landed more than 24 hours before it started, with the lag in ms.

    The run table has one row per run, so the join broadcasts a table that grows
    by one row a day; the filter runs before the deduplication because copies
    within one run are identical.
    """
    starts = run_starts(run_log)
    lag = timestamp_to_epoch_ms("run_started_at") - F.lit(86_400_000) - F.col("time")
    return (
        raw_trades.join(F.broadcast(starts), "run_id")
        .where(lag > 0)
        .select(
            "symbol", "id", "run_id", epoch_ms_to_timestamp("time").alias("trade_time"), "run_started_at",
            lag.alias("lag_ms"),
        )
        .dropDuplicates(["symbol", "id", "run_id"])
    )


def ticker_coverage(raw_tickers: DataFrame, raw_trades: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per ticker snapshot, how many ids of its trade range landed in the lake.

    A range join done as an equi-join: each snapshot's id range is exploded into
    the id buckets it covers and joined to distinct landed ids on (symbol,
    bucket), then filtered to the range.  A busy symbol's trades spread over many
    buckets instead of meeting every one of its snapshots.
    """
    snaps = (
        raw_tickers.withColumn(
            "_r", F.row_number().over(Window.partitionBy("symbol", "run_id").orderBy("ingested_at"))
        )
        .where((F.col("_r") == 1) & (F.col("firstId") >= 0) & (F.col("lastId") >= F.col("firstId")))
        .select("symbol", "run_id", F.col("firstId").alias("first_id"), F.col("lastId").alias("last_id"))
    )
    bsize = F.lit(bucket_size)
    spans = snaps.select(
        "*",
        F.explode(
            F.sequence(
                F.floor(F.col("first_id") / bsize).cast("bigint"), F.floor(F.col("last_id") / bsize).cast("bigint")
            )
        ).alias("bucket"),
    )
    ids = (
        raw_trades.where(F.col("id").isNotNull())
        .select("symbol", "id", F.floor(F.col("id") / bsize).cast("bigint").alias("bucket"))
        .distinct()
    )
    landed = (
        spans.join(ids, ["symbol", "bucket"])
        .where((F.col("id") >= F.col("first_id")) & (F.col("id") <= F.col("last_id")))
        .groupBy("symbol", "run_id")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    return (
        snaps.join(landed, ["symbol", "run_id"], "left")
        .select(
            "symbol", "run_id", "first_id", "last_id",
            (F.col("last_id") - F.col("first_id") + 1).alias("expected"),
            F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed"),
        )
        .withColumn("missing", F.col("expected") - F.col("landed"))
    )


def run_status(run_log: DataFrame, trades: DataFrame, klines: DataFrame, tickers: DataFrame,
               symbol_info: DataFrame) -> DataFrame:
    """One row per run seen anywhere: logged times, finished flag, symbols and rows per dataset."""
    logged = run_log.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.min("finished_at").alias("finished_at"),
        F.count_distinct("symbol").alias("n_symbols"),
    )
    counts = [
        df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
        for df, name in (
            (trades, "trade_rows"), (klines, "kline_rows"), (tickers, "ticker_rows"), (symbol_info, "symbol_info_rows"),
        )
    ]
    out = logged
    for c in counts:
        out = out.join(c, "run_id", "full_outer")
    return out.where(F.col("run_id").isNotNull()).select(
        "run_id",
        "started_at",
        "finished_at",
        F.col("finished_at").isNotNull().alias("finished"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_symbols", "trade_rows", "kline_rows", "ticker_rows", "symbol_info_rows")],
    )


def reconcile_klines(downloaded: DataFrame, derived: DataFrame) -> DataFrame:
    """Downloaded vs trade-derived one-minute candles per (symbol, minute), classified.

    Only symbols with downloaded candles and minutes within their downloaded span count.
    """
    d = downloaded.select(
        "symbol", "open_time",
        F.col("number_of_trades").alias("downloaded_trades"), F.col("volume").alias("downloaded_volume"),
        F.lit(True).alias("_down"),
    )
    span = downloaded.groupBy("symbol").agg(F.min("open_time").alias("_lo"), F.max("open_time").alias("_hi"))
    r = (
        derived.join(F.broadcast(span), "symbol")
        .where((F.col("open_time") >= F.col("_lo")) & (F.col("open_time") <= F.col("_hi")))
        .select(
            "symbol", "open_time",
            F.col("number_of_trades").alias("derived_trades"), F.col("volume").alias("derived_volume"),
            F.lit(True).alias("_built"),
        )
    )
    j = d.join(r, ["symbol", "open_time"], "full_outer")
    status = (
        F.when(F.col("_built").isNull(), F.lit("missing_derived"))
        .when(F.col("_down").isNull(), F.lit("missing_download"))
        .when(
            F.col("downloaded_trades").eqNullSafe(F.col("derived_trades"))
            & F.col("downloaded_volume").eqNullSafe(F.col("derived_volume")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "symbol", "open_time", "downloaded_trades", "derived_trades", "downloaded_volume", "derived_volume",
        status.alias("status"),
    )
