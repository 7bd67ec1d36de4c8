"""Jobs: each reads lake tables under one or more roots and returns a DataFrame.

Every function takes ``(spark, lake)`` first, where ``lake`` is a lake root (or
a list of roots, read as one lake), followed by the job's own parameters with
the defaults of the scheduled deployment.  They are the library's entry points;
the writing jobs (warehouse load, marts, ingest, training, streams) live in
:mod:`tickvault.plans` and :mod:`tickvault.streaming` and are re-exported here.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import config
from tickvault.operators import backtest, market, marts, normalize, paging, quality, responses, rules, symbols
from tickvault.functions.time import as_timestamp_literal
from tickvault.plans import audits as _audits
from tickvault.plans import compaction as _compaction
from tickvault.plans import live as _live
from tickvault.plans import marts as _marts
from tickvault.plans import responses as _responses
from tickvault.plans import warehouse as _wh
from tickvault.plans.training import model_error, model_grid, split_train_test, train_from_lake
from tickvault.session import prepare, scratch_dir, stored
from tickvault.sources.lake import first_root, read_lake, run_dates
from tickvault.sources.lake import scan_lake_day as _scan
from tickvault.streaming.sources import stream_messages

Lake = str | Iterable[str]


def _read(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    return read_lake(prepare(spark), lake, table)


# ------------------------------------------------------------ typed views


def trades(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """Warehouse trades: typed, one per (symbol, trade_id), earliest landed copy.

    ``columns`` limits the result (and the deduplication) to those warehouse columns.
    """
    return normalize.warehouse_trades(run_dates(_read(spark, lake, "trades"), upto=upto), columns)


_TIMES = ["trade_id", "trade_time"]
_PRICED = ["trade_id", "price", "qty", "quote_qty", "trade_time", "is_buyer_maker"]


def klines(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, numbered: bool = True) -> DataFrame:
    """Warehouse candles: finished copies, one per (symbol, open_time), with dense ids when ``numbered``.

    Numbering sorts each symbol's candles in one window; queries that do not
    use the id skip it.
    """
    raw = run_dates(_read(spark, lake, "klines"), upto=upto)
    if numbered:
        return normalize.warehouse_klines(raw)
    return normalize.typed_klines(normalize.kline_copies(raw))


def tickers(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None) -> DataFrame:
    """Warehouse 24-hour tickers: one per (symbol, close_time), dense ids."""
    return normalize.warehouse_tickers(run_dates(_read(spark, lake, "ticker_24h"), upto=upto))


def versioned_snapshots(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None) -> DataFrame:
    """Raw metadata snapshots with their symbol version."""
    return normalize.versioned_snapshots(run_dates(_read(spark, lake, "symbol_info"), upto=upto))


def symbol_versions(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None) -> DataFrame:
    """Warehouse symbol dimension: one versioned row per snapshot."""
    return normalize.symbol_versions(versioned_snapshots(spark, lake, upto))


def explode_trading_rules(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per trading rule per snapshot, unknown tags kept."""
    return rules.explode_trading_rules(versioned_snapshots(spark, lake))


def rule_index(spark: SparkSession, lake: Lake) -> DataFrame:
    """Position of each known rule in each snapshot's rule list."""
    return rules.rule_index(versioned_snapshots(spark, lake))


def rule_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """One typed rule table (see :data:`tickvault.operators.rules.RULES`)."""
    return rules.rule_table(versioned_snapshots(spark, lake), name)


def rule_price_filter(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "price_filter")


def rule_lot_size(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "lot_size")


def rule_iceberg_parts(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "iceberg_parts")


def rule_market_lot_size(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "market_lot_size")


def rule_trailing_delta(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "trailing_delta")


def rule_percent_price_by_side(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "percent_price_by_side")


def rule_notional(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "notional")


def rule_max_num_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "max_num_orders")


def rule_max_num_algo_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    return rule_table(spark, lake, "max_num_algo_orders")


# ------------------------------------------------------------ lake access


def scan_lake_day(
    spark: SparkSession, lake: Lake, table: str = "trades", symbol: str = config.DEFAULT_SYMBOL,
    day: _dt.date | str = config.DEFAULT_SCAN_DATE,
) -> DataFrame:
    """One lake dataset for one symbol and run date, unchanged."""
    return _scan(prepare(spark), lake, table, symbol, day)


def latest_run_symbols(spark: SparkSession, lake: Lake) -> DataFrame:
    """Symbols logged by the most recent finished ingest run."""
    return symbols.latest_run_symbols(_read(spark, lake, "run_log"))


def select_symbols(
    spark: SparkSession, lake: Lake, run_id: str = config.DEFAULT_RUN, n: int = config.DEFAULT_LISTING_SIZE
) -> DataFrame:
    """A run's listing restricted to its first ``n`` symbols."""
    return symbols.select_symbols(_read(spark, lake, "symbol_info"), run_id, n)


def assign_symbol_ids(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stable symbol ids in listing order."""
    return symbols.assign_symbol_ids(_read(spark, lake, "symbol_info"))


def attach_symbol_id(spark: SparkSession, lake: Lake) -> DataFrame:
    """Traded symbols with their stable id and distinct trade count."""
    ids = assign_symbol_ids(spark, lake)
    return symbols.attach_symbol_id(_read(spark, lake, "trades"), ids)


def high_water_marks(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per symbol, the largest trade id, candle id, ticker id and version after a full load.

    Ids are dense per symbol, so the largest id is the number of distinct keys;
    no numbering is needed.
    """
    t = _read(spark, lake, "trades").where(F.col("symbol").isNotNull() & F.col("id").isNotNull())
    k = normalize.finished_klines(_read(spark, lake, "klines")).where(F.col("_1").isNotNull())
    x = _read(spark, lake, "ticker_24h").where(F.col("closeTime").isNotNull())
    s = _read(spark, lake, "symbol_info").where(F.col("run_id").isNotNull())
    parts = [
        t.groupBy("symbol").agg(F.max("id").alias("max_trade_id")),
        k.groupBy("symbol").agg(F.count_distinct("_1").cast("bigint").alias("max_kline_id")),
        x.groupBy("symbol").agg(F.count_distinct("closeTime").cast("bigint").alias("max_ticker_id")),
        s.groupBy("symbol").agg(F.count_distinct("run_id").cast("bigint").alias("max_version")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "symbol", "full_outer")
    return out.where(F.col("symbol").isNotNull()).select(
        "symbol", "max_trade_id", "max_kline_id", "max_ticker_id", "max_version"
    )


# ------------------------------------------------------------ marts


def _trailing_trades(spark: SparkSession, lake: Lake, as_of: _dt.datetime, columns: list[str]) -> DataFrame:
    """Typed trades, among them all of the day before ``as_of``."""
    end = as_timestamp_literal(as_of)
    return normalize.warehouse_trades_near(_read(spark, lake, "trades"), end - marts.day(), end, columns)


def trades_per_symbol(spark: SparkSession, lake: Lake, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Trades per symbol over the trailing day before ``as_of``."""
    return marts.trades_per_symbol(_trailing_trades(spark, lake, as_of, _TIMES), as_of)


def symbol_trade_series(
    spark: SparkSession, lake: Lake, symbol: str = config.DEFAULT_SYMBOL, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """One symbol's trailing-day trades in time order."""
    return marts.symbol_trade_series(_trailing_trades(spark, lake, as_of, ["price", "qty", "trade_time"]), symbol, as_of)


def symbol_candle_series(
    spark: SparkSession, lake: Lake, symbol: str = config.DEFAULT_SYMBOL, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """One symbol's trailing-day downloaded candles in time order."""
    return marts.symbol_candle_series(klines(spark, lake, numbered=False), symbol, as_of)


def mart_history(
    spark: SparkSession, lake: Lake,
    first: _dt.date = config.DEFAULT_HISTORY_FIRST, last: _dt.date = config.DEFAULT_HISTORY_LAST,
) -> DataFrame:
    """Trades-per-symbol mart for every midnight from ``first`` to ``last``, in one pass."""
    return marts.daily_trade_counts(trades(spark, lake, columns=_TIMES), config.days(first, last))


# ------------------------------------------------------------ market statistics


def klines_from_trades(spark: SparkSession, lake: Lake, interval: str = "1 minute") -> DataFrame:
    """Candles built from landed trades."""
    return market.klines_from_trades(trades(spark, lake, columns=_PRICED), interval)


def ticker_from_trades(spark: SparkSession, lake: Lake, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """24-hour ticker statistics built from landed trades."""
    return market.ticker_from_trades(trades(spark, lake, columns=_PRICED), as_of)


def second_bars(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per-second bars of every symbol: the model's feature rows."""
    return market.second_bars(trades(spark, lake, columns=["price", "qty", "trade_time"]))


def backtest_model(spark: SparkSession, lake: Lake, symbol: str = config.DEFAULT_SYMBOL, degree: int = config.MODEL_DEGREE) -> DataFrame:
    """For each day, the error of the price model fitted on all earlier days, next to that of keeping the last price."""
    own = _read(spark, lake, "trades").where(F.col("symbol") == F.lit(symbol))
    bars = market.second_bars(normalize.warehouse_trades(own, ["price", "qty", "trade_time"]).where("trade_time IS NOT NULL"))
    return backtest.backtest(stored(bars, "bars"), degree)


def approx_price_quantiles(spark: SparkSession, lake: Lake, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile price per symbol."""
    return market.approx_price_quantiles(trades(spark, lake, columns=["price", "trade_time"]), accuracy)


def daily_turnover(spark: SparkSession, lake: Lake, currency: str = config.DEFAULT_CURRENCY) -> DataFrame:
    """Daily turnover of every market in one currency, so that markets with different quote assets can be ranked."""
    sized = trades(spark, lake, columns=["price", "quote_qty", "trade_time"])
    return market.daily_turnover(sized, symbol_versions(spark, lake), currency)


# ------------------------------------------------------------ audits


def duplicate_trades(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trades landed more than once, and whether the copies disagree."""
    return quality.duplicate_trades(_read(spark, lake, "trades"))


def invalid_trade_values(spark: SparkSession, lake: Lake) -> DataFrame:
    """Raw trade rows with unusable values (see :mod:`tickvault.plans.audits` for the quarantine write)."""
    return quality.invalid_trade_values(_read(spark, lake, "trades"))


def trade_id_gaps(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trade id ranges never landed."""
    return quality.trade_id_gaps(_read(spark, lake, "trades"))


def candle_gaps(spark: SparkSession, lake: Lake) -> DataFrame:
    """Missing minutes in the downloaded candle history."""
    return quality.candle_gaps(_read(spark, lake, "klines"))


def kline_gap_pages(spark: SparkSession, lake: Lake) -> DataFrame:
    """Candle request pages (720 minutes each) that would refill every gap in the downloaded candles."""
    return paging.gap_pages(candle_gaps(spark, lake))


def late_landed_trades(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trades landed more than a day after they happened."""
    return quality.late_landed_trades(_read(spark, lake, "trades"), _read(spark, lake, "run_log"))


def ticker_coverage(spark: SparkSession, lake: Lake) -> DataFrame:
    """How much of each ticker snapshot's trade range landed."""
    return quality.ticker_coverage(_read(spark, lake, "ticker_24h"), _read(spark, lake, "trades"))


def run_status(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per ingest run: logged times, finished flag, symbols and landed rows per dataset."""
    tables = [_read(spark, lake, t) for t in ("run_log", "trades", "klines", "ticker_24h", "symbol_info")]
    return quality.run_status(*tables)


def reconcile_klines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Downloaded vs trade-derived one-minute candles, classified per minute."""
    return quality.reconcile_klines(klines(spark, lake, numbered=False), klines_from_trades(spark, lake, "1 minute"))


def manifest_id_drift(spark: SparkSession, lake: Lake) -> DataFrame:
    """Symbols whose manifest id drifted between runs."""
    return symbols.manifest_id_drift(_read(spark, lake, "run_log"), assign_symbol_ids(spark, lake))


def symbol_info_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Real changes of symbol metadata and rules between consecutive snapshots."""
    return symbols.symbol_info_changes(versioned_snapshots(spark, lake))


def current_symbol_info(spark: SparkSession, lake: Lake) -> DataFrame:
    """Newest snapshot of every symbol with its rule count."""
    return symbols.current_symbol_info(versioned_snapshots(spark, lake))


def trade_rule_check(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trades breaking the rules in force for the run that landed them."""
    kept = normalize.warehouse_trades(_read(spark, lake, "trades"), columns=["price", "qty"], with_run=True)
    return symbols.trade_rule_check(kept, versioned_snapshots(spark, lake))


# ------------------------------------------------------------ writing jobs

def _published(wh: _wh.Warehouse, table: str, columns: list[str]) -> DataFrame:
    return wh.table(table).select(*columns)


def load_warehouse(
    spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, warehouse: _wh.Warehouse | None = None
) -> DataFrame:
    """Load the lake up to run date ``upto`` into a warehouse (a new, empty one by default)."""
    wh = warehouse or _wh.new_warehouse(prepare(spark))
    return _wh.load_warehouse(spark, lake, wh, upto=upto)


def query_warehouse(
    spark: SparkSession, lake: Lake, sql: str = _wh.QUOTE_ASSET_VOLUME, warehouse: _wh.Warehouse | None = None, **args
) -> DataFrame:
    """An analyst's SQL over the warehouse tables, with ``args`` as its named parameters.

    By default, what each quote asset's markets traded per day.  Without a warehouse, the lake is loaded into a new one first.
    """
    if warehouse is None:
        warehouse = _wh.new_warehouse(prepare(spark))
        _wh.load_warehouse(spark, lake, warehouse)
    return warehouse.query(sql, **args)


def compact_lake(spark: SparkSession, lake: Lake, target: str | None = None) -> DataFrame:
    """Rewrite the lake into few large files without repeated rows, as a new lake, and return its trades."""
    return _compaction.compact_lake(prepare(spark), lake, target or scratch_dir(spark, "lake"))


def backfill_warehouse(spark: SparkSession, lake: Lake, warehouse: _wh.Warehouse | None = None) -> DataFrame:
    """Replay the warehouse load one run date at a time from empty."""
    wh = warehouse or _wh.new_warehouse(prepare(spark))
    return _wh.backfill_warehouse(spark, lake, wh)


def live_warehouse(spark: SparkSession, lake: Lake, source=None, warehouse: _wh.Warehouse | None = None,
                   trigger: str = "available") -> DataFrame:
    """Follow the live feed into a warehouse and return its trades, each once, whether from lake or feed.

    Without a warehouse, the lake is loaded into a new one first.  ``source`` is a message stream; by default the lake's captured messages.
    """
    if warehouse is None:
        warehouse = _wh.new_warehouse(prepare(spark))
        _wh.load_warehouse(spark, lake, warehouse, tables=["trades"])
    query = _live.follow_feed(warehouse, stream_messages(spark, source if source is not None else first_root(lake)), trigger)
    if trigger == "available":
        query.awaitTermination()
    return _live.live_trades(warehouse)


def _load_only(spark: SparkSession, lake: Lake, tables: list[str], upto, warehouse) -> _wh.Warehouse:
    wh = warehouse or _wh.new_warehouse(prepare(spark))
    _wh.load_warehouse(spark, lake, wh, upto=upto, tables=tables)
    return wh


def load_trades(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, warehouse=None) -> DataFrame:
    """Append new trades to the warehouse trades table and return the table."""
    wh = _load_only(spark, lake, ["trades"], upto, warehouse)
    return _published(wh, "trades", normalize.TRADE_COLUMNS)


def load_klines(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, warehouse=None) -> DataFrame:
    """Append new finished candles, continuing each symbol's ids, and return the table."""
    wh = _load_only(spark, lake, ["klines"], upto, warehouse)
    return _published(wh, "klines", normalize.KLINE_COLUMNS)


def load_tickers(spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, warehouse=None) -> DataFrame:
    """Append new ticker snapshots, continuing each symbol's ids, and return the table."""
    wh = _load_only(spark, lake, ["ticker_24h"], upto, warehouse)
    return _published(wh, "ticker_24h", normalize.TICKER_COLUMNS)


def load_symbol_versions(
    spark: SparkSession, lake: Lake, upto: _dt.date | str | None = None, warehouse=None
) -> DataFrame:
    """Append new metadata snapshots as symbol versions and return the table."""
    wh = _load_only(spark, lake, ["symbols"], upto, warehouse)
    return _published(wh, "symbols", normalize.SYMBOL_COLUMNS)


def create_warehouse_tables(spark: SparkSession, lake: Lake | None = None, root: str | None = None) -> DataFrame:
    """Create the warehouse and mart databases and the warehouse tables; list what exists."""
    wh = _wh.new_warehouse(prepare(spark), root).create()
    marts_db = wh.database.replace("market_dw", "changes_daily", 1)
    _marts.MartStore(spark, f"{wh.root}-marts", marts_db).create()
    return spark.sql(f"SHOW TABLES IN `{wh.database}`").select(
        F.col("namespace").alias("database"), F.col("tableName").alias("table_name")
    ).where(~F.col("table_name").isin("load_log", "trade_partitions"))


def refresh_marts(
    spark: SparkSession, lake: Lake, as_of: _dt.datetime = config.DEFAULT_AS_OF, symbol: str = config.DEFAULT_SYMBOL,
    warehouse: _wh.Warehouse | None = None, store: _marts.MartStore | None = None,
) -> DataFrame:
    """Load the warehouse (when none is given) and rebuild the four marts for ``as_of``."""
    wh = warehouse
    if wh is None:
        wh = _wh.new_warehouse(prepare(spark))
        _wh.load_warehouse(spark, lake, wh)
    store = store or new_mart_store(spark, wh)
    return _marts.refresh_marts(spark, wh, store, as_of, symbol)


def new_mart_store(spark: SparkSession, wh: _wh.Warehouse) -> _marts.MartStore:
    return _marts.MartStore(spark, f"{wh.root}-marts", wh.database.replace("market_dw", "changes_daily", 1))


def total_trades(
    spark: SparkSession, lake: Lake, as_ofs: list[_dt.datetime] | None = None,
    store: _marts.MartStore | None = None,
) -> DataFrame:
    """Store each listed day's trade count and publish the running total."""
    as_ofs = as_ofs or config.days(config.DEFAULT_REFRESH_FIRST, config.DEFAULT_REFRESH_LAST)
    if store is None:
        root = scratch_dir(prepare(spark), "marts")
        store = _marts.MartStore(spark, root, "changes_daily_" + root.rsplit("-", 1)[-1])
    return _marts.total_trades(spark, trades(spark, lake, columns=_TIMES), store, as_ofs)


def quarantine_invalid_trades(spark: SparkSession, lake: Lake, path: str | None = None) -> DataFrame:
    """Write raw trade rows with unusable values to a quarantine table and return it."""
    path = path or scratch_dir(prepare(spark), "quarantine") + "/invalid_trades"
    return _audits.keep_table(spark, invalid_trade_values(spark, lake), path)


def review_rule_violations(spark: SparkSession, lake: Lake, path: str | None = None) -> DataFrame:
    """Write trades that break their run's trading rules to a review table and return it."""
    path = path or scratch_dir(prepare(spark), "review") + "/rule_violations"
    return _audits.keep_table(spark, trade_rule_check(spark, lake), path)


# ------------------------------------------------------------ recorded responses


def ingest_responses(spark: SparkSession, lake: Lake, target: str | None = None) -> DataFrame:
    """Land the recorded exchange responses of ``lake`` in the lake ``target`` (a new one by default) and return its trades."""
    landed = _responses.land_responses(spark, _read(spark, lake, "exchange_responses"), target or scratch_dir(spark, "lake"))
    return landed.select("run_id", "symbol", "id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch")


def reconcile_responses(spark: SparkSession, lake: Lake) -> DataFrame:
    """What the exchange served each recorded run against what that run left in the lake, per dataset and symbol."""
    judged = responses.with_reason(_read(spark, lake, "exchange_responses"))
    parts = [responses.reconcile(judged, _read(spark, lake, table), table) for table in responses.RECORD_KEYS]
    return reduce(DataFrame.union, parts)


# ------------------------------------------------------------ ingest paging


def run_started_at(spark: SparkSession, lake: Lake, run_id: str) -> _dt.datetime | None:
    """A logged run's start (its smallest ``started_at``), or None when it is not logged."""
    t = _read(spark, lake, "run_log").where(F.col("run_id") == F.lit(run_id)).agg(F.min("started_at")).first()[0]
    if t is None:
        return None
    return t.replace(tzinfo=_dt.timezone.utc) if t.tzinfo is None else t.astimezone(_dt.timezone.utc)


def _run_tickers(spark: SparkSession, lake: Lake, run_id: str) -> DataFrame:
    tickers = _read(spark, lake, "ticker_24h").where(F.col("run_id") == F.lit(run_id))
    return paging.one_ticker_per_symbol(tickers)


def trade_pages(spark: SparkSession, lake: Lake, run_id: str = config.DEFAULT_RUN) -> DataFrame:
    """A landed run's trade request pages: ids after earlier runs' high-water mark, 1,000 per page."""
    started = run_started_at(spark, lake, run_id)
    marks = paging.landed_high_water_marks(_read(spark, lake, "trades"), _read(spark, lake, "run_log"), started)
    return paging.trade_pages(paging.trade_ranges(_run_tickers(spark, lake, run_id), marks))


def kline_pages(spark: SparkSession, lake: Lake, run_id: str = config.DEFAULT_RUN) -> DataFrame:
    """A landed run's candle request pages: its ticker windows in 12-hour pages."""
    return paging.kline_pages(_run_tickers(spark, lake, run_id))
