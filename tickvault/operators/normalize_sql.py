"""DuckDB reference SQL for the typed warehouse tables (full load, no date limit)."""

from tickvault.functions.sql import SNAPSHOTS, TYPED_KLINES, TYPED_TRADES, dec, ts_ms

LOAD_TRADES = f"""WITH {TYPED_TRADES}
SELECT symbol, trade_id, price, qty, quote_qty, trade_time, is_buyer_maker, is_best_match
FROM typed_trades"""

LOAD_KLINES = f"""WITH {TYPED_KLINES}
SELECT * FROM typed_klines"""

_TICKER_DECIMALS = [
    ("priceChange", "price_change"), ("priceChangePercent", "price_change_percent"),
    ("weightedAvgPrice", "weighted_avg_price"), ("prevClosePrice", "prev_close_price"),
    ("lastPrice", "last_price"), ("bidPrice", "bid_price"), ("askPrice", "ask_price"),
    ("openPrice", "open_price"), ("highPrice", "high_price"), ("lowPrice", "low_price"),
    ("volume", "volume"),
]

LOAD_TICKERS = f"""SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY closeTime) AS ticker_id,
  {', '.join(f"{dec(r)} AS {w}" for r, w in _TICKER_DECIMALS)},
  epoch_ms(openTime) AS open_time, epoch_ms(closeTime) AS close_time,
  firstId AS first_trade_id, lastId AS last_trade_id, count AS trade_count
FROM (
  SELECT * FROM ticker_24h WHERE symbol IS NOT NULL AND closeTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, closeTime ORDER BY ingested_at, run_id) = 1
)"""

LOAD_SYMBOL_VERSIONS = f"""WITH {SNAPSHOTS}
SELECT symbol, version, run_id, status, baseAsset AS base_asset, quoteAsset AS quote_asset,
  defaultSelfTradePreventionMode AS default_self_trade_prevention_mode,
  baseAssetPrecision AS base_asset_precision, quotePrecision AS quote_precision,
  quoteAssetPrecision AS quote_asset_precision, baseCommissionPrecision AS base_commission_precision,
  quoteCommissionPrecision AS quote_commission_precision, icebergAllowed AS iceberg_allowed,
  ocoAllowed AS oco_allowed, quoteOrderQtyMarketAllowed AS quote_order_qty_market_allowed,
  allowTrailingStop AS allow_trailing_stop, cancelReplaceAllowed AS cancel_replace_allowed,
  isSpotTradingAllowed AS is_spot_trading_allowed, isMarginTradingAllowed AS is_margin_trading_allowed
FROM snapshots"""

HIGH_WATER_MARKS = f"""WITH
t AS (SELECT symbol, max(id) AS max_trade_id FROM trades WHERE symbol IS NOT NULL AND id IS NOT NULL GROUP BY symbol),
k AS (SELECT symbol, count(DISTINCT _1) AS max_kline_id FROM klines
      WHERE symbol IS NOT NULL AND _1 IS NOT NULL AND _7 < {ts_ms('ingested_at')} GROUP BY symbol),
x AS (SELECT symbol, count(DISTINCT closeTime) AS max_ticker_id FROM ticker_24h
      WHERE symbol IS NOT NULL AND closeTime IS NOT NULL GROUP BY symbol),
s AS (SELECT symbol, count(DISTINCT run_id) AS max_version FROM symbol_info
      WHERE symbol IS NOT NULL AND run_id IS NOT NULL GROUP BY symbol),
syms AS (SELECT symbol FROM t UNION SELECT symbol FROM k UNION SELECT symbol FROM x UNION SELECT symbol FROM s)
SELECT syms.symbol, t.max_trade_id, k.max_kline_id::BIGINT AS max_kline_id,
       x.max_ticker_id::BIGINT AS max_ticker_id, s.max_version::BIGINT AS max_version
FROM syms LEFT JOIN t USING (symbol) LEFT JOIN k USING (symbol) LEFT JOIN x USING (symbol) LEFT JOIN s USING (symbol)"""

SCAN_LAKE_DAY = """SELECT * EXCLUDE (ingested_at), timezone('UTC', ingested_at) AS ingested_at FROM trades
WHERE symbol = 'KVRUSDV' AND year = '2025' AND month = '05' AND day = '09'"""

QUERIES = {
    "load_trades": LOAD_TRADES,
    "load_warehouse": LOAD_TRADES,
    "backfill_warehouse": LOAD_TRADES,
    "load_klines": LOAD_KLINES,
    "load_tickers": LOAD_TICKERS,
    "load_symbol_versions": LOAD_SYMBOL_VERSIONS,
    "high_water_marks": HIGH_WATER_MARKS,
    "scan_lake_day": SCAN_LAKE_DAY,
}
