"""DuckDB reference SQL for market statistics derived from trades."""

from tickvault.functions.sql import SNAPSHOTS, TYPED_KLINES, TYPED_TRADES

PRICED = "priced AS (SELECT * FROM typed_trades WHERE price IS NOT NULL AND qty IS NOT NULL)"


def mean_half_up_6(price: str) -> str:
    """Mean of a DECIMAL(28,10) column rounded half-up to 6 places, exactly, as DOUBLE.

    With s = sum in units of 1e-10 and n rows, the answer in units of 1e-6 is
    floor((2s + n * 1e4) / (2 * n * 1e4)) for non-negative prices, and the
    symmetric expression for negative sums.
    """
    s = f"(sum({price}) * 10000000000)::HUGEINT"
    n = "count(*)::HUGEINT"
    pos = f"(2 * {s} + {n} * 10000) // (2 * {n} * 10000)"
    neg = f"-((-2 * {s} + {n} * 10000) // (2 * {n} * 10000))"
    return f"((CASE WHEN {s} >= 0 THEN {pos} ELSE {neg} END)::DOUBLE / 1000000.0)"


KLINES_FROM_TRADES = f"""WITH {TYPED_TRADES}, {PRICED}
SELECT symbol, epoch_ms((epoch_ms(trade_time) // 60000) * 60000) AS open_time,
  epoch_ms((epoch_ms(trade_time) // 60000) * 60000 + 59999) AS close_time,
  first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
  last(price ORDER BY trade_time, trade_id) AS close_price,
  sum(qty)::DECIMAL(28,10) AS volume, sum(quote_qty)::DECIMAL(28,10) AS quote_volume,
  count(*)::BIGINT AS number_of_trades,
  coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0)::DECIMAL(28,10) AS taker_buy_base_volume,
  coalesce(sum(quote_qty) FILTER (WHERE NOT is_buyer_maker), 0)::DECIMAL(28,10) AS taker_buy_quote_volume
FROM priced
GROUP BY 1, 2, 3"""

TICKER_FROM_TRADES = f"""WITH {TYPED_TRADES}, {PRICED},
w AS (SELECT * FROM priced
      WHERE trade_time >= TIMESTAMP '2025-05-11 00:00:00' AND trade_time < TIMESTAMP '2025-05-12 00:00:00'),
agg AS (
  SELECT symbol, first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS last_price,
    sum(qty) AS volume, sum(quote_qty) AS quote_volume, min(trade_id) AS first_id, max(trade_id) AS last_id,
    count(*)::BIGINT AS trade_count
  FROM w GROUP BY symbol
), prev AS (
  SELECT symbol, last(price ORDER BY trade_time, trade_id) AS prev_close_price
  FROM priced WHERE trade_time < TIMESTAMP '2025-05-11 00:00:00' GROUP BY symbol
)
SELECT agg.symbol, open_price, high_price, low_price, last_price,
  (last_price - open_price)::DECIMAL(28,10) AS price_change,
  CASE WHEN open_price <> 0 THEN 100 * (last_price - open_price)::DOUBLE / open_price::DOUBLE END AS price_change_percent,
  CASE WHEN volume <> 0 THEN quote_volume::DOUBLE / volume::DOUBLE END AS weighted_avg_price,
  volume::DECIMAL(28,10) AS volume, quote_volume::DECIMAL(28,10) AS quote_volume,
  first_id, last_id, trade_count, prev_close_price,
  NULL::DECIMAL(28,10) AS bid_price, NULL::DECIMAL(28,10) AS ask_price
FROM agg LEFT JOIN prev USING (symbol)"""

SECOND_BARS = f"""WITH {TYPED_TRADES}, {PRICED}
SELECT symbol, date_trunc('second', trade_time) AS window_start,
  year(window_start)::INT AS year, month(window_start)::INT AS month, day(window_start)::INT AS day,
  hour(window_start)::INT AS hour, minute(window_start)::INT AS minute, second(window_start)::INT AS second,
  round(sum(qty), 6)::DOUBLE AS qty, {mean_half_up_6('price')} AS price, count(*)::BIGINT AS n_trades
FROM priced
GROUP BY symbol, window_start"""

RECONCILE_KLINES = f"""WITH {TYPED_TRADES}, {PRICED}, {TYPED_KLINES},
derived AS (
  SELECT symbol, epoch_ms((epoch_ms(trade_time) // 60000) * 60000) AS open_time,
         count(*)::BIGINT AS derived_trades, sum(qty)::DECIMAL(28,10) AS derived_volume
  FROM priced GROUP BY 1, 2
), span AS (
  SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM typed_klines GROUP BY symbol
), d AS (
  SELECT derived.* FROM derived JOIN span USING (symbol) WHERE open_time BETWEEN lo AND hi
), k AS (
  SELECT symbol, open_time, number_of_trades AS downloaded_trades, volume AS downloaded_volume FROM typed_klines
)
SELECT coalesce(k.symbol, d.symbol) AS symbol, coalesce(k.open_time, d.open_time) AS open_time,
  k.downloaded_trades, d.derived_trades, k.downloaded_volume, d.derived_volume,
  CASE WHEN d.symbol IS NULL THEN 'missing_derived'
       WHEN k.symbol IS NULL THEN 'missing_download'
       WHEN k.downloaded_trades IS NOT DISTINCT FROM d.derived_trades
        AND k.downloaded_volume IS NOT DISTINCT FROM d.derived_volume THEN 'match'
       ELSE 'mismatch' END AS status
FROM k FULL OUTER JOIN d ON k.symbol = d.symbol AND k.open_time = d.open_time"""

DAILY_TURNOVER = f"""WITH {TYPED_TRADES}, {SNAPSHOTS}, assets AS (
  SELECT symbol, baseAsset AS base, quoteAsset AS quote FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY version DESC) = 1
), markets AS (
  SELECT base AS asset, min(symbol) AS symbol FROM assets WHERE quote = 'USDV' GROUP BY base
), prices AS (
  SELECT asset, trade_time, arg_max(price, trade_id) AS price FROM typed_trades JOIN markets USING (symbol)
  WHERE price > 0 AND trade_time IS NOT NULL GROUP BY 1, 2
), sized AS (
  SELECT t.*, quote FROM typed_trades t LEFT JOIN assets USING (symbol) WHERE quote_qty IS NOT NULL
), valued AS (
  SELECT s.symbol, s.trade_time::DATE AS trade_date,
         s.quote_qty::DOUBLE * CASE WHEN quote = 'USDV' THEN 1 ELSE p.price::DOUBLE END AS value
  FROM sized s ASOF LEFT JOIN prices p ON s.quote = p.asset AND s.trade_time >= p.trade_time
)
SELECT symbol, trade_date, count(*) AS n_trades, sum(value) AS turnover, count(*) - count(value) AS n_unconverted
FROM valued GROUP BY 1, 2"""

QUERIES = {
    "daily_turnover": DAILY_TURNOVER,
    "klines_from_trades": KLINES_FROM_TRADES,
    "ticker_from_trades": TICKER_FROM_TRADES,
    "second_bars": SECOND_BARS,
    "reconcile_klines": RECONCILE_KLINES,
}
