"""DuckDB reference SQL for the dashboard marts at their default parameters."""

from tickvault.functions.sql import TYPED_KLINES, TYPED_TRADES

_WINDOW = "trade_time >= TIMESTAMP '2025-05-11 00:00:00' AND trade_time < TIMESTAMP '2025-05-12 00:00:00'"

TRADES_PER_SYMBOL = f"""WITH {TYPED_TRADES}
SELECT symbol, count(*)::BIGINT AS number_of_trades
FROM typed_trades WHERE {_WINDOW}
GROUP BY symbol"""

SYMBOL_TRADE_SERIES = f"""WITH {TYPED_TRADES}
SELECT trade_id, price, qty, trade_time
FROM typed_trades WHERE symbol = 'KVRUSDV' AND {_WINDOW}
ORDER BY trade_time, trade_id"""

SYMBOL_CANDLE_SERIES = f"""WITH {TYPED_KLINES}
SELECT open_time, open_price, close_price, high_price, low_price
FROM typed_klines
WHERE symbol = 'KVRUSDV'
  AND open_time >= TIMESTAMP '2025-05-11 00:00:00' AND open_time < TIMESTAMP '2025-05-12 00:00:00'
ORDER BY open_time"""

MART_HISTORY = f"""WITH {TYPED_TRADES}
SELECT date_trunc('day', trade_time) + INTERVAL 1 DAY AS as_of, symbol, count(*)::BIGINT AS number_of_trades
FROM typed_trades
WHERE trade_time >= TIMESTAMP '2025-04-30 00:00:00' AND trade_time < TIMESTAMP '2025-05-16 00:00:00'
GROUP BY 1, 2"""

TOTAL_TRADES = f"""WITH {TYPED_TRADES},
days AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-05-02 00:00:00', TIMESTAMP '2025-05-15 00:00:00', INTERVAL 1 DAY)) AS as_of
), counts AS (
  SELECT d.as_of, count(t.trade_id)::BIGINT AS daily_trades
  FROM days d LEFT JOIN typed_trades t
    ON t.trade_time >= d.as_of - INTERVAL 24 HOURS AND t.trade_time < d.as_of
  GROUP BY d.as_of
)
SELECT as_of, daily_trades, (sum(daily_trades) OVER (ORDER BY as_of))::BIGINT AS total_trades
FROM counts"""

QUERIES = {
    "trades_per_symbol": TRADES_PER_SYMBOL,
    "refresh_marts": TRADES_PER_SYMBOL,
    "symbol_trade_series": SYMBOL_TRADE_SERIES,
    "symbol_candle_series": SYMBOL_CANDLE_SERIES,
    "mart_history": MART_HISTORY,
    "total_trades": TOTAL_TRADES,
}
