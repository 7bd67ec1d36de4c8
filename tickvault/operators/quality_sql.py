"""DuckDB reference SQL for the lake audits."""

from tickvault.functions.sql import DECIMAL_TEXT, dec, ts_ms

DUPLICATE_TRADES = """SELECT symbol, id, count(*)::BIGINT AS n_rows, count(DISTINCT run_id)::BIGINT AS n_runs,
  count(DISTINCT (price, qty, quoteQty, time, isBuyerMaker, isBestMatch)) > 1 AS conflicting
FROM trades
GROUP BY symbol, id
HAVING count(*) > 1"""


def _unparsable(x: str) -> str:
    return f"({x} IS NULL OR NOT regexp_full_match({x}, '{DECIMAL_TEXT}') OR {dec(x)} IS NULL)"


INVALID_TRADE_VALUES = f"""SELECT * FROM (
  SELECT symbol, id, run_id, price, qty, quoteQty,
    list_sort(list_filter([
      CASE WHEN {_unparsable('price')} THEN 'price_unparsable' END,
      CASE WHEN {_unparsable('qty')} THEN 'qty_unparsable' END,
      CASE WHEN {_unparsable('quoteQty')} THEN 'quote_unparsable' END,
      CASE WHEN {dec('price')} <= 0 THEN 'price_not_positive' END,
      CASE WHEN {dec('qty')} <= 0 THEN 'qty_not_positive' END
    ], lambda r: r IS NOT NULL)) AS reasons
  FROM trades
) WHERE len(reasons) > 0"""

TRADE_ID_GAPS = """WITH ids AS (
  SELECT DISTINCT symbol, id FROM trades WHERE symbol IS NOT NULL AND id IS NOT NULL
), nxt AS (
  SELECT symbol, id, lead(id) OVER (PARTITION BY symbol ORDER BY id) AS next_id FROM ids
)
SELECT symbol, id + 1 AS first_missing_id, next_id - 1 AS last_missing_id, next_id - id - 1 AS n_missing
FROM nxt WHERE next_id - id > 1"""

CANDLE_GAPS = f"""WITH m AS (
  SELECT DISTINCT symbol, _1 // 60000 AS minute FROM klines
  WHERE symbol IS NOT NULL AND _1 IS NOT NULL AND _7 < {ts_ms('ingested_at')}
), nxt AS (
  SELECT symbol, minute, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS next_minute FROM m
)
SELECT symbol, epoch_ms((minute + 1) * 60000) AS gap_start, epoch_ms((next_minute - 1) * 60000) AS gap_end,
  next_minute - minute - 1 AS missing_minutes
FROM nxt WHERE next_minute - minute > 1"""

LATE_LANDED_TRADES = f"""WITH starts AS (
  SELECT run_id, min(started_at) AS run_started_at FROM run_log GROUP BY run_id
)
SELECT DISTINCT t.symbol, t.id, t.run_id, epoch_ms(t.time) AS trade_time, timezone('UTC', s.run_started_at) AS run_started_at,
  {ts_ms('s.run_started_at')} - 86400000 - t.time AS lag_ms
FROM trades t JOIN starts s USING (run_id)
WHERE {ts_ms('s.run_started_at')} - 86400000 - t.time > 0"""

TICKER_COVERAGE = """WITH snaps AS (
  SELECT symbol, run_id, firstId AS first_id, lastId AS last_id FROM ticker_24h
  QUALIFY row_number() OVER (PARTITION BY symbol, run_id ORDER BY ingested_at) = 1
), ids AS (
  SELECT DISTINCT symbol, id FROM trades WHERE id IS NOT NULL
), kept AS (
  SELECT * FROM snaps WHERE first_id >= 0 AND last_id >= first_id
)
SELECT k.symbol, k.run_id, k.first_id, k.last_id, k.last_id - k.first_id + 1 AS expected,
  count(i.id)::BIGINT AS landed, k.last_id - k.first_id + 1 - count(i.id)::BIGINT AS missing
FROM kept k LEFT JOIN ids i ON i.symbol = k.symbol AND i.id BETWEEN k.first_id AND k.last_id
GROUP BY k.symbol, k.run_id, k.first_id, k.last_id"""

RUN_STATUS = """WITH runs AS (
  SELECT run_id FROM run_log UNION SELECT run_id FROM trades UNION SELECT run_id FROM klines
  UNION SELECT run_id FROM ticker_24h UNION SELECT run_id FROM symbol_info
), logged AS (
  SELECT run_id, min(started_at) AS started_at, min(finished_at) AS finished_at,
         count(DISTINCT symbol) AS n_symbols FROM run_log GROUP BY run_id
), t AS (SELECT run_id, count(*) AS n FROM trades GROUP BY run_id),
k AS (SELECT run_id, count(*) AS n FROM klines GROUP BY run_id),
x AS (SELECT run_id, count(*) AS n FROM ticker_24h GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM symbol_info GROUP BY run_id)
SELECT r.run_id, timezone('UTC', l.started_at) AS started_at, timezone('UTC', l.finished_at) AS finished_at,
  l.finished_at IS NOT NULL AS finished,
  coalesce(l.n_symbols, 0)::BIGINT AS n_symbols, coalesce(t.n, 0)::BIGINT AS trade_rows,
  coalesce(k.n, 0)::BIGINT AS kline_rows, coalesce(x.n, 0)::BIGINT AS ticker_rows,
  coalesce(s.n, 0)::BIGINT AS symbol_info_rows
FROM runs r LEFT JOIN logged l USING (run_id) LEFT JOIN t USING (run_id) LEFT JOIN k USING (run_id)
  LEFT JOIN x USING (run_id) LEFT JOIN s USING (run_id)
WHERE r.run_id IS NOT NULL"""

QUERIES = {
    "duplicate_trades": DUPLICATE_TRADES,
    "invalid_trade_values": INVALID_TRADE_VALUES,
    "trade_id_gaps": TRADE_ID_GAPS,
    "candle_gaps": CANDLE_GAPS,
    "late_landed_trades": LATE_LANDED_TRADES,
    "ticker_coverage": TICKER_COVERAGE,
    "run_status": RUN_STATUS,
}
