"""DuckDB reference SQL for the ingest paging and the daily job, at their default runs."""

from tickvault.functions.sql import TYPED_TRADES, run_date


def _ranges(run_id: str) -> str:
    """CTEs: the run's tickers (one per symbol) and each symbol's id range still to fetch."""
    return f"""run_start AS (
  SELECT min(started_at) AS s FROM run_log WHERE run_id = '{run_id}'
), earlier AS (
  SELECT run_id FROM run_log GROUP BY run_id HAVING min(started_at) < (SELECT s FROM run_start)
), hw AS (
  SELECT symbol, max(id) AS h FROM trades
  WHERE run_id IN (SELECT run_id FROM earlier) AND symbol IS NOT NULL AND id IS NOT NULL GROUP BY symbol
), tk AS (
  SELECT * FROM ticker_24h WHERE run_id = '{run_id}'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingested_at) = 1
), rng AS (
  SELECT tk.symbol, tk.lastId AS last_id, coalesce(hw.h + 1, tk.firstId) AS start
  FROM tk LEFT JOIN hw USING (symbol) WHERE tk.firstId >= 0 AND tk.lastId >= 0
)"""


TRADE_PAGES = f"""WITH {_ranges('scheduled__2025-05-09T04:15:00+00:00')}, p AS (
  SELECT symbol, last_id, unnest(generate_series(start, last_id, 1000)) AS page_start FROM rng WHERE start <= last_id
)
SELECT symbol, page_start, least(page_start + 999, last_id) AS page_end,
       least(page_start + 999, last_id) - page_start + 1 AS n_ids
FROM p"""

KLINE_PAGES = """WITH tk AS (
  SELECT * FROM ticker_24h WHERE run_id = 'scheduled__2025-05-09T04:15:00+00:00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingested_at) = 1
), p AS (
  SELECT symbol, closeTime, unnest(generate_series(openTime, closeTime, 43200000)) AS page_start
  FROM tk WHERE closeTime >= openTime
)
SELECT symbol, page_start, least(page_start + 43199999, closeTime) AS page_end FROM p"""

DAILY_RUN = f"""WITH {TYPED_TRADES}, {_ranges('scheduled__2025-05-12T04:15:00+00:00')},
listed AS (
  SELECT DISTINCT symbol FROM symbol_info WHERE run_id = 'scheduled__2025-05-12T04:15:00+00:00'
), base AS (
  SELECT symbol, id AS trade_id, epoch_ms(time) AS trade_time FROM trades
  WHERE {run_date()} <= '2025-05-12' AND symbol IN (SELECT symbol FROM listed) AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY ingested_at, run_id) = 1
), landed AS (
  SELECT t.symbol, t.trade_id, t.trade_time FROM typed_trades t
  JOIN rng ON t.symbol = rng.symbol AND t.trade_id BETWEEN rng.start AND rng.last_id
  WHERE t.symbol IN (SELECT symbol FROM listed)
), wh AS (
  SELECT * FROM base
  UNION ALL
  SELECT * FROM landed WHERE (symbol, trade_id) NOT IN (SELECT (symbol, trade_id) FROM base)
)
SELECT symbol, count(*)::BIGINT AS number_of_trades FROM wh
WHERE trade_time >= TIMESTAMP '2025-05-11 00:00:00' AND trade_time < TIMESTAMP '2025-05-12 00:00:00'
GROUP BY symbol"""

# Landed rows of the default run without the landing time, which is the run's own clock.
LAND_TRADES = f"""WITH {_ranges('scheduled__2025-05-09T04:15:00+00:00')}, served AS (
  SELECT * FROM trades WHERE symbol IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY ingested_at, run_id) = 1
)
SELECT s.symbol, s.id, s.price, s.qty, s.quoteQty, s.time, s.isBuyerMaker, s.isBestMatch,
  '2025' AS year, '05' AS month, '09' AS day, 'scheduled__2025-05-09T04:15:00+00:00' AS run_id
FROM served s JOIN rng ON s.symbol = rng.symbol AND s.id BETWEEN rng.start AND rng.last_id"""

LAND_KLINES = """WITH tk AS (
  SELECT * FROM ticker_24h WHERE run_id = 'scheduled__2025-05-09T04:15:00+00:00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingested_at) = 1
), served AS (
  SELECT * FROM klines WHERE _7 < epoch_us(ingested_at) // 1000
  QUALIFY row_number() OVER (PARTITION BY symbol, _1 ORDER BY ingested_at, run_id) = 1
)
SELECT s.symbol, s._1, s._2, s._3, s._4, s._5, s._6, s._7, s._8, s._9, s._10, s._11, s._12,
  '2025' AS year, '05' AS month, '09' AS day, 'scheduled__2025-05-09T04:15:00+00:00' AS run_id
FROM served s JOIN tk ON s.symbol = tk.symbol AND s._1 >= tk.openTime AND s._7 <= tk.closeTime"""

KLINE_GAP_PAGES = """WITH m AS (
  SELECT DISTINCT symbol, _1 // 60000 AS minute FROM klines
  WHERE symbol IS NOT NULL AND _1 IS NOT NULL AND _7 < epoch_us(ingested_at) // 1000
), nxt AS (
  SELECT symbol, minute, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS next_minute FROM m
), gaps AS (
  SELECT symbol, (minute + 1) * 60000 AS open_ms, (next_minute - 1) * 60000 + 59999 AS close_ms
  FROM nxt WHERE next_minute - minute > 1
), p AS (
  SELECT symbol, close_ms, unnest(generate_series(open_ms, close_ms, 43200000)) AS page_start FROM gaps
)
SELECT symbol, page_start, least(page_start + 43199999, close_ms) AS page_end FROM p"""

QUERIES = {
    "kline_gap_pages": KLINE_GAP_PAGES,
    "trade_pages": TRADE_PAGES,
    "kline_pages": KLINE_PAGES,
}

