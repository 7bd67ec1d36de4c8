"""DuckDB SQL fragments shared by the reference queries.

Every job that has an exact answer also has a DuckDB query over the raw lake
tables (registered as views under their table names) that states the same
result independently of Spark; the tests compare the two.  These fragments are
the typed views those queries build on, written to the same rules as
:mod:`tickvault.operators.normalize`.
"""

from __future__ import annotations

# Whole-text decimal number: digits with an optional fraction and exponent.
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_TEXT = r"[+-]?[0-9]+"


def dec(x: str) -> str:
    """DECIMAL(28,10) of decimal text, NULL for anything else or overflow."""
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_TEXT}') THEN TRY_CAST({x} AS DECIMAL(28,10)) END)"


def int_text(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{INTEGER_TEXT}') THEN TRY_CAST({x} AS INTEGER) END)"


def bool_text(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def ts_ms(x: str) -> str:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return f"(epoch_us({x}) // 1000)"


def ts(literal: str) -> str:
    return f"TIMESTAMP '{literal}'"


def run_date() -> str:
    return "(year || '-' || month || '-' || day)"


# One raw trade per (symbol, id): the earliest landed copy, typed.
TYPED_TRADES = f"""typed_trades AS (
  SELECT symbol, id AS trade_id, {dec('price')} AS price, {dec('qty')} AS qty,
         {dec('quoteQty')} AS quote_qty, epoch_ms(time) AS trade_time,
         isBuyerMaker AS is_buyer_maker, isBestMatch AS is_best_match, run_id
  FROM trades
  WHERE symbol IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY ingested_at, run_id) = 1
)"""

# One finished raw candle per (symbol, open time), typed and numbered.
TYPED_KLINES = f"""typed_klines AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY _1) AS kline_id,
         epoch_ms(_1) AS open_time, {dec('_2')} AS open_price, {dec('_3')} AS high_price,
         {dec('_4')} AS low_price, {dec('_5')} AS close_price, {dec('_6')} AS volume,
         epoch_ms(_7) AS close_time, {dec('_8')} AS quote_volume, _9 AS number_of_trades,
         {dec('_10')} AS taker_buy_base_volume, {dec('_11')} AS taker_buy_quote_volume, _12 AS ignored
  FROM (
    SELECT * FROM klines
    WHERE symbol IS NOT NULL AND _1 IS NOT NULL AND _7 < {ts_ms('ingested_at')}
    QUALIFY row_number() OVER (PARTITION BY symbol, _1 ORDER BY ingested_at, run_id) = 1
  )
)"""

# One metadata snapshot per (symbol, run_id), versioned 1, 2, ... per symbol.
SNAPSHOTS = """snapshots AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingested_at, run_id) AS version
  FROM (
    SELECT * FROM symbol_info
    WHERE symbol IS NOT NULL AND run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, run_id ORDER BY ingested_at) = 1
  )
)"""

# Stable symbol ids: runs ordered by first landing; new symbols numbered after all earlier ids.
SYMBOL_IDS = """runs AS (
  SELECT run_id, min(ingested_at) AS first_landed FROM symbol_info GROUP BY run_id
), first_listing AS (
  SELECT s.symbol, arg_min(r.run_id, (r.first_landed, r.run_id)) AS first_run_id,
         min((r.first_landed, r.run_id)) AS k
  FROM (SELECT DISTINCT run_id, symbol FROM symbol_info WHERE symbol IS NOT NULL) s
  JOIN runs r USING (run_id)
  GROUP BY s.symbol
), symbol_ids AS (
  SELECT symbol, (row_number() OVER (ORDER BY k, symbol) - 1)::BIGINT AS symbol_id, first_run_id
  FROM first_listing
)"""
