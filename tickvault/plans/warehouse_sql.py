"""DuckDB reference SQL of jobs over the loaded warehouse and the compacted lake."""

from tickvault.functions.sql import SNAPSHOTS, TYPED_TRADES

QUOTE_ASSET_VOLUME = f"""WITH {TYPED_TRADES}, {SNAPSHOTS}, latest AS (
  SELECT symbol, quoteAsset AS quote_asset FROM snapshots QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY version DESC) = 1
)
SELECT t.trade_time::DATE AS trade_date, quote_asset, count(DISTINCT t.symbol) AS n_symbols, count(*) AS n_trades,
  sum(quote_qty)::DECIMAL(38,10) AS quote_volume
FROM typed_trades t LEFT JOIN latest USING (symbol) GROUP BY 1, 2"""

COMPACTED_TRADES = "SELECT DISTINCT * EXCLUDE (ingested_at), timezone('UTC', ingested_at) AS ingested_at FROM trades"

QUERIES = {"query_warehouse": QUOTE_ASSET_VOLUME, "compact_lake": COMPACTED_TRADES}
