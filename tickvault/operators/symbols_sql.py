"""DuckDB reference SQL for symbol identity, snapshot history and rule checks."""

from tickvault.functions.sql import SNAPSHOTS, SYMBOL_IDS, TYPED_TRADES, dec

ASSIGN_SYMBOL_IDS = f"""WITH {SYMBOL_IDS}
SELECT symbol, symbol_id, first_run_id FROM symbol_ids"""

ATTACH_SYMBOL_ID = f"""WITH {SYMBOL_IDS}, traded AS (
  SELECT symbol, count(DISTINCT id)::BIGINT AS n_trades FROM trades WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT t.symbol, i.symbol_id, t.n_trades FROM traded t LEFT JOIN symbol_ids i USING (symbol)"""

MANIFEST_ID_DRIFT = f"""WITH {SYMBOL_IDS}, logged AS (
  SELECT DISTINCT run_id, symbol, symbol_id FROM run_log
), per_symbol AS (
  SELECT symbol, count(DISTINCT run_id)::BIGINT AS n_runs, list_sort(list(DISTINCT symbol_id)) AS logged_ids
  FROM logged GROUP BY symbol HAVING count(DISTINCT symbol_id) > 1
)
SELECT p.symbol, p.n_runs, p.logged_ids, i.symbol_id AS stable_id
FROM per_symbol p LEFT JOIN symbol_ids i USING (symbol)"""

LATEST_RUN_SYMBOLS = """WITH latest AS (
  SELECT run_id FROM run_log WHERE finished_at IS NOT NULL ORDER BY finished_at DESC, run_id DESC LIMIT 1
)
SELECT DISTINCT run_id, symbol_id, symbol FROM run_log JOIN latest USING (run_id)"""

SELECT_SYMBOLS = """SELECT symbol, row_number() OVER (ORDER BY symbol COLLATE "binary")::INT AS rank
FROM (SELECT DISTINCT symbol FROM symbol_info
      WHERE run_id = 'scheduled__2025-05-09T04:15:00+00:00' AND symbol IS NOT NULL)
QUALIFY rank <= 100"""

CURRENT_SYMBOL_INFO = f"""WITH {SNAPSHOTS}
SELECT symbol, version, run_id, status, baseAsset AS base_asset, quoteAsset AS quote_asset,
  isSpotTradingAllowed AS is_spot_trading_allowed, coalesce(len(filters), 0)::INT AS n_rules
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY version DESC) = 1"""


def _first(tag: str, key: str) -> str:
    return dec(f"list_filter(filters, lambda m: m['filterType'] = '{tag}')[1]['{key}']")


TRADE_RULE_CHECK = f"""WITH {TYPED_TRADES}, {SNAPSHOTS}, r AS (
  SELECT symbol, run_id,
    {_first('PRICE_FILTER', 'minPrice')} AS min_price, {_first('PRICE_FILTER', 'maxPrice')} AS max_price,
    {_first('PRICE_FILTER', 'tickSize')} AS tick_size, {_first('LOT_SIZE', 'minQty')} AS min_qty,
    {_first('LOT_SIZE', 'maxQty')} AS max_qty, {_first('LOT_SIZE', 'stepSize')} AS step_size,
    {_first('NOTIONAL', 'minNotional')} AS min_notional
  FROM snapshots
), j AS (
  SELECT t.symbol, t.trade_id, t.run_id, t.price AS p, t.qty AS q, r.* EXCLUDE (symbol, run_id)
  FROM typed_trades t LEFT JOIN r ON r.symbol = t.symbol AND r.run_id = t.run_id
), flagged AS (
  SELECT symbol, trade_id, run_id,
    CASE WHEN p IS NULL OR q IS NULL THEN ['unparsable'] ELSE list_sort(list_filter([
      CASE WHEN p < min_price OR (max_price > 0 AND p > max_price) THEN 'price_range' END,
      CASE WHEN tick_size > 0 AND (p - min_price) % tick_size <> 0 THEN 'tick' END,
      CASE WHEN q < min_qty OR q > max_qty THEN 'qty_range' END,
      CASE WHEN step_size > 0 AND (q - min_qty) % step_size <> 0 THEN 'step' END,
      CASE WHEN p * q < min_notional THEN 'min_notional' END
    ], lambda c: c IS NOT NULL)) END AS violations
  FROM j
)
SELECT * FROM flagged WHERE len(violations) > 0"""

_SCALAR = [
    "allowTrailingStop", "baseAsset", "baseAssetPrecision", "baseCommissionPrecision", "cancelReplaceAllowed",
    "defaultSelfTradePreventionMode", "icebergAllowed", "isMarginTradingAllowed", "isSpotTradingAllowed",
    "ocoAllowed", "quoteAsset", "quoteAssetPrecision", "quoteCommissionPrecision", "quoteOrderQtyMarketAllowed",
    "quotePrecision", "status",
]
_LISTS = ["allowedSelfTradePreventionModes", "orderTypes", "permissions"]


def _normal(c: str) -> str:
    if c == "filters":
        return ("list_sort(list_distinct(flatten(list_transform(filters, lambda m: list_transform(map_entries(m), "
                "lambda e: struct_pack(t := m['filterType'], k := e.key, v := e.value))))))")
    if c in _LISTS:
        return f"list_sort(list_distinct({c}))"
    return c


_COMPARED = sorted(_SCALAR + _LISTS + ["filters"])

SYMBOL_INFO_CHANGES = f"""WITH {SNAPSHOTS}, n AS (
  SELECT symbol, version, {', '.join(f"{_normal(c)} AS {c}" for c in _COMPARED)} FROM snapshots
), p AS (
  SELECT *, {', '.join(f"lag({c}) OVER w AS p_{c}" for c in _COMPARED)}, lag(version) OVER w AS p_version
  FROM n WINDOW w AS (PARTITION BY symbol ORDER BY version)
), c AS (
  SELECT symbol, version, list_filter([{', '.join(
      f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed
  FROM p WHERE p_version IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0"""

QUERIES = {
    "symbol_info_changes": SYMBOL_INFO_CHANGES,
    "assign_symbol_ids": ASSIGN_SYMBOL_IDS,
    "attach_symbol_id": ATTACH_SYMBOL_ID,
    "manifest_id_drift": MANIFEST_ID_DRIFT,
    "latest_run_symbols": LATEST_RUN_SYMBOLS,
    "select_symbols": SELECT_SYMBOLS,
    "current_symbol_info": CURRENT_SYMBOL_INFO,
    "trade_rule_check": TRADE_RULE_CHECK,
}
