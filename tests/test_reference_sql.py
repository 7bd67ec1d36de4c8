"""Every job with an exact answer equals its DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tickvault import jobs, reference_sql
from tickvault.streaming import jobs as stream_jobs

LIBRARY = {
    **{name: getattr(jobs, name) for name in (
        "trade_pages", "kline_pages", "kline_gap_pages", "select_symbols", "latest_run_symbols", "ticker_coverage",
        "manifest_id_drift", "candle_gaps", "trade_id_gaps", "duplicate_trades", "late_landed_trades",
        "run_status", "scan_lake_day", "klines_from_trades", "ticker_from_trades", "second_bars",
        "reconcile_klines", "current_symbol_info", "symbol_info_changes", "explode_trading_rules", "rule_index", "rule_price_filter",
        "rule_lot_size", "rule_iceberg_parts", "rule_market_lot_size", "rule_trailing_delta",
        "rule_percent_price_by_side", "rule_notional", "rule_max_num_orders", "rule_max_num_algo_orders",
        "assign_symbol_ids", "attach_symbol_id", "high_water_marks", "load_warehouse", "load_trades",
        "load_klines", "load_tickers", "load_symbol_versions", "backfill_warehouse", "trades_per_symbol",
        "total_trades", "symbol_trade_series", "symbol_candle_series", "refresh_marts", "mart_history",
        "split_train_test", "daily_turnover", "query_warehouse", "compact_lake",
    )},
    "invalid_trade_values": jobs.quarantine_invalid_trades,
    "trade_rule_check": jobs.review_rule_violations,
    **{name: getattr(stream_jobs, name) for name in (
        "stream_parse_trades", "stream_features", "stream_second_bars", "stream_minute_counts",
        "stream_dedup_trades", "stream_keyed_latest", "stream_raw_relay", "stream_publish",
    )},
}
ORDERED = {"symbol_trade_series", "symbol_candle_series"}
SQL = reference_sql.all_queries()
NAMES = sorted(n for n in SQL if n in LIBRARY)
# Replaying the load once per run date is slow; the odd tables check it through load_warehouse.
SLOW_ON_ODD = {"backfill_warehouse"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, name):
    sf = data_dir("sf0.01")
    assert_same(LIBRARY[name](spark, sf), sf, SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW_ON_ODD])
def test_matches_reference_odd(spark, name):
    sf = data_dir("odd")
    assert_same(LIBRARY[name](spark, sf), sf, SQL[name], ordered=name in ORDERED)
