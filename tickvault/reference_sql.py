"""DuckDB reference SQL of every job with an exact answer at its default parameters.

Each query reads the raw lake tables registered as views under their names
(``trades``, ``klines``, ``ticker_24h``, ``symbol_info``, ``run_log``,
``trade_stream``).  They restate what the Spark jobs compute in a second
engine, and the tests compare the two.
"""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    from tickvault.operators import market_sql, marts_sql, normalize_sql, quality_sql, rules_sql, symbols_sql

    out: dict[str, str] = {}
    for module in (normalize_sql, marts_sql, market_sql, quality_sql, rules_sql, symbols_sql):
        out.update(module.QUERIES)
    from tickvault.plans import ingest_sql, training_sql, warehouse_sql
    from tickvault.streaming import streams_sql

    out.update(ingest_sql.QUERIES)
    out.update(training_sql.QUERIES)
    out.update(warehouse_sql.QUERIES)
    out.update(streams_sql.QUERIES)
    return out
