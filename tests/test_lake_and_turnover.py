"""Turnover in one currency, SQL over the warehouse and lake compaction on small, hand-worked rows."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from tests.conftest import data_dir
from tickvault import jobs
from tickvault.operators.market import daily_turnover
from tickvault.sinks.lake import RUN_KEYS
from tickvault.sources.lake import read_lake


def test_turnover_converts_at_the_latest_price_so_far(spark):
    def at(minute: int, second: int = 0) -> dt.datetime:
        return dt.datetime(2025, 5, 2, 10, minute, second)

    trades = spark.createDataFrame([
        ("XBTUSD", 1, Decimal(100), Decimal(50), at(0)),
        ("XBTUSD", 2, Decimal(200), Decimal(10), at(5, 30)),
        ("XBTUSD", 3, Decimal(0), Decimal(1), at(5, 31)),     # no price to convert at
        ("XBTUSD", 4, Decimal(300), None, at(9)),             # a price only
        ("ABCXBT", 1, Decimal(1), Decimal(2), dt.datetime(2025, 5, 2, 9, 59)),  # before any price
        ("ABCXBT", 2, Decimal(1), Decimal(2), at(3)),         # at 100, from an earlier minute
        ("ABCXBT", 3, Decimal(1), Decimal(2), at(5, 30)),     # at 200, of the same instant
        ("ABCXBT", 4, Decimal(1), Decimal(2), at(20)),        # at 300
        ("NEW", 1, Decimal(1), Decimal(2), at(0)),            # never listed
    ], "symbol string, trade_id long, price decimal(28,10), quote_qty decimal(28,10), trade_time timestamp")
    versions = spark.createDataFrame([
        ("XBTUSD", 1, "XBT", "USD"), ("ABCXBT", 1, "ABC", "EUR"), ("ABCXBT", 2, "ABC", "XBT"),
    ], "symbol string, version long, base_asset string, quote_asset string")
    found = {r.symbol: tuple(r)[1:] for r in daily_turnover(trades, versions, "USD").collect()}
    day = dt.date(2025, 5, 2)
    assert found == {"XBTUSD": (day, 3, 61.0, 0), "ABCXBT": (day, 4, 1200.0, 1), "NEW": (day, 1, None, 1)}


def test_warehouse_answers_sql_with_joins_and_parameters(spark):
    before = spark.catalog.currentDatabase()
    counted = jobs.query_warehouse(
        spark, data_dir("odd"), "SELECT count(*) AS n FROM trades JOIN symbols USING (symbol) WHERE version = :version", version=1)
    trades = jobs.trades(spark, data_dir("odd")).join(jobs.symbol_versions(spark, data_dir("odd")).where("version = 1"), "symbol")
    assert counted.first().n == trades.count() > 0
    assert spark.catalog.currentDatabase() == before


def test_compaction_drops_exact_repeats_only_and_is_stable(spark, tmp_path):
    lake, once, twice, many = data_dir("odd"), f"{tmp_path}/once", f"{tmp_path}/twice", f"{tmp_path}/many"
    for table in RUN_KEYS:  # the same lake, landed in many files with every row repeated
        rows = read_lake(spark, lake, table)
        rows.union(rows).repartition(6).write.partitionBy("symbol", "year", "month", "day").parquet(f"{many}/{table}.parquet")
    jobs.compact_lake(spark, many, once)
    jobs.compact_lake(spark, once, twice)
    for table in RUN_KEYS:
        def rows(root: str) -> list[str]:
            return sorted(map(repr, read_lake(spark, root, table).collect()))

        assert rows(once) == rows(twice) == sorted(set(rows(many)))
        files = {root: len(glob.glob(f"{root}/{table}.parquet/**/*.parquet", recursive=True)) for root in (many, once)}
        assert files[once] < files[many]


def writers(path: str) -> set[str]:
    """The tasks that wrote a dataset, from the names of its files."""
    return {f.rsplit("/part-", 1)[1][:5] for f in glob.glob(f"{path}/**/part-*", recursive=True)}


def test_compaction_writes_small_datasets_in_several_tasks(spark, tmp_path):
    jobs.compact_lake(spark, data_dir("odd"), str(tmp_path))
    for table in ("ticker_24h", "symbol_info"):
        assert len(writers(f"{tmp_path}/{table}.parquet")) > 1
