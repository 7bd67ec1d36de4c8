"""Plan shapes that matter at scale: pruned columns, pruned partitions, no needless shuffles."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickvault import jobs, schemas
from tickvault.operators import marts, normalize
from tickvault.plans import marts as mart_plans
from tickvault.plans import warehouse as wh
from tickvault.sources.lake import dataset_path


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_reads_only_the_columns_it_needs(spark):
    p = plan(jobs.trades_per_symbol(spark, data_dir("sf0.01")))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "time" in schema and "price" not in schema and "qty" not in schema


def test_one_day_is_found_by_time_and_only_its_ids_are_deduplicated(spark, tmp_path):
    p = plan(jobs.trades_per_symbol(spark, data_dir("sf0.01")))
    assert any("PushedFilters" in line and "GreaterThanOrEqual(time," in line and "LessThanOrEqual(time," in line for line in p.splitlines())
    # Made-up trades: copies outside the day decide whether a trade belongs to it.
    day, at = 86_400_000, dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)
    end = int(at.timestamp() * 1000)

    def landed(trade, time, run, symbol="AB"):
        return symbol, trade, "1", "1", "1", time, True, None, "2025", "05", "12", run, at

    rows = [landed(1, end - day - 1, "a"), landed(2, end - day, "a"), landed(3, end - 1, "a"), landed(4, end, "a"),
            landed(5, end + 9, "a"), landed(5, end - 9, "b"), landed(6, end - 9, "a"), landed(6, end + 9, "b"), landed(7, None, "a"), landed(7, end - 5, "b"),
            landed(8, end - 9, "a"), landed(8, end - 9, "a"), landed(1, end - 2 * day, "a", "OLD"), landed(None, end - 9, "a"), landed(1, end - 9, "a", None)]
    spark.createDataFrame(rows, schemas.RAW_TRADES).write.parquet(dataset_path(str(tmp_path), "trades"))
    near = {tuple(r) for r in jobs.trades_per_symbol(spark, str(tmp_path), at).collect()}
    assert near == {tuple(r) for r in marts.trades_per_symbol(jobs.trades(spark, str(tmp_path)), at).collect()} == {("AB", 4)}


def test_load_compares_trades_only_after_the_shuffle(spark, tmp_path, monkeypatch):
    at = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)

    def landed(trade, price, run, minute=0, symbol="AB", ingested=True):
        return symbol, trade, price, "1", None, 5, None, True, "2025", "05", "12", run, at + dt.timedelta(minutes=minute) if ingested else None

    # Made-up trades: copies of several runs, exact repeats, unusable values, and rows without a key, run or landing time.
    rows = [landed(1, "1", "b"), landed(1, "2", "a"), landed(2, "3", "a", 1), landed(2, None, "b"), landed(3, "4", "a"), landed(3, "4", "a"),
            landed(4, "5", None), landed(4, "6", "a"), landed(5, "7", "a", ingested=False), landed(6, "8", "a", ingested=False), landed(6, "x", "b"),
            landed(None, "9", "a"), landed(1, "9", "a", symbol=None), landed(1, "10", "a", symbol="CD")]
    spark.createDataFrame(rows, schemas.RAW_TRADES).write.parquet(dataset_path(str(tmp_path), "trades"))
    plans, deduplicate = [], normalize.warehouse_trades

    def watched(*args, **kwargs):
        out = deduplicate(*args, **kwargs)
        plans.append(out._jdf.queryExecution().sparkPlan().toString())
        return out

    monkeypatch.setattr(normalize, "warehouse_trades", watched)
    loaded = jobs.load_trades(spark, str(tmp_path))
    by_key = plans[0].split("Exchange hashpartitioning(trade_id")
    assert len(by_key) == 2 and "min_by" in by_key[0] and "min_by" not in by_key[1]
    monkeypatch.undo()
    whole = jobs.trades(spark, str(tmp_path))
    assert sorted(map(str, loaded.collect())) == sorted(map(str, whole.collect())) and whole.count() == 7


def test_tasks_that_write_trades_grow_in_number_with_the_load(spark, monkeypatch):
    raw = spark.read.parquet(dataset_path(data_dir("sf0.001"), "trades"))
    plans, append = [], wh.Warehouse.append

    def watched(self, table, df):
        if table == "trades":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        append(self, table, df)

    monkeypatch.setattr(wh.Warehouse, "append", watched)
    monkeypatch.setattr(wh, "ROWS_PER_TASK", 500)
    assert jobs.load_trades(spark, data_dir("sf0.001")).count() > 0
    assert f"], {-(-raw.count() // 500)}" in next(line for line in plans[0].splitlines() if "RepartitionByExpression" in line)


def test_load_compares_candles_only_after_the_shuffle(spark, tmp_path, monkeypatch):
    at = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)

    def landed(opened, price, run, symbol="AB", closed=59_999, ingested=at):
        return {"symbol": symbol, "_1": opened, "_5": price, "_7": closed, "run_id": run, "ingested_at": ingested}

    # Made-up candles: copies of several runs, an exact repeat, an unusable price, open ones, and rows without a key, run or time.
    rows = [landed(0, "1", "b"), landed(0, "2", "a"), landed(60_000, "x", "a"), landed(60_000, "x", "a"), landed(120_000, "3", None), landed(120_000, "4", "a"),
            landed(180_000, "5", "a", closed=None), landed(180_000, "6", "a", ingested=None), landed(240_000, "7", "a", closed=2**42),
            landed(None, "8", "a"), landed(0, "9", "a", None), landed(0, None, "a", "CD")]
    spark.createDataFrame(rows, schemas.RAW_KLINES).write.parquet(dataset_path(str(tmp_path), "klines"))
    plans, deduplicate = [], normalize.kline_copies

    def watched(raw):
        plans.append(deduplicate(raw)._jdf.queryExecution().sparkPlan().toString())
        return deduplicate(raw)

    monkeypatch.setattr(normalize, "kline_copies", watched)
    monkeypatch.setattr(wh, "ROWS_PER_TASK", 5)
    loaded = jobs.load_klines(spark, str(tmp_path))
    by_key = plans[0].split("Exchange hashpartitioning(symbol")
    assert len(by_key) == 2 and "min(struct" in by_key[0] and "min(struct" not in by_key[1]
    monkeypatch.undo()
    whole = jobs.klines(spark, str(tmp_path))
    assert sorted(map(str, loaded.collect())) == sorted(map(str, whole.collect())) and whole.count() == 4


def test_lake_scan_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "lake")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/trades.parquet")
    raw.write.partitionBy("symbol", "year", "month", "day").parquet(dataset_path(root, "trades"))
    df = jobs.scan_lake_day(spark, root, "trades", "KVRUSDV", "2025-05-09")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(symbol" in p and "(symbol#" in p and "KVRUSDV" in p
    expected = raw.where("symbol = 'KVRUSDV' AND year = '2025' AND month = '05' AND day = '09'").count()
    assert df.count() == expected


def test_mart_refresh_reads_two_trade_dates(spark, tmp_path):
    w = wh.Warehouse(spark, str(tmp_path / "w"), "dw_plans")
    wh.load_warehouse(spark, data_dir("sf0.001"), w)
    as_of = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)
    trades = w.table("trades").where(F.col("trade_date").isin("2025-05-11", "2025-05-12"))
    p = plan(trades)
    assert "PartitionFilters" in p and "trade_date" in p.split("PartitionFilters")[1].splitlines()[0]
    store = mart_plans.MartStore(spark, str(tmp_path / "m"), "marts_plans")
    assert mart_plans.refresh_marts(spark, w, store, as_of).count() > 0
