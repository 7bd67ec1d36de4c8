"""Warehouse loads: increments add up to one full load, reruns add nothing, and marts are rerun-safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickvault.plans import marts as mart_plans
from tickvault.plans import warehouse as wh


def _snapshot(w: wh.Warehouse) -> dict[str, list]:
    return {t: sorted(map(tuple, w.table(t).collect()), key=repr) for t in wh.TABLES}


def test_increments_equal_one_load(spark, tmp_path):
    lake = data_dir("sf0.001")
    whole = wh.Warehouse(spark, str(tmp_path / "a"), "dw_whole")
    wh.load_warehouse(spark, lake, whole)
    parts = wh.Warehouse(spark, str(tmp_path / "b"), "dw_parts")
    wh.load_warehouse(spark, lake, parts, upto="2025-05-06")
    wh.load_warehouse(spark, lake, parts, upto="2025-05-10")
    wh.load_warehouse(spark, lake, parts)
    assert _snapshot(parts) == _snapshot(whole)

    before = _snapshot(whole)
    wh.load_warehouse(spark, lake, whole)
    assert _snapshot(whole) == before


def test_refresh_marts_twice_changes_nothing(spark, tmp_path):
    lake = data_dir("sf0.001")
    w = wh.Warehouse(spark, str(tmp_path / "w"), "dw_marts")
    wh.load_warehouse(spark, lake, w)
    store = mart_plans.MartStore(spark, str(tmp_path / "m"), "marts_once")
    as_of = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc)
    mart_plans.refresh_marts(spark, w, store, as_of)
    tables = ["trades_per_symbol", "total_trades", "symbol_trade_series", "symbol_candle_series"]
    first = {t: sorted(map(tuple, spark.table(store.name(t)).collect()), key=repr) for t in tables}
    mart_plans.refresh_marts(spark, w, store, as_of)
    again = {t: sorted(map(tuple, spark.table(store.name(t)).collect()), key=repr) for t in tables}
    assert first == again
    assert [r.total_trades for r in spark.table(store.name("total_trades")).collect()] == [
        r.number_of_trades for r in spark.table(store.name("trades_per_symbol")).groupBy().sum(
            "number_of_trades").withColumnRenamed("sum(number_of_trades)", "number_of_trades").collect()]


def test_symbol_restricted_load_leaves_other_symbols_loadable(spark, tmp_path):
    lake = data_dir("sf0.001")
    w = wh.Warehouse(spark, str(tmp_path / "r"), "dw_restricted")
    only = spark.createDataFrame([("KVRUSDV",)], "symbol string")
    wh.load_warehouse(spark, lake, w, symbols=only)
    assert {r.symbol for r in w.table("trades").select("symbol").distinct().collect()} == {"KVRUSDV"}
    wh.load_warehouse(spark, lake, w)
    full = wh.Warehouse(spark, str(tmp_path / "f"), "dw_full")
    wh.load_warehouse(spark, lake, full)
    assert w.table("trades").count() == full.table("trades").count()
    assert sorted(map(tuple, w.table("symbols").collect())) == sorted(map(tuple, full.table("symbols").collect()))


def test_rows_that_land_on_a_loaded_date_come_with_the_next_load(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/trades.parquet")
    late = F.col("id") % 7 == 0
    lake = str(tmp_path / "lake")
    for table in ("klines", "ticker_24h", "symbol_info"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{lake}/{table}.parquet")
    raw.where(~late).write.parquet(f"{lake}/trades.parquet")
    w = wh.Warehouse(spark, str(tmp_path / "w"), "dw_late")
    wh.load_warehouse(spark, lake, w)
    raw.where(late).write.mode("append").parquet(f"{lake}/trades.parquet")
    wh.load_warehouse(spark, lake, w)
    assert w.table("trades").count() == raw.select("symbol", "id").distinct().count()
    logged = w.table("load_log").count()
    wh.load_warehouse(spark, lake, w)
    assert w.table("load_log").count() == logged  # nothing new, nothing read


def test_many_symbols_load(spark, tmp_path):
    lake = str(tmp_path / "lake")
    for table in ("klines", "ticker_24h", "symbol_info"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").where("false").write.parquet(f"{lake}/{table}.parquet")
    one = spark.read.parquet(f"{data_dir('sf0.001')}/trades.parquet").limit(1)
    many = one.drop("symbol").crossJoin(spark.range(5000).select(F.concat(F.lit("S"), "id").alias("symbol")))
    many.write.parquet(f"{lake}/trades.parquet")
    w = wh.Warehouse(spark, str(tmp_path / "w"), "dw_many")
    ids = wh._skip_loaded(many.select("symbol", "id"), many.select("symbol", "id").where("symbol > 'S2'"), ["symbol", "id"], "id")
    assert ids.count() == many.where("symbol <= 'S2'").count()
    assert wh.skip_loaded_trades(w.create(), many.select("symbol", F.col("id").alias("trade_id")), many).count() == 5000


def test_files_of_a_load_do_not_grow_with_the_markets(spark, tmp_path):
    # Made-up markets: a row of one, under 300 names.
    lake, names = str(tmp_path / "lake"), spark.range(300).select(F.concat(F.lit("S"), "id").alias("symbol"))
    for table in ("trades", "klines", "ticker_24h", "symbol_info"):
        one = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(1)
        one.drop("symbol").crossJoin(names).write.parquet(f"{lake}/{table}.parquet")
    w = wh.Warehouse(spark, str(tmp_path / "w"), "dw_files")
    wh.load_warehouse(spark, lake, w)
    assert w.table("trades").select("symbol").distinct().count() == 300
    for table in ("trades", "klines", "ticker_24h"):
        assert len(list((tmp_path / "w" / table).rglob("*.parquet"))) <= 16


def test_refreshes_keep_the_counts_of_other_days(spark, tmp_path):
    store = mart_plans.MartStore(spark, str(tmp_path / "m"), "marts_days").create()
    for day, n in ((10, 5), (11, 7), (12, 11), (11, 8)):
        at = dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc)
        store.store_daily_counts(spark.createDataFrame([(at, n)], "as_of timestamp, daily_trades long"))
    assert sorted(r.daily_trades for r in store.daily_counts().collect()) == [5, 8, 11]
