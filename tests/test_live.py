"""Trades from feed and lake together: each once, however the feed is cut and whichever comes first."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickvault import jobs, schemas
from tickvault.functions.parsing import DECIMAL, exact_product
from tickvault.plans import live, warehouse
from tickvault.streaming.sources import file_stream

AT = dt.datetime(2025, 5, 15, 6, tzinfo=dt.timezone.utc)


def message(offset: int, symbol: str | None, trade: int, price: str, qty: str = "3") -> tuple:
    """A made-up feed message."""
    body = {"e": "trade", "E": 1747288800000, "s": symbol, "t": trade, "p": price, "q": qty, "b": 1, "a": 2, "T": 1747288800000 + trade, "m": True, "M": True}
    return "trades", 0, offset, AT + dt.timedelta(seconds=offset), json.dumps(body)


def landed(symbol: str, trade: int, price: str, time: int | None = 1747288800000) -> tuple:
    """A made-up trade of the lake."""
    return symbol, trade, price, "3", "1", time, True, None, "2025", "05", "15", "run", AT


def keyed(df) -> dict:
    return {(r.symbol, r.trade_id): (None if r.price is None else float(r.price), r.source) for r in df.collect()}


def test_lake_wins_whichever_comes_first(spark, tmp_path):
    lake, feed = str(tmp_path / "lake"), str(tmp_path / "feed")

    def land(rows):
        spark.createDataFrame(rows, schemas.RAW_TRADES).coalesce(1).write.mode("append").parquet(f"{lake}/trades.parquet")

    def send(rows):
        spark.createDataFrame(rows, schemas.TRADE_STREAM).coalesce(1).write.mode("append").parquet(feed)

    wh = warehouse.new_warehouse(spark)
    land([landed("AB", 1, "10"), landed("AB", 2, "10"), landed("AB", 3, "10", None)])
    jobs.load_trades(spark, lake, warehouse=wh)
    send([message(0, "AB", 2, "20"), message(1, "AB", 3, "20"), message(2, "AB", 4, "20"), message(3, "AB", 5, "20"), message(4, None, 6, "20")])

    def run() -> dict:
        return keyed(jobs.live_warehouse(spark, lake, file_stream(spark, feed), wh))

    first = run()
    assert first == {("AB", 1): (10, "lake"), ("AB", 2): (10, "lake"), ("AB", 3): (10, "lake"), ("AB", 4): (20, "feed"), ("AB", 5): (20, "feed")}
    # A redelivery changes nothing, a new symbol joins, and what lands later replaces the feed's row.
    send([message(5, "AB", 5, "30"), message(6, "CD", 1, "x")])
    land([landed("AB", 4, "11"), landed("AB", 9, "11")])
    jobs.load_trades(spark, lake, warehouse=wh)
    assert run() == run() == {**first, ("AB", 4): (11, "lake"), ("AB", 9): (11, "lake"), ("CD", 1): (None, "feed")}


def test_batches_do_not_matter(spark, tmp_path):
    sf = data_dir("sf0.001")
    whole = jobs.live_warehouse(spark, sf)
    wh = warehouse.new_warehouse(spark)
    jobs.load_trades(spark, sf, warehouse=wh)
    pieces = str(tmp_path / "pieces")
    for k in (2, 0, 1):
        spark.read.parquet(f"{sf}/trade_stream.parquet").where(F.col("topic_offset") % 3 == k).coalesce(1).write.mode("append").parquet(pieces)
        live.follow_feed(wh, file_stream(spark, pieces)).awaitTermination()
    cut = live.live_trades(wh)
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty() and cut.where("source = 'feed'").count() > 0
    # The daily load is not disturbed by what the feed has brought.
    assert wh.table("trades").count() == cut.where("source = 'lake'").count()


def test_exact_product(spark):
    values = ["0", "0.0000000001", "1.5", "-2.25", "0.33333", "12345678901.0987654321", "999999999999999999.9999999999", "0.00005", "-0.00001", None]
    pairs = [(None if a is None else decimal.Decimal(a), None if b is None else decimal.Decimal(b)) for a in values for b in values]
    df = spark.createDataFrame(pairs, schemas.StructType([schemas.StructField("a", DECIMAL), schemas.StructField("b", DECIMAL)]))
    with decimal.localcontext() as exact:
        exact.prec = 80
        for r in df.withColumn("p", exact_product(F.col("a"), F.col("b"))).collect():
            want = None if r.a is None or r.b is None else (r.a * r.b).quantize(decimal.Decimal("1e-10"), decimal.ROUND_HALF_UP)
            assert r.p == (want if want is not None and abs(want) < 10**18 else None), (r.a, r.b)
