"""Recorded exchange responses, landed and compared with the lake, on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import data_dir
from tests.test_lake_and_turnover import writers
from tickvault import jobs, schemas

AT = dt.datetime(2025, 5, 2, 4, 15, tzinfo=dt.timezone.utc)


def trade(i: int, **more) -> dict:
    """A made-up trade as the exchange sends it."""
    return {"id": i, "price": f"{i}.50", "qty": "2", "quoteQty": "x", "time": i, "isBuyerMaker": True, **more}


def candle(at: int) -> list:
    return [at, "1", "2", "0.5", "1.5", "9", at + 59999, "10", 3, "4", "5", "0"]


RULES = [{"filterType": "LOT_SIZE", "minQty": "1", "stepSize": "2"}]
TICKER = {"symbol": "AB", "lastPrice": "5", "count": 3, "openTime": 1}


def answer(n: int, endpoint: str, symbol: str | None, body, pages: tuple = (None, None), run: str = "r1", status: int | None = 200) -> tuple:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return n, run, endpoint, symbol, *pages, 1, AT + dt.timedelta(seconds=n), status, text


ANSWERS = [
    answer(1, "all_tickers", None, [{"symbol": "AB", "price": "1"}]),
    answer(2, "trades", "AB", None, (1, 3), status=None),
    answer(3, "trades", "AB", [trade(1), trade(2, isBestMatch=None), trade(3), trade(4)], (1, 3)),
    answer(4, "trades", "AB", [trade(3, price="9"), trade(3, price="8"), trade(5), {"price": "1"}], (3, 6)),
    answer(5, "trades", "AB", '[{"id": 7, "pri', (7, 9)),
    answer(6, "trades", "AB", {"code": -1003}, (7, 9), status=429),
    answer(7, "trades", None, [trade(8)], (7, 9)),
    answer(8, "trades", "CD", [], (1, 2)),
    answer(9, "trades", "CD", [trade(1)], run="r2"),
    answer(10, "klines", "AB", [candle(0), candle(60000), candle(120000)], (0, 60000)),
    answer(11, "ticker_24h", "AB", TICKER),
    answer(12, "symbol_info", "AB", {"symbol": "AB", "status": "TRADING", "filters": RULES, "orderTypes": ["LIMIT", "MARKET"]}),
    answer(13, "symbol_info", "CD", '{"symbol": "CD"} and more'),
]


@pytest.fixture(scope="module")
def recorded(spark, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("recorded"))
    spark.createDataFrame(ANSWERS, schemas.EXCHANGE_RESPONSES).repartition(3).write.parquet(f"{lake}/exchange_responses.parquet")
    return lake


def test_landing(spark, recorded, tmp_path):
    out = str(tmp_path / "lake")

    def read(name: str) -> list:
        return spark.read.parquet(f"{out}/{name}.parquet").collect()

    for _ in range(2):  # the second time adds nothing
        trades = jobs.ingest_responses(spark, recorded, out).collect()
        assert sorted((r.run_id, r.symbol, r.id, r.price, r.isBestMatch) for r in trades) == [
            ("r1", "AB", 1, "1.50", None), ("r1", "AB", 2, "2.50", None), ("r1", "AB", 3, "3.50", None), ("r1", "AB", 5, "5.50", None), ("r2", "CD", 1, "1.50", None)]
        assert sorted(r._1 for r in read("klines")) == [0, 60000]
        assert [(r.lastPrice, r["count"], r.openPrice) for r in read("ticker_24h")] == [("5", 3, None)]
        assert [(r.filters, r.orderTypes, str(r.month)) for r in read("symbol_info")] == [(RULES, ["LIMIT", "MARKET"], "5")]
        assert {r.request_id: r.reason for r in read("unusable_responses")} == {
            2: "no answer", 5: "incomplete body", 6: "status 429", 7: "no symbol", 13: "incomplete body"}
        assert sorted((r.endpoint, str(r.symbol), r.attempts, r.reason) for r in read("lost_pages")) == [
            ("symbol_info", "CD", 1, "incomplete body"), ("trades", "AB", 2, "status 429"), ("trades", "None", 1, "no symbol")]


def test_reconciliation(spark, recorded, tmp_path):
    lake = ("2025", "05", "02")

    def row(table: str, run: str, **values) -> None:
        names = schemas.RAW[table].fieldNames()
        filled = {**dict(zip(("year", "month", "day"), lake)), "run_id": run, "ingested_at": AT, **values}
        spark.createDataFrame([tuple(filled.get(n) for n in names)], schemas.RAW[table]).write.mode("append").parquet(f"{recorded}/{table}.parquet")

    row("trades", "r1", symbol="AB", **trade(1))
    row("trades", "r1", symbol="AB", **trade(1))
    row("trades", "r1", symbol="AB", **trade(2, isBestMatch=True))  # served as null
    row("trades", "r1", symbol="AB", **trade(3, isBestMatch=True))  # not in the response
    row("trades", "r1", symbol="EF", **trade(9))
    row("trades", "r0", symbol="AB", **trade(9))
    row("klines", "r1", symbol="AB", **{f"_{k}": v for k, v in enumerate(candle(0), 1)})
    row("ticker_24h", "r1", **{**TICKER, "lastPrice": "5.0"})
    row("symbol_info", "r1", symbol="AB", status="TRADING", filters=[dict(reversed(RULES[0].items()))], orderTypes=["LIMIT", "MARKET"])
    assert sorted(map(tuple, jobs.reconcile_responses(spark, recorded).collect())) == [
        # served, landed, missing, unserved, differing
        ("r1", "klines", "AB", 2, 1, 1, 0, 0), ("r1", "symbol_info", "AB", 1, 1, 0, 0, 0), ("r1", "ticker_24h", "AB", 1, 1, 0, 0, 1),
        ("r1", "trades", "AB", 4, 3, 1, 0, 1), ("r1", "trades", "EF", 0, 1, 0, 1, 0), ("r2", "trades", "CD", 1, 0, 1, 0, 0)]


def test_clean_runs_left_what_was_served(spark):
    rows = jobs.reconcile_responses(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.differing == r.unserved == 0 for r in rows) and sum(r.missing for r in rows) > 0


def test_many_markets_land_in_several_tasks(spark, tmp_path):
    tickers = [answer(n, "ticker_24h", f"M{n}", TICKER) for n in range(20)]
    spark.createDataFrame(tickers, schemas.EXCHANGE_RESPONSES).write.parquet(f"{tmp_path}/exchange_responses.parquet")
    jobs.ingest_responses(spark, str(tmp_path), f"{tmp_path}/lake")
    assert len(writers(f"{tmp_path}/lake/ticker_24h.parquet")) > 1
