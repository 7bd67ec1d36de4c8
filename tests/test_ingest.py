"""Ingest through the REST exchange with a stand-in transport: paging, clipping, retries and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

from pyspark.sql import functions as F
from tickvault.sinks import lake as sink
from tickvault.sources.lake import read_lake

UTC = dt.timezone.utc
START = dt.datetime(2025, 5, 9, 4, 15, tzinfo=UTC)
T0 = int(dt.datetime(2025, 5, 8, 4, 15, tzinfo=UTC).timestamp() * 1000)
# Made-up exchange: trade ids per symbol (with a hole at 1500-1509 for AAA) and a 24-hour window.
IDS = {"AAA": [i for i in range(1000, 3600) if not 1500 <= i < 1510], "BBB": [0, 1, 2]}


class Transport:
    """Answers the exchange's endpoints from the made-up data; times out once per fromId page."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir

    def __call__(self, path: str, params: dict) -> str:
        sym = params.get("symbol")
        if path == "/api/v3/exchangeInfo":
            syms = [sym] if sym else list(IDS)
            return json.dumps({"symbols": [{"symbol": s, "status": "TRADING", "baseAsset": s, "quoteAsset": "Q",
                                            "filters": [{"filterType": "PRICE_FILTER", "tickSize": "0.01"}],
                                            "orderTypes": ["LIMIT"], "permissions": ["SPOT"]} for s in syms]})
        if path == "/api/v3/ticker/24hr":
            ids = IDS[sym]
            return json.dumps({"symbol": sym, "lastPrice": "1.0", "openTime": T0, "closeTime": T0 + 86_399_999,
                               "firstId": ids[0], "lastId": ids[-1] - 100 if sym == "AAA" else ids[-1],
                               "count": len(ids)})
        if path == "/api/v3/historicalTrades":
            marker = os.path.join(self.state_dir, f"{sym}-{params['fromId']}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise TimeoutError("made-up timeout")
            ids = [i for i in IDS[sym] if i >= params["fromId"]][: params["limit"]]
            return json.dumps([{"id": i, "price": "1.0", "qty": "2.0", "quoteQty": "2.0", "time": T0 + i,
                                "isBuyerMaker": i % 2 == 0, "isBestMatch": True} for i in ids])
        if path == "/api/v3/klines":
            start = params["startTime"]
            opens = range(start, min(params["endTime"], T0 + 86_399_999) + 1, 60_000)
            return json.dumps([[o, "1", "1", "1", "1", "0", o + 59_999, "0", 0, "0", "0", "0"]
                               for o in list(opens)[: params["limit"]]])
        raise ValueError(path)


class TimedTransport(Transport):
    """Also notes when each request came."""

    def __call__(self, path: str, params: dict) -> str:
        if "symbol" in params:
            with open(os.path.join(self.state_dir, f"at-{uuid.uuid4().hex}"), "w") as f:
                f.write(str(time.time()))
        return super().__call__(path, params)


def test_a_busy_market_lands_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("'AAA' symbol", "id", "'1.0' price", "'1.0' qty", "'1.0' quoteQty", "id time", "true isBuyerMaker", "true isBestMatch")
    assert sink.write_lake(spark, rows, str(tmp_path), "trades", "run-1", START) == 5000
    landed = read_lake(spark, str(tmp_path), "trades")
    assert landed.select("id").distinct().count() == landed.count() == 5000
    assert landed.groupBy(F.input_file_name()).count().agg({"count": "max"}).first()[0] <= 1000
