"""Exchange endpoints as DataFrame sources.

An :class:`Exchange` answers the requests of a daily ingest, each as a
DataFrame of raw rows with the lake's raw column names:

* ``listing()``: every listed symbol (``symbol``);
* ``symbol_info(symbols)``: one metadata snapshot per requested symbol;
* ``tickers(symbols)``: one 24-hour ticker per requested symbol;
* ``trades(pages)``: the trades of each ``(symbol, page_start, page_end)`` id page;
* ``klines(pages)``: the one-minute candles opening in each time page;
* ``answers(requests)``: several of these at once, by the name of the dataset.

:class:`RestExchange` sends the requests over HTTP through a replaceable
``transport(path, params) -> text`` function.  Page requests are rows of a
page table spread over ``tasks`` partitions; each task sends its pages
serially within an equal share of the request budget, retries a timed-out
page a bounded number of times, and returns the parsed rows, so fetching is a
distributed scan and no response passes through the driver.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.session import stored

Transport = Callable[[str, dict], str]


class Exchange(Protocol):
    def listing(self) -> DataFrame: ...

    def symbol_info(self, symbols: DataFrame) -> DataFrame: ...

    def tickers(self, symbols: DataFrame) -> DataFrame: ...

    def trades(self, pages: DataFrame) -> DataFrame: ...

    def klines(self, pages: DataFrame) -> DataFrame: ...

    def answers(self, requests: dict[str, DataFrame]) -> dict[str, DataFrame]: ...


def _raw_fields(table: str) -> list[str]:
    lake = {"year", "month", "day", "run_id", "ingested_at"}
    return [f for f in schemas.RAW[table].fieldNames() if f not in lake]


def _raw_schema(table: str):
    from pyspark.sql.types import StructType

    return StructType([f for f in schemas.RAW[table].fields if f.name in set(_raw_fields(table))])


class RequestBudget:
    """Spaces one task's requests so that ``tasks`` tasks together send at most ``per_minute``.

    The first request waits too, as tasks that have just ended may have sent theirs.
    """

    def __init__(self, per_minute: int, tasks: int):
        self.interval = 60.0 / max(per_minute // max(tasks, 1), 1)
        self.last = time.monotonic()

    def wait(self) -> None:
        pause = self.last + self.interval - time.monotonic()
        if pause > 0:
            time.sleep(pause)
        self.last = time.monotonic()


def fetch_with_retry(transport: Transport, path: str, params: dict, budget: RequestBudget,
                     retries: int, backoff: float) -> str:
    """One request; a timeout is retried up to ``retries`` times, other errors propagate."""
    for attempt in range(retries + 1):
        budget.wait()
        try:
            return transport(path, params)
        except TimeoutError:
            if attempt == retries:
                raise
            time.sleep(backoff)
    raise AssertionError("unreachable")


def _request(table: str, r: dict) -> tuple[str, dict]:
    """Path and parameters of one request."""
    symbol = {"symbol": r["symbol"]}
    if table == "trades":
        return "/api/v3/historicalTrades", {**symbol, "fromId": r["page_start"], "limit": 1000}
    if table == "klines":
        return "/api/v3/klines", {**symbol, "interval": "1m", "startTime": r["page_start"], "endTime": r["page_end"], "limit": 720}
    return {"symbol_info": "/api/v3/exchangeInfo", "ticker_24h": "/api/v3/ticker/24hr"}[table], symbol


def _records(table: str, r: dict, body: str) -> list[dict]:
    """The records of one answer that were asked for, under the lake's field names."""
    answer = json.loads(body)
    if table == "symbol_info":
        return [s for s in answer.get("symbols", []) if s.get("symbol") == r["symbol"]]
    if table == "ticker_24h":
        return [{**answer, "symbol": r["symbol"]}]
    if table == "klines":
        answer = [{f"_{i + 1}": v for i, v in enumerate(k[:12])} for k in answer]
    key = "_1" if table == "klines" else "id"
    return [{**a, "symbol": r["symbol"]} for a in answer if r["page_start"] <= a[key] <= r["page_end"]]


class RestExchange:
    """A spot exchange's public REST endpoints behind ``transport``."""

    def __init__(self, spark: SparkSession, transport: Transport, requests_per_minute: int = 6000,
                 tasks: int = 8, retries: int = 5, backoff: float = 5.0):
        self.spark = spark
        self.transport = transport
        self.per_minute = requests_per_minute
        self.tasks = min(tasks, requests_per_minute)
        self.retries = retries
        self.backoff = backoff

    def _fetch(self, requests: dict[str, DataFrame]) -> DataFrame:
        """(dataset, record as JSON text) for the requests of all datasets, sent by one set of tasks."""
        transport, per_minute, tasks = self.transport, self.per_minute, self.tasks
        retries, backoff = self.retries, self.backoff

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            budget = RequestBudget(per_minute, tasks)
            for batch in batches:
                for r in batch.to_dict("records"):
                    path, params = _request(r["dataset"], r)
                    body = fetch_with_retry(transport, path, params, budget, retries, backoff)
                    yield pd.DataFrame([(r["dataset"], json.dumps(x)) for x in _records(r["dataset"], r, body)], columns=["dataset", "record"])

        def table(name: str, asked: DataFrame) -> DataFrame:
            pages = ["page_start", "page_end"] if "page_start" in asked.columns else [F.lit(0).alias("page_start"), F.lit(0).alias("page_end")]
            return asked.select(F.lit(name).alias("dataset"), "symbol", *pages)

        asked = reduce(DataFrame.union, [table(name, df) for name, df in requests.items()])
        return asked.repartition(tasks).mapInPandas(fetch, "dataset string, record string")

    @staticmethod
    def _typed(fetched: DataFrame, table: str) -> DataFrame:
        return fetched.where(F.col("dataset") == F.lit(table)).select(F.from_json("record", _raw_schema(table)).alias("r")).select("r.*")

    def answers(self, requests: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Answers by dataset.  All requests share the budget; what came back is stored, so that using it asks nothing again."""
        fetched = stored(self._fetch(requests), "answers")
        return {table: self._typed(fetched, table) for table in requests}

    def listing(self) -> DataFrame:
        body = self.transport("/api/v3/exchangeInfo", {})
        symbols = sorted({s["symbol"] for s in json.loads(body).get("symbols", [])})
        return self.spark.createDataFrame([(s,) for s in symbols], "symbol string")

    def symbol_info(self, symbols: DataFrame) -> DataFrame:
        return self._typed(self._fetch({"symbol_info": symbols}), "symbol_info")

    def tickers(self, symbols: DataFrame) -> DataFrame:
        return self._typed(self._fetch({"ticker_24h": symbols}), "ticker_24h")

    def trades(self, pages: DataFrame) -> DataFrame:
        return self._typed(self._fetch({"trades": pages}), "trades")

    def klines(self, pages: DataFrame) -> DataFrame:
        return self._typed(self._fetch({"klines": pages}), "klines")


def with_columns_of(df: DataFrame, table: str) -> DataFrame:
    """``df`` restricted to a raw dataset's exchange fields, in order."""
    return df.select(*[F.col(c) for c in _raw_fields(table)])
