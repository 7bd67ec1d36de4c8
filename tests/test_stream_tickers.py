"""Tickers kept from the live feed equal those computed anew from all trades, however the feed is cut."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tests.conftest import data_dir
from tickvault import schemas
from tickvault.streaming import jobs as sj
from tickvault.streaming.sources import file_stream
from tickvault.streaming.trades import parse_messages

DAY, T0 = 86_400_000, 1_747_288_800_000
AT = dt.datetime(2025, 5, 15, 6, tzinfo=dt.timezone.utc)


def message(offset: int, trade: int, ms: int | None, price: str, qty: str = "2", symbol: str = "AB") -> tuple:
    """A made-up feed message."""
    body = {"e": "trade", "E": T0, "s": symbol, "t": trade, "p": price, "q": qty, "b": 1, "a": 2, "T": ms, "m": True, "M": True}
    return "trades", 0, offset, AT + dt.timedelta(seconds=offset), json.dumps(body)


def expected(messages) -> dict:
    """Per symbol: the ticker over all first deliveries, by plain Python."""
    rows = [r for r in parse_messages(messages).collect() if None not in (r.symbol, r.trade_id, r.trade_time, r.price, r.qty)]
    first = {}
    for r in sorted(rows, key=lambda r: (r.broker_timestamp, r.topic_partition, r.topic_offset)):
        first.setdefault((r.symbol, r.trade_id), r)
    out = {}
    for symbol in {s for s, _ in first}:
        own = sorted((r for r in first.values() if r.symbol == symbol), key=lambda r: (r.trade_time, r.trade_id))
        start = own[-1].trade_time - dt.timedelta(hours=24) + dt.timedelta(milliseconds=1)
        w, before = [r for r in own if r.trade_time >= start], [r for r in own if r.trade_time < start]
        volume = sum(r.qty for r in w)
        out[symbol] = (
            start, w[-1].trade_time, w[0].price, max(r.price for r in w), min(r.price for r in w), w[-1].price, before[-1].price if before else None,
            w[-1].price - w[0].price, round(float(100 * (w[-1].price - w[0].price) / w[0].price), 9) if w[0].price else None,
            round(float(sum(r.price * r.qty for r in w) / volume), 9) if volume else None,
            volume, min(r.trade_id for r in w), max(r.trade_id for r in w), len(w))
    return out


def tickers(df) -> dict:
    return {r[0]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:15]) for r in df.collect()}


def test_whole_feed(spark):
    sf = data_dir("sf0.01")
    got = sj.stream_ticker_24h(spark, sf)
    assert tickers(got) == expected(spark.read.parquet(f"{sf}/trade_stream.parquet"))
    assert got.where("downloaded_close_time IS NOT NULL").count() > 0


def test_window_moves_and_restarts_change_nothing(spark, tmp_path):
    batches = [
        [message(0, 1, T0, "10"), message(1, 2, T0 + 1, "12.5"), message(2, 3, T0 + 2, "0"), message(3, 1, T0, "0", symbol="ZERO")],
        # One millisecond short of pushing trade 2 out; a redelivery with other values; a message without a time.
        [message(4, 5000, T0 + DAY, "11"), message(5, 2, T0 + DAY, "99"), message(6, 4, None, "99")],
        # Late trades, inside and before the window.
        [message(7, 4, T0 + 5, "20"), message(8, 6, T0 - 5, "7"), message(9, 7, T0, "8"), message(10, 1, T0, "1", "0", "NOQTY")],
        # All earlier blocks are forgotten, but the last price of them is still the previous close.
        [message(11, 9000, T0 + 9 * DAY, "30")],
        [message(12, 9001, T0 + 9 * DAY + 1, "31")],
    ]
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    lake = data_dir("sf0.001")
    for batch in batches:
        spark.createDataFrame(batch, schemas.TRADE_STREAM).coalesce(1).write.mode("append").parquet(feed)
        got = tickers(sj.stream_ticker_24h(spark, lake, file_stream(spark, feed), out, ckpt))
        assert got == expected(spark.read.parquet(feed))
    assert got["AB"][6] == Decimal(11)
    assert got == tickers(sj.stream_ticker_24h(spark, lake, file_stream(spark, feed), out, ckpt))
    assert got == tickers(sj.stream_ticker_24h(spark, lake, file_stream(spark, feed)))
