"""Each symbol's ticker of the last 24 hours, kept up to date from the trade feed.

The window ends at the symbol's newest trade and moves with it, millisecond by millisecond, and late trades still count.  So a symbol's state
holds its trades, but in blocks of neighbouring trade ids with a summary each: a micro-batch rewrites the blocks that its trades belong to, and
the ticker is put together from the summaries.  Only blocks that the start of the window runs through are opened; as ids follow
time, these are few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Context, Decimal
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType

from tickvault.functions.parsing import DECIMAL

BLOCK = 1024  # trade ids per block
MILLISECOND, HOUR = 1_000, 3_600_000_000  # in microseconds
EXACT = Context(prec=100)

PRICE, TOTAL = "DECIMAL(28,10)", "DECIMAL(38,10)"
TRADE = f"id BIGINT, time BIGINT, price {PRICE}, qty {PRICE}, sent BIGINT, part INT, offset BIGINT"
# Amounts (price * qty) have 20 decimal places and may be long, so they are kept as text.
SUMMARY = (f"first_time BIGINT, first_trade BIGINT, open {PRICE}, last_time BIGINT, last_trade BIGINT, last {PRICE}, high {PRICE}, low {PRICE}, "
           "volume STRING, amount STRING, first_id BIGINT, last_id BIGINT, n BIGINT")
TICKER = (f"symbol STRING, close_micros BIGINT, open_price {PRICE}, high_price {PRICE}, low_price {PRICE}, last_price {PRICE}, "
          f"prev_close_price {PRICE}, weighted_avg_price DOUBLE, volume {TOTAL}, first_trade_id BIGINT, last_trade_id BIGINT, trade_count BIGINT")


class Trade(NamedTuple):
    id: int
    time: int
    price: Decimal
    qty: Decimal
    sent: int
    part: int
    offset: int


class Summary(NamedTuple):
    """What a ticker needs of some trades."""

    first_time: int
    first_trade: int
    open: Decimal
    last_time: int
    last_trade: int
    last: Decimal
    high: Decimal
    low: Decimal
    volume: str
    amount: str
    first_id: int
    last_id: int
    n: int


def _total(values: Iterable[Decimal]) -> Decimal:
    total = Decimal(0)
    for v in values:
        total = EXACT.add(total, v)
    return total


def summarise(trades: Iterable[Trade]) -> Summary | None:
    """The summary of some trades; None if there are none."""
    return merge(Summary(t.time, t.id, t.price, t.time, t.id, t.price, t.price, t.price, str(t.qty),
                         str(EXACT.multiply(t.price, t.qty)), t.id, t.id, 1) for t in trades)


def merge(parts: Iterable[Summary]) -> Summary | None:
    """One summary of several; None if there are none."""
    parts = list(parts)
    if not parts:
        return None
    first = min(parts, key=lambda s: (s.first_time, s.first_trade))
    last = max(parts, key=lambda s: (s.last_time, s.last_trade))
    return Summary(
        first.first_time, first.first_trade, first.open, last.last_time, last.last_trade, last.last,
        max(s.high for s in parts), min(s.low for s in parts),
        str(_total(Decimal(s.volume) for s in parts)), str(_total(Decimal(s.amount) for s in parts)),
        min(s.first_id for s in parts), max(s.last_id for s in parts), sum(s.n for s in parts))


class RollingTicker(StatefulProcessor):
    """The state of one symbol: blocks of trades, their summaries, and the last trade of the blocks forgotten."""

    def __init__(self, window_hours: int, memory_hours: int):
        self.window = window_hours * HOUR
        self.memory = max(memory_hours, window_hours) * HOUR

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block BIGINT", f"trades ARRAY<STRUCT<{TRADE}>>")
        self.summaries = handle.getMapState("summaries", "block BIGINT", SUMMARY)
        self.forgotten = handle.getValueState("forgotten", f"time BIGINT, id BIGINT, price {PRICE}")

    def close(self) -> None:
        pass

    def _trades(self, block: int) -> list[Trade]:
        held = self.blocks.getValue((block,)) if self.blocks.containsKey((block,)) else None
        return [Trade(*t) for t in held[0]] if held else []

    def _add(self, rows: pd.DataFrame) -> None:
        """Put trades into their blocks; of one id, the copy sent first counts."""
        for block, own in rows.groupby(rows["id"] // BLOCK):
            trades = {t.id: t for t in self._trades(int(block))}
            for t in map(Trade._make, own[list(Trade._fields)].itertuples(index=False, name=None)):
                held = trades.get(t.id)
                if held is None or t[4:] < held[4:]:
                    trades[t.id] = t
            self.blocks.updateValue((int(block),), ([tuple(t) for t in trades.values()],))
            self.summaries.updateValue((int(block),), tuple(summarise(trades.values())))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for piece in rows:
            self._add(piece)
        held = {k[0]: Summary(*v) for k, v in self.summaries.iterator()}
        end = max(s.last_time for s in held.values())
        start = end - self.window + MILLISECOND
        before = [tuple(self.forgotten.get())] if self.forgotten.exists() else []
        inside = []
        for block, s in held.items():
            if s.first_time >= start:
                inside.append(s)
            elif s.last_time < start:
                before.append((s.last_time, s.last_trade, s.last))
            else:
                trades = self._trades(block)
                inside.append(summarise(t for t in trades if t.time >= start))
                before.append(max((t.time, t.id, t.price) for t in trades if t.time < start))
        old = [b for b, s in held.items() if s.last_time <= end - self.memory]
        if old:
            known = [tuple(self.forgotten.get())] if self.forgotten.exists() else []
            self.forgotten.update(max(known + [(held[b].last_time, held[b].last_trade, held[b].last) for b in old]))
            for block in old:
                self.blocks.removeKey((block,))
                self.summaries.removeKey((block,))
        t = merge(inside)
        volume, amount = Decimal(t.volume), Decimal(t.amount)
        yield pd.DataFrame({
            "symbol": [key[0]], "close_micros": [end], "open_price": [t.open], "high_price": [t.high], "low_price": [t.low], "last_price": [t.last],
            "prev_close_price": [max(before)[2] if before else None],
            "weighted_avg_price": [float(EXACT.divide(amount, volume)) if volume else None],
            "volume": [volume], "first_trade_id": [t.first_id], "last_trade_id": [t.last_id], "trade_count": [t.n]})


def rolling_tickers(parsed: DataFrame, window_hours: int = 24, memory_hours: int = 72) -> DataFrame:
    """The ticker of every symbol that a micro-batch brings trades of.

    Redeliveries are recognised, and late trades before the window can become its previous close, until all trades of their block are
    ``memory_hours`` older than the symbol's newest.
    """
    trades = parsed.where("symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL").select(
        "symbol", F.col("trade_id").alias("id"), F.unix_micros("trade_time").alias("time"), "price", "qty",
        F.unix_micros("broker_timestamp").alias("sent"), F.col("topic_partition").alias("part"), F.col("topic_offset").alias("offset"))
    tickers = trades.groupBy("symbol").transformWithStateInPandas(RollingTicker(window_hours, memory_hours), TICKER, "Update", "None")
    change = (F.col("last_price") - F.col("open_price")).try_cast(DECIMAL)
    start = F.col("close_micros") - F.lit(window_hours * HOUR - MILLISECOND)
    return tickers.select(
        "symbol", F.timestamp_micros(start).alias("open_time"), F.timestamp_micros("close_micros").alias("close_time"),
        "open_price", "high_price", "low_price", "last_price", "prev_close_price", change.alias("price_change"),
        F.when(F.col("open_price") != 0, 100 * change.cast(DoubleType()) / F.col("open_price").cast(DoubleType())).alias("price_change_percent"),
        "weighted_avg_price", "volume", "first_trade_id", "last_trade_id", "trade_count")


def newest_downloaded(raw_tickers: DataFrame) -> DataFrame:
    """Close time, last price and volume of each symbol's newest downloaded ticker, as raw text and epoch ms."""
    return raw_tickers.groupBy("symbol").agg(
        F.max_by(F.struct("closeTime", "lastPrice", "volume"), F.struct("closeTime", "ingested_at", "run_id")).alias("t")).select("symbol", "t.*")
