"""Properties: request pages cover their ranges exactly once; candles add up to their trades."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickvault.operators import market, paging

ranges = st.lists(
    st.tuples(st.integers(-1, 5000), st.integers(-1, 5000), st.one_of(st.none(), st.integers(-1, 5000))),
    min_size=1, max_size=6,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges)
def test_trade_pages_cover_each_range_once(spark, rows):
    tickers = spark.createDataFrame([(f"S{i}", a, b) for i, (a, b, _) in enumerate(rows)],
                                    "symbol string, firstId long, lastId long")
    marks = spark.createDataFrame([(f"S{i}", h) for i, (_, _, h) in enumerate(rows) if h is not None],
                                  "symbol string, high_water long")
    pages = paging.trade_pages(paging.trade_ranges(tickers, marks)).collect()
    for i, (first, last, high) in enumerate(rows):
        mine = sorted((p.page_start, p.page_end, p.n_ids) for p in pages if p.symbol == f"S{i}")
        start = high + 1 if high is not None else first
        if first < 0 or last < 0 or start > last:
            assert mine == []
            continue
        covered = [i for s, e, _ in mine for i in range(s, e + 1)]
        assert covered == list(range(start, last + 1))
        assert all(n <= 1000 and n == e - s + 1 for s, e, n in mine)


trades = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3 * 3600 * 1000),
              st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("1000"), places=4),
              st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("100"), places=4), st.booleans()),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trades, st.sampled_from(["1 minute", "5 minutes", "1 hour"]))
def test_candles_add_up_to_trades(spark, rows, interval):
    base = dt.datetime(2025, 5, 10)
    data = [(sym, i, p, q, p * q, base + dt.timedelta(milliseconds=ms), maker)
            for i, (sym, ms, p, q, maker) in enumerate(rows)]
    df = spark.createDataFrame(data, "symbol string, trade_id long, price decimal(28,10), qty decimal(28,10), "
                                     "quote_qty decimal(28,10), trade_time timestamp, is_buyer_maker boolean")
    candles = market.klines_from_trades(df, interval).collect()
    for sym in ("A", "B"):
        mine = [c for c in candles if c.symbol == sym]
        theirs = [r for r in data if r[0] == sym]
        assert sum(c.number_of_trades for c in mine) == len(theirs)
        assert sum(c.volume for c in mine) == sum(r[3] for r in theirs)
        assert sum(c.taker_buy_base_volume for c in mine) == sum(r[3] for r in theirs if not r[6])
        for c in mine:
            assert c.low_price <= min(c.open_price, c.close_price) <= max(c.open_price, c.close_price) <= c.high_price
