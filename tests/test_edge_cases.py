"""Small hand-built inputs for the decisions the jobs make on dirty data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.parsing import parse_decimal
from tickvault.operators import marts, normalize, paging, rules
from tickvault.streaming import trades as stream_ops

UTC = dt.timezone.utc


def _ms(*args) -> int:
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


def test_decimal_text(spark):
    texts = ["0.00012000", "", "NaN", "x", " 1.5", "1.5 ", "12345678901.00000000", "1e3", "-2", None,
             "123456789012345678901.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [Decimal("0.00012"), None, None, None, None, None, Decimal("12345678901"), Decimal("1000"),
                   Decimal("-2"), None, None]


def _raw_trade(symbol, tid, price, time_ms, run_id, ingested):
    return (symbol, tid, price, "1.0", "1.0", time_ms, False, True, "2025", "05", "10", run_id, ingested)


def test_earliest_copy_and_half_open_day(spark):
    t0 = dt.datetime(2025, 5, 10, 4, 0, tzinfo=UTC)
    as_of = dt.datetime(2025, 5, 12, tzinfo=UTC)
    rows = [
        # the same trade landed by two runs: the earlier landing wins
        _raw_trade("AAA", 1, "2.0", _ms(2025, 5, 11, 10), "run-b", t0 + dt.timedelta(hours=2)),
        _raw_trade("AAA", 1, "1.0", _ms(2025, 5, 11, 10), "run-a", t0),
        # an exact repeat counts once
        _raw_trade("AAA", 2, "1.0", _ms(2025, 5, 11, 0), "run-a", t0),
        _raw_trade("AAA", 2, "1.0", _ms(2025, 5, 11, 0), "run-a", t0),
        # exactly at as_of belongs to the next day; an unparsable price still counts
        _raw_trade("AAA", 3, "x", _ms(2025, 5, 12), "run-a", t0),
        _raw_trade("AAA", 4, "x", _ms(2025, 5, 11, 23, 59), "run-a", t0),
        # symbols compare exactly
        _raw_trade("aaa", 5, "1.0", _ms(2025, 5, 11, 1), "run-a", t0),
    ]
    typed = normalize.warehouse_trades(spark.createDataFrame(rows, schemas.RAW_TRADES))
    prices = {r.trade_id: r.price for r in typed.collect()}
    assert prices[1] == Decimal("1.0") and prices[3] is None
    counts = {r.symbol: r.number_of_trades for r in marts.trades_per_symbol(typed, as_of).collect()}
    assert counts == {"AAA": 3, "aaa": 1}


def test_trade_ranges_and_pages(spark):
    tickers = spark.createDataFrame(
        [("A", 0, 2500), ("B", -1, -1), ("C", 10, 20), ("D", 5, 7)], "symbol string, firstId long, lastId long"
    )
    marks = spark.createDataFrame([("C", 30), ("D", 5)], "symbol string, high_water long")
    ranges = paging.trade_ranges(tickers, marks)
    pages = sorted(tuple(r) for r in paging.trade_pages(ranges).collect())
    # id 0 is a valid start; no pages for -1 ids or a start past the last id
    assert pages == [("A", 0, 999, 1000), ("A", 1000, 1999, 1000), ("A", 2000, 2500, 501), ("D", 6, 7, 2)]
    narrowed = {r.symbol: (r.firstId, r["count"]) for r in paging.narrow_tickers(
        tickers.withColumn("count", F.lit(0).cast("long")), marks).collect()}
    assert narrowed == {"A": (0, 2501), "B": (-1, 0), "C": (31, 0), "D": (6, 2)}


def test_kline_pages_cover_window_once(spark):
    open_ms = _ms(2025, 5, 8, 4, 15)
    tickers = spark.createDataFrame([("A", open_ms, open_ms + 86_400_000 - 1), ("B", 10, 5)],
                                    "symbol string, openTime long, closeTime long")
    pages = sorted(tuple(r) for r in paging.kline_pages(tickers).collect())
    assert pages == [("A", open_ms, open_ms + 43_199_999), ("A", open_ms + 43_200_000, open_ms + 86_399_999)]


def test_rules_first_element_and_unknown_tags(spark):
    filters = [
        {"filterType": "MAX_POSITION", "maxPosition": "10"},
        {"filterType": "PRICE_FILTER", "minPrice": "0.01", "maxPrice": "oops"},
        {"filterType": "PRICE_FILTER", "minPrice": "9"},
        {"minQty": "1"},
    ]
    snaps = spark.createDataFrame([("A", 1, filters), ("B", 1, [])],
                                  "symbol string, version long, filters array<map<string,string>>")
    price = rules.rule_table(snaps, "price_filter").collect()
    assert [(r.symbol, r.min_price, r.max_price, r.tick_size) for r in price] == [("A", Decimal("0.01"), None, None)]
    exploded = sorted((r.position, r.filter_type) for r in rules.explode_trading_rules(snaps).collect())
    assert exploded == [(0, "MAX_POSITION"), (1, "PRICE_FILTER"), (2, "PRICE_FILTER"), (3, None)]
    index = {r.symbol: (r.price_filter, r.lot_size) for r in rules.rule_index(snaps).collect()}
    assert index == {"A": (1, None), "B": (None, None)}


def test_stream_messages_case_sensitive_keys(spark):
    # Made-up messages for the test: a trade, a control reply, truncated and padded text.
    good = ('{"e":"trade","E":1747282600656,"s":"AAA","t":7,"p":"0.5","q":"2.0","b":1,"a":2,'
            '"T":1747282600469,"m":true,"M":false,"x":"extra"}')
    wrong_types = ('{"e":"trade","E":"1747282600656","s":5,"t":"8","p":1.5,"q":"2.0","T":1747282600469,'
                   '"m":"true","M":false}')
    values = [good, '{"result":null,"id":1}', good[:40], good + " tail", '{"e":"kline","s":"AAA"}', wrong_types]
    msgs = spark.createDataFrame(
        [("topic", 0, i, dt.datetime(2025, 5, 15, tzinfo=UTC), v) for i, v in enumerate(values)],
        schemas.TRADE_STREAM,
    )
    parsed = stream_ops.parse_messages(msgs).orderBy("topic_offset").collect()
    assert len(parsed) == 2
    odd = parsed[1]
    assert (odd.symbol, odd.trade_id, odd.price, odd.qty, odd.event_time, odd.is_buyer_maker) == (
        None, None, None, Decimal("2.0"), None, None)
    r = parsed[0]
    assert (r.symbol, r.trade_id, r.price, r.is_buyer_maker, r.is_best_match) == ("AAA", 7, Decimal("0.5"), True, False)
    assert r.event_time == dt.datetime(2025, 5, 15, 4, 16, 40, 656000)
    assert r.trade_time == dt.datetime(2025, 5, 15, 4, 16, 40, 469000)
    published = stream_ops.subscribed(msgs.where("topic_offset < 5"), ["AAA"]).collect()
    assert [p.topic_offset for p in published] == [0, 4]


def test_rule_check_survives_huge_values(spark):
    from tickvault.operators import symbols

    t0 = dt.datetime(2025, 5, 10, 4, 0, tzinfo=UTC)
    rows = [
        _raw_trade("AAA", 1, "123456789012345.5", _ms(2025, 5, 10, 1), "run-a", t0),
        _raw_trade("AAA", 2, "0.5", _ms(2025, 5, 10, 1), "run-a", t0),
        _raw_trade("AAA", 3, "0.505", _ms(2025, 5, 10, 1), "run-a", t0),
    ]
    kept = normalize.warehouse_trades(spark.createDataFrame(rows, schemas.RAW_TRADES), ["price", "qty"], with_run=True)
    filters = [{"filterType": "PRICE_FILTER", "minPrice": "0.01", "maxPrice": "1000", "tickSize": "0.01"},
               {"filterType": "NOTIONAL", "minNotional": "0.6"}]
    snaps = spark.createDataFrame([("AAA", "run-a", 1, filters)],
                                  "symbol string, run_id string, version long, filters array<map<string,string>>")
    got = {r.trade_id: r.violations for r in symbols.trade_rule_check(kept, snaps).collect()}
    assert got == {1: ["price_range"], 2: ["min_notional"], 3: ["min_notional", "tick"]}
