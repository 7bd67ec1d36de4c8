"""Which message texts count as trades.  The messages are made up for the test."""

from __future__ import annotations

from tickvault.functions.parsing import parse_decimal
from tickvault.streaming import trades

GOOD = '{"e":"trade","E":1,"s":"AB","t":7,"p":"1.5","q":"2","b":1,"a":2,"T":1000,"m":true,"M":true}'


def test_only_whole_objects_count(spark):
    texts = [GOOD, f" {GOOD}\n", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD + " junk }", GOOD[:-5], f"[{GOOD}]", "", None, GOOD + "] }"]
    rows = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                 "topic_partition int, topic_offset long, timestamp timestamp, value string")
    assert sorted(r.topic_offset for r in trades.parse_messages(rows).collect()) == [0, 1]
    assert sorted(r.topic_offset for r in trades.subscribed(rows, ["AB"]).collect()) == [0, 1]


def test_payloads_keep_null_fields(spark):
    rows = spark.createDataFrame([(0, 1, None, 5, 2025, 1, 2, 3, 4, 5, 1.0, 2.0)],
                                 "topic_partition int, topic_offset long, symbol string, trade_id long, year int, month int, "
                                 "day int, hour int, minute int, second int, qty double, price double")
    assert '"symbol":null' in trades.list_payloads(rows).first().payload


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",)], "x string")
    assert [str(r[0]) for r in rows.select(parse_decimal("x")).collect()] == ["1.5000000000", "None"]


def test_a_message_is_parsed_once(spark):
    rows = spark.createDataFrame([(0, 1, None, GOOD)], "topic_partition int, topic_offset long, timestamp timestamp, value string")
    plan = trades.parse_messages(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == plan.count("from_json") == 1
