"""A stream stopped and restarted from its checkpoint loses and repeats nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tickvault.streaming import jobs as sj
from tickvault.streaming import sources


def _split_capture(tmp_path) -> tuple[str, str, str]:
    """The sf0.01 capture cut in two arrival files: the first half now, the rest later."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "trade_stream.parquet"))
    table = table.sort_by([("timestamp", "ascending"), ("topic_partition", "ascending"),
                           ("topic_offset", "ascending")])
    half = table.num_rows // 2
    feed = tmp_path / "feed"
    feed.mkdir()
    first, second = str(feed / "part-0.parquet"), str(tmp_path / "part-1.parquet")
    pq.write_table(table.slice(0, half), first)
    pq.write_table(table.slice(half), second)
    return str(feed), second, str(feed / "part-1.parquet")


def test_second_bars_restart(spark, tmp_path):
    feed, later, arrival = _split_capture(tmp_path)
    out, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    first = sj.stream_second_bars(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).count()
    os.rename(later, arrival)
    both = sj.stream_second_bars(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt)
    rows = both.collect()
    keys = [(r.symbol, r.window_start) for r in rows]
    assert len(keys) == len(set(keys)) and len(rows) > first > 0

    # Same windows as one uninterrupted run, except the few that a late message reopened.
    whole = {(r.symbol, r.window_start): r for r in sj.stream_second_bars(
        spark, sources.file_stream(spark, feed), output=str(tmp_path / "w"), checkpoint=str(tmp_path / "wc")).collect()}
    same = sum(1 for r in rows if whole.get((r.symbol, r.window_start)) == r)
    assert same >= 0.99 * len(whole) and len(rows) <= len(whole) * 1.01


def test_relay_restart_repeats_nothing(spark, tmp_path):
    feed, later, arrival = _split_capture(tmp_path)
    out, ckpt = str(tmp_path / "relay"), str(tmp_path / "ckpt")
    sj.stream_raw_relay(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).count()
    # Rerunning with nothing new writes nothing.
    sj.stream_raw_relay(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).count()
    os.rename(later, arrival)
    rows = sj.stream_raw_relay(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).collect()
    keys = [(r.topic_partition, r.topic_offset) for r in rows]
    total = pq.read_metadata(os.path.join(data_dir("sf0.01"), "trade_stream.parquet")).num_rows
    assert len(keys) == len(set(keys)) == total


def test_dedup_keeps_first_delivery_across_batches(spark, tmp_path):
    feed, later, arrival = _split_capture(tmp_path)
    out, ckpt = str(tmp_path / "dedup"), str(tmp_path / "ckpt")
    sj.stream_dedup_trades(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).count()
    os.rename(later, arrival)
    got = {(r.symbol, r.trade_id): r for r in
           sj.stream_dedup_trades(spark, sources.file_stream(spark, feed), output=out, checkpoint=ckpt).collect()}
    whole = {(r.symbol, r.trade_id): r for r in sj.stream_dedup_trades(
        spark, sources.file_stream(spark, feed), output=str(tmp_path / "w"), checkpoint=str(tmp_path / "wc")).collect()}
    assert len(whole) > 0
    assert got == whole


def _message(offset: int, trade_id: int, trade_ms: int) -> tuple:
    # Made-up trade message for the test.
    text = (f'{{"e":"trade","E":{trade_ms + 5},"s":"AAA","t":{trade_id},"p":"1.5","q":"2.0","b":1,"a":2,'
            f'"T":{trade_ms},"m":true,"M":true}}')
    import datetime as dt

    return ("topic", 0, offset, dt.datetime.fromtimestamp((trade_ms + 10) / 1000, dt.timezone.utc), text)


def test_late_message_does_not_reopen_an_emitted_window(spark, tmp_path):
    import datetime as dt

    from tickvault import schemas

    t0 = int(dt.datetime(2025, 5, 15, 6, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    feed = tmp_path / "feed"
    feed.mkdir()
    first = [_message(0, 1, t0), _message(1, 2, t0 + 1_000), _message(2, 3, t0 + 30 * 60_000)]
    spark.createDataFrame(first, schemas.TRADE_STREAM).coalesce(1).write.parquet(str(feed / "a"))
    out, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    src = str(feed / "*")
    before = sj.stream_second_bars(spark, sources.file_stream(spark, src), output=out, checkpoint=ckpt).collect()
    assert sorted(r.n_trades for r in before) == [1, 1]  # the last second is still within the bound

    # A message for the first second arrives 30 minutes late, then time moves on.
    late = [_message(3, 4, t0 + 200), _message(4, 5, t0 + 60 * 60_000)]
    spark.createDataFrame(late, schemas.TRADE_STREAM).coalesce(1).write.parquet(str(feed / "b"))
    after = sj.stream_second_bars(spark, sources.file_stream(spark, src), output=out, checkpoint=ckpt).collect()
    windows = [(r.symbol, r.window_start) for r in after]
    assert len(windows) == len(set(windows)) == 3
    first_second = [r for r in after if r.window_start == dt.datetime(2025, 5, 15, 6, 0)]
    assert first_second[0].n_trades == 1
