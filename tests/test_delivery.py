"""What reaches an external store: every row once, also when a batch is delivered again."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickvault.plans import training
from tickvault.streaming import jobs as sj
from tickvault.streaming.sources import file_stream


class Store:
    """A made-up store in a folder, which fails once at a given number of entries."""

    def __init__(self, root: str, fails_at: int = 1 << 60) -> None:
        self.root, self.fails_at = root, fails_at

    def _lines(self, name: str) -> list[dict]:
        path = f"{self.root}/{name}"
        return [json.loads(line) for line in open(path, encoding="utf-8")] if os.path.exists(path) else []

    def _add(self, name: str, entry: dict) -> None:
        with open(f"{self.root}/{name}", "a", encoding="utf-8") as f:
            f.write(json.dumps(entry) + "\n")

    def set(self, key: str, value: str) -> None:
        self._add(f"set-{os.getpid()}", {"key": key, "value": value})

    def xrevrange(self, name: str, count: int) -> list[tuple[bytes, dict]]:
        return [(e["id"].encode(), e) for e in self._lines(name)[-count:]]

    def xadd(self, name: str, fields: dict, id: str) -> None:
        if int(id.split("-")[0]) > self.fails_at:
            raise ConnectionError("the store is away")
        self._add(name, {"id": id, **fields})

    def everything(self) -> dict[tuple[int, int], dict]:
        found = [((int(name.split(":")[1]), int(e["id"].split("-")[0]) - 1), e) for name in os.listdir(self.root) for e in self._lines(name)]
        assert len(found) == len(dict(found))
        return dict(found)


def test_relay_repeats_nothing_after_a_failure(spark, tmp_path):
    sf = data_dir("sf0.001")
    (tmp_path / "store").mkdir()
    root, places = str(tmp_path / "store"), {"output": str(tmp_path / "out"), "checkpoint": str(tmp_path / "checkpoint")}
    feed = str(tmp_path / "feed")
    sent = spark.read.parquet(f"{sf}/trade_stream.parquet")
    sent.where("topic_offset < 30").coalesce(1).write.parquet(feed)
    with pytest.raises(Exception, match="away"):
        sj.stream_raw_relay(spark, file_stream(spark, feed), client_factory=lambda: Store(root, 17), **places)
    assert 0 < len(Store(root).everything()) < sent.where("topic_offset < 30").count()
    sj.stream_raw_relay(spark, file_stream(spark, feed), client_factory=lambda: Store(root), **places)
    sent.where("topic_offset >= 30").coalesce(1).write.mode("append").parquet(feed)
    sj.stream_raw_relay(spark, file_stream(spark, feed), client_factory=lambda: Store(root), **places)
    assert {k: e["data"] for k, e in Store(root).everything().items()} == {(r.topic_partition, r.topic_offset): r.value for r in sent.collect()}


def test_every_trade_is_scored_and_appended(spark, tmp_path):
    sf, model = data_dir("sf0.001"), str(tmp_path / "model")
    (tmp_path / "store").mkdir()
    trained = training.train_and_save(spark, sf, model, grain="trade")
    rows = sj.append_trade_predictions(spark, sf, model_path=model, client_factory=lambda: Store(str(tmp_path / "store")), show=False).collect()
    held, features = Store(str(tmp_path / "store")).everything(), sj.stream_features(spark, sf).where(F.col("symbol") == trained.symbol)
    want = {(r.topic_partition, r.topic_offset): r.prediction for r in trained.score(features).collect()}
    assert want and want == {(r.topic_partition, r.topic_offset): r.prediction for r in rows} == {k: float(e["prediction"]) for k, e in held.items()}
    with pytest.raises(ValueError, match="single trades"):
        training.train_and_save(spark, sf, model)
        sj.append_trade_predictions(spark, sf, model_path=model)


def test_bars_are_scored_and_set(spark, tmp_path):
    sf, model = data_dir("sf0.001"), str(tmp_path / "model")
    (tmp_path / "store").mkdir()
    trained = training.train_and_save(spark, sf, model)
    rows = sj.score_trade_stream(spark, sf, model_path=model, client_factory=lambda: Store(str(tmp_path / "store")), show=False).collect()
    want = trained.score(sj.stream_second_bars(spark, sf).where(F.col("symbol") == trained.symbol)).collect()
    assert want and {(r.window_start, r.prediction) for r in want} == {(r.window_start, r.prediction) for r in rows}
    held = [json.loads(line) for f in os.listdir(tmp_path / "store") for line in open(tmp_path / "store" / f, encoding="utf-8")]
    assert {e["key"]: float(e["value"].split(",")[2]) for e in held} == {
        f"{trained.symbol}:{r.window_start:%Y-%m-%d-%H-%M-%S}": r.prediction for r in rows}
