"""The corpus pipeline over small rows: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline(spark, tmp_path):
    # Made up: harmless words, and two invented insults that make a text toxic.
    rng, plain = random.Random(4), [a + b for a in ("lo", "mi", "ta", "ru", "sen") for b in ("ne", "var", "dil", "po", "kem")]
    texts = {i: " ".join([*rng.choices(plain, k=60), *["grumbold", "snarfing"] * (i % 5 == 0)]) for i in range(400)}
    texts |= {1000: texts[1], 1001: texts[2] + " once more", 1002: None, 1003: ""}
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "a", 5)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(400) if i % 5}
    assert len(ids & clean) >= 0.95 * len(clean) and len(ids - clean - {1000, 1001, 1002, 1003}) <= 4
    assert 1 not in ids and 1000 in ids  # equal texts: the largest id stays
    assert 2 in ids and 1001 not in ids  # near copies: the smallest stays
    assert None not in ids and not {1002, 1003} <= ids


def test_empty_pipeline(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
