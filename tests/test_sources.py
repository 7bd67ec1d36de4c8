"""Lake reads: a missing dataset is empty, an unreadable one is an error."""

from __future__ import annotations

import pytest

from tickvault import jobs, schemas
from tickvault.sources.lake import dataset_path, read_lake


def test_missing_dataset_reads_empty(spark, tmp_path):
    df = read_lake(spark, str(tmp_path), "klines")
    assert df.count() == 0 and df.schema == schemas.RAW_KLINES


def test_unreadable_file_fails(spark, tmp_path):
    folder = tmp_path / "trades.parquet"
    folder.mkdir()
    # Made-up corrupt file for the test: not Parquet at all.
    (folder / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        jobs.scan_lake_day(spark, str(tmp_path), "trades", "KVRUSDV", "2025-05-09").collect()
    assert dataset_path(str(tmp_path), "trades").endswith("trades.parquet")
