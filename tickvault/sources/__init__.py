"""Readers: the raw Parquet lake, the run manifest and the trade stream."""
