"""Writing jobs: warehouse loads, mart refreshes, ingest runs and model training."""
