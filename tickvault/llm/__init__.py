"""Preparing text corpora for model training: deduplication, scans, scoring, mixing and token files."""
