"""Structured Streaming jobs over the live trade feed: parsing, features, windowed bars and sinks."""
