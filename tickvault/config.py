"""Defaults of the scheduled deployment.

Jobs take every value below as an argument; these are only the values used when a
caller gives none.
"""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc

# Dashboard reference instant and symbol.
DEFAULT_AS_OF = _dt.datetime(2025, 5, 12, 0, 0, 0, tzinfo=UTC)
DEFAULT_SYMBOL = "KVRUSDV"

# Currency in which the turnover of all markets is compared.
DEFAULT_CURRENCY = "USDV"

# Ingest run used by the per-run jobs, and the run date scanned by the trainer.
DEFAULT_RUN = "scheduled__2025-05-09T04:15:00+00:00"
DEFAULT_DAILY_RUN = "scheduled__2025-05-12T04:15:00+00:00"
DEFAULT_SCAN_DATE = "2025-05-09"
DEFAULT_TRAIN_DATE = "2025-05-14"

# Symbols per run listing.
DEFAULT_LISTING_SIZE = 100

# Daily refreshes covered by the running-total mart and the mart history.
DEFAULT_REFRESH_FIRST = _dt.date(2025, 5, 2)
DEFAULT_REFRESH_LAST = _dt.date(2025, 5, 15)
DEFAULT_HISTORY_FIRST = _dt.date(2025, 5, 1)
DEFAULT_HISTORY_LAST = _dt.date(2025, 5, 16)

# Exchange request paging: trade ids per page and one-minute candles per page.
TRADE_PAGE_IDS = 1000
KLINE_PAGE_MS = 720 * 60_000

# Model settings: polynomial degree, share of bars used for training, split seed.
MODEL_DEGREE = 3
MODEL_TRAIN_RATE = 0.9
MODEL_SEED = 42
GRID_DEGREES = (3, 4, 5)
GRID_TRAIN_RATES = (0.7, 0.8, 0.9)

# Lateness bound of the stream and the subscribed symbols of the forwarder.
STREAM_WATERMARK = "10 minutes"
STREAM_TRIGGER = "10 seconds"
DEFAULT_SUBSCRIBED = ("KVRUSDV",)


def days(first: _dt.date, last: _dt.date) -> list[_dt.datetime]:
    """Midnights UTC from first to last inclusive."""
    out = []
    d = first
    while d <= last:
        out.append(_dt.datetime(d.year, d.month, d.day, tzinfo=UTC))
        d += _dt.timedelta(days=1)
    return out
