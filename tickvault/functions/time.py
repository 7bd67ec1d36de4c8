"""Time expressions.

Raw times are epoch milliseconds.  They become UTC ``TimestampType`` values that
keep the milliseconds (the warehouse never truncates to seconds).  Run dates are
the zero-padded ``year``, ``month`` and ``day`` strings of the lake layout.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def timestamp_to_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month, day, hour, minute, second of a UTC timestamp, as INT columns."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
    ]


def run_date() -> Column:
    """The lake's run date as ``yyyy-MM-dd`` text, built from partition columns."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def run_date_parts(d: _dt.date | str) -> dict[str, Column]:
    """Zero-padded year, month and day literals for a run date."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return {
        "year": F.lit(f"{d.year:04d}"),
        "month": F.lit(f"{d.month:02d}"),
        "day": F.lit(f"{d.day:02d}"),
    }


def as_timestamp_literal(ts: _dt.datetime | str) -> Column:
    """A timestamp literal for an instant given as datetime or ISO text (UTC when naive)."""
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    micros = (ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
