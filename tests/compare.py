"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trades", "klines", "ticker_24h", "symbol_info", "run_log", "trade_stream"]


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return v


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] in ("f", "d") and b[0] in ("f", "d"):
            x, y = float(a[1]), float(b[1])
            if math.isnan(x) and math.isnan(y):
                return True
            return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def _key(row):
    return repr(tuple(("~" if v is None else (v[1] if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" else v)) for v in row))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sf_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(sf_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = [tuple(norm(v) for v in r) for r in s_rows]
    b = [tuple(norm(v) for v in r) for r in d_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
