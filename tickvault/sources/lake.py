"""Raw lake reader.

A lake root holds one dataset per table, ``{root}/{table}.parquet``: either a
single file or a folder partitioned by ``symbol``/``year``/``month``/``day``
(what :func:`tickvault.sinks.lake.write_lake` produces).  Several roots can be
read as one table, e.g. the historical lake plus the rows a run just landed.

A dataset that does not exist reads as an empty, typed DataFrame; any other read
failure (a corrupt file, a permission problem) propagates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.time import run_date


def _roots(roots: str | Iterable[str]) -> list[str]:
    return [roots] if isinstance(roots, str) else list(roots)


def first_root(roots: str | Iterable[str]) -> str:
    """The lake's main root: the only one, or the first of several."""
    return _roots(roots)[0]


def dataset_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _read_one(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_lake(spark: SparkSession, roots: str | Iterable[str], table: str) -> DataFrame:
    """Read one lake table from one or more roots with its declared schema."""
    schema = schemas.RAW[table]
    parts = [df for df in (_read_one(spark, dataset_path(r, table), schema) for r in _roots(roots)) if df is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def _iso(d: _dt.date | str) -> str:
    return d if isinstance(d, str) else d.isoformat()


def run_dates(df: DataFrame, after: _dt.date | str | None = None, upto: _dt.date | str | None = None) -> DataFrame:
    """Rows whose run date lies in (after, upto]; a predicate on partition columns, so it prunes."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (run_date() > F.lit(_iso(after)))
    if upto is not None:
        cond = cond & (run_date() <= F.lit(_iso(upto)))
    return df.where(cond)


def scan_lake_day(
    spark: SparkSession,
    roots: str | Iterable[str],
    table: str,
    symbol: str,
    day: _dt.date | str,
) -> DataFrame:
    """One lake dataset for one symbol and one run date, every column unchanged, repeats kept."""
    d = _dt.date.fromisoformat(_iso(day))
    df = read_lake(spark, roots, table)
    return df.where(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("year") == F.lit(f"{d.year:04d}"))
        & (F.col("month") == F.lit(f"{d.month:02d}"))
        & (F.col("day") == F.lit(f"{d.day:02d}"))
    )
