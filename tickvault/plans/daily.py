"""The scheduled daily job: ingest a run, load the warehouse for its date, refresh the marts.

One clock value drives every stage: ``as_of`` is midnight UTC of the run's
start date.  Each stage can be rerun on its own without duplicating rows (the
ingest skips keys the run already landed, the load skips keys already loaded,
the marts are replaced).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tickvault.plans import ingest
from tickvault.plans import marts as mart_plans
from tickvault.plans import warehouse as wh_plans
from tickvault.sources.exchange import Exchange


def run_as_of(started_at: _dt.datetime) -> _dt.datetime:
    """Midnight UTC of the run's start date."""
    d = started_at.astimezone(_dt.timezone.utc).date()
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def daily_run(
    spark: SparkSession,
    exchange: Exchange,
    lake: ingest.Roots,
    out_root: str,
    warehouse: wh_plans.Warehouse,
    store: mart_plans.MartStore,
    run_id: str,
    started_at: _dt.datetime,
    symbol: str,
) -> DataFrame:
    """Ingest ``run_id``, load the warehouse up to its run date for its symbols, refresh the marts.

    Returns the trades-per-symbol mart at the run's ``as_of``.
    """
    manifest = ingest.ingest_day(spark, exchange, lake, out_root, run_id, started_at).persist()
    as_of = run_as_of(started_at)
    roots = ingest._roots(lake, out_root)
    wh_plans.load_warehouse(spark, roots, warehouse, upto=as_of.date(), symbols=manifest)
    out = mart_plans.refresh_marts(spark, warehouse, store, as_of, symbol)
    manifest.unpersist()
    return out
