"""Appending raw rows to the lake and recording run manifests.

The lake layout is ``{root}/{table}.parquet/symbol=S/year=Y/month=MM/day=DD``,
where the date is the run's start date (UTC).  Rows are appended; a run that
is restarted skips the keys it already landed, so it never lands a row twice.
An empty input writes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.time import run_date_parts
from tickvault.sources.lake import dataset_path, read_lake

PARTITIONS = ["symbol", "year", "month", "day"]

# Natural key of each raw dataset within one run.
RUN_KEYS = {
    "trades": ["symbol", "id"],
    "klines": ["symbol", "_1"],
    "ticker_24h": ["symbol"],
    "symbol_info": ["symbol"],
}

# Rows per output file bucket for the fact datasets: a busy symbol's trades
# are spread over id ranges instead of one file per symbol and day.
TRADE_IDS_PER_FILE = 1_000_000

# Rows that one task of a landing sorts in memory, about; also the trade ids of a file it writes.
ROWS_PER_TASK = 250_000


def with_lake_columns(rows: DataFrame, run_id: str, started_at: _dt.datetime) -> DataFrame:
    """Add the run date (from the run's start), ``run_id`` and ``ingested_at`` (now)."""
    parts = run_date_parts(started_at.astimezone(_dt.timezone.utc).date())
    return rows.select(
        *[c for c in rows.columns if c not in ("year", "month", "day", "run_id", "ingested_at")],
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("ingested_at"),
    )


def tasks_for(spark: SparkSession, n: int) -> int:
    """How many tasks ``n`` rows are dealt to: as many as the session is sized for, or more so that none holds too many rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // ROWS_PER_TASK))


def dealt_by_file(rows: DataFrame, table: str, n: int = 0, ids_per_file: int = TRADE_IDS_PER_FILE) -> DataFrame:
    """Lake rows dealt out as they are written: each file's rows in one task, with a market's other days of the month.

    Opening a file takes longer than writing a small market's day, so the number of tasks is given: Spark would merge them by
    their few bytes and write thousands of files one after the other.  It grows with the number of rows ``n``, if that is known.
    A busy market is split by ranges of trade ids.
    """
    tasks = tasks_for(rows.sparkSession, n)
    if table != "trades":
        return rows.repartition(tasks, "symbol", "year", "month")
    return rows.withColumn("_file", F.floor(F.col("id") / ids_per_file)).repartition(tasks, "symbol", "year", "month", "_file")


def append_rows(spark: SparkSession, rows: DataFrame, root: str, table: str, run_id: str | None = None) -> int:
    """Append complete raw rows of ``table``, of one or several runs; keys that a row's run already landed are skipped.

    ``run_id`` names the run if there is only one, which limits what is read.  Returns the number of rows written (0 writes nothing).
    """
    keys, landed = ["run_id", *RUN_KEYS[table]], read_lake(spark, root, table)
    if run_id is not None:
        landed = landed.where(F.col("run_id") == F.lit(run_id))
    new = rows.join(landed.select(*keys), keys, "left_anti").select(*schemas.RAW[table].fieldNames()).persist()
    try:
        n = new.count()
        if n:
            (
                dealt_by_file(new, table, n, ROWS_PER_TASK).drop("_file")
                .write.partitionBy(*PARTITIONS)
                .mode("append")
                .parquet(dataset_path(root, table))
            )
        return n
    finally:
        new.unpersist()


def write_lake(spark: SparkSession, rows: DataFrame, root: str, table: str, run_id: str,
               started_at: _dt.datetime) -> int:
    """Append a run's raw rows for ``table``; keys this run already landed are skipped.

    Returns the number of rows written (0 writes nothing).
    """
    return append_rows(spark, with_lake_columns(rows, run_id, started_at), root, table, run_id)


def landed(spark: SparkSession, root: str, table: str, run_id: str) -> DataFrame:
    """The rows a run has landed in ``table``."""
    return read_lake(spark, root, table).where(F.col("run_id") == F.lit(run_id))


def write_manifest(spark: SparkSession, root: str, manifest: DataFrame) -> None:
    """Append a run's manifest rows (run_id, started_at, finished_at, symbol_id, symbol)."""
    manifest.select(*schemas.RUN_LOG.fieldNames()).coalesce(1).write.mode("append").parquet(
        dataset_path(root, "run_log")
    )
