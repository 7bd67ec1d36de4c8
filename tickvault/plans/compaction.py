"""Compaction of the raw lake, which gains small files with every symbol, dataset and run."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.sinks.lake import PARTITIONS, RUN_KEYS, dealt_by_file
from tickvault.sources.lake import dataset_path, read_lake


def distinct_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a lake table without exact repeats, each file's in one task.

    The rows are placed as they will be written, and equal rows meet there, so one shuffle serves both.  Spark does not
    compare maps, so trading rules are compared by their sorted entries.
    """
    placed = dealt_by_file(rows, table)
    if "filters" not in rows.columns:
        return placed.dropDuplicates().drop("_file")
    keys = [c for c in placed.columns if c != "filters"]
    rules = F.transform("filters", lambda rule: F.array_sort(F.map_entries(rule))).alias("_rules")
    return placed.groupBy(*keys, rules).agg(F.first("filters").alias("filters")).select(rows.columns)


def compact_lake(spark: SparkSession, lake: str | Iterable[str], target: str) -> DataFrame:
    """Write all four datasets of ``lake`` to the new lake ``target`` and return its trades.

    Rows equal in every column become one; copies of a trade landed by different runs all stay, since they record what
    each run landed.  A symbol's run date gets one file, or one for each million trade ids.  The old lake is not
    touched: readers move to ``target`` when this returns, and a compaction that stops is repeated with another target.
    """
    def rewrite(table: str) -> None:
        distinct_rows(read_lake(spark, lake, table), table).write.partitionBy(*PARTITIONS).parquet(dataset_path(target, table))

    # Together, so that the files of one dataset are written while those of another are moved into place.
    with ThreadPoolExecutor(max_workers=len(RUN_KEYS)) as pool:
        for done in [pool.submit(rewrite, table) for table in RUN_KEYS]:
            done.result()
    return read_lake(spark, target, "trades")
