"""Dashboard marts published from the warehouse.

Four marts are replaced on each refresh.  The running total is not stored as a
number that a refresh adds to (a rerun would count a day twice); instead each
refresh overwrites its own day's count in a table partitioned by day, and the
total is the sum of the stored days.  Refreshing a day twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickvault import config
from tickvault.functions.time import as_timestamp_literal
from tickvault.operators import marts
from tickvault.plans.warehouse import Warehouse, recover_partitions
from tickvault.session import prepare

DAILY_COUNTS = StructType([
    StructField("as_of", TimestampType()), StructField("daily_trades", LongType()),
    StructField("as_of_date", StringType()),
])


class MartStore:
    """The mart database: four published tables plus the per-day trade counts."""

    def __init__(self, spark: SparkSession, root: str, database: str = "changes_daily"):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.database = database

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> "MartStore":
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        if not self.spark.catalog.tableExists(f"{self.database}.daily_trade_counts"):
            self.spark.sql(
                f"CREATE TABLE {self.name('daily_trade_counts')} (as_of timestamp, daily_trades bigint, "
                f"as_of_date string) USING parquet PARTITIONED BY (as_of_date) "
                f"LOCATION '{self.root}/daily_trade_counts'"
            )
            recover_partitions(self.spark, self.name("daily_trade_counts"))
        return self

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a mart table and return it as stored."""
        df.write.mode("overwrite").option("path", f"{self.root}/{table}").saveAsTable(self.name(table))
        return self.spark.table(self.name(table))

    def store_daily_counts(self, counts: DataFrame) -> None:
        """Overwrite the stored count of each day in ``counts`` (as_of, daily_trades); other days stay."""
        rows = counts.select(
            "as_of", F.col("daily_trades").cast(LongType()), F.date_format("as_of", "yyyy-MM-dd").alias("as_of_date")
        )
        # Written by path: only there does the option hold whatever the session's setting.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_date").parquet(
            f"{self.root}/daily_trade_counts")
        recover_partitions(self.spark, self.name("daily_trade_counts"))
        self.spark.catalog.refreshTable(self.name("daily_trade_counts"))

    def daily_counts(self) -> DataFrame:
        return self.spark.table(self.name("daily_trade_counts")).select("as_of", "daily_trades")


def day_totals(spark: SparkSession, trades: DataFrame, as_ofs: Sequence[_dt.datetime]) -> DataFrame:
    """(as_of, daily_trades) for every listed day, 0 for a day without trades."""
    per_symbol = marts.daily_trade_counts(trades, as_ofs)
    totals = per_symbol.groupBy("as_of").agg(F.sum("number_of_trades").alias("n"))
    return (
        marts.as_of_frame(spark, as_ofs)
        .join(totals, "as_of", "left")
        .select("as_of", F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("daily_trades"))
    )


def total_trades(spark: SparkSession, trades: DataFrame, store: MartStore, as_ofs: Sequence[_dt.datetime]) -> DataFrame:
    """Store the listed days' counts, then publish the running total over all stored days."""
    store.create()
    store.store_daily_counts(day_totals(spark, trades, as_ofs))
    return store.publish("total_trades", marts.running_total(store.daily_counts()))


def refresh_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    store: MartStore,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    symbol: str = config.DEFAULT_SYMBOL,
) -> DataFrame:
    """Rebuild the four marts for one ``as_of`` from the warehouse; returns trades per symbol.

    Warehouse trades are partitioned by trade date, so only the two dates the
    trailing day touches are read.
    """
    store.create()
    end = as_of.astimezone(_dt.timezone.utc)
    dates = sorted({(end - _dt.timedelta(days=1)).date().isoformat(), end.date().isoformat()})
    trades = (
        warehouse.table("trades")
        .where(F.col("trade_date").isin(dates))
        .where(F.col("trade_time") < as_timestamp_literal(as_of))
    )
    def running_total() -> None:
        store.store_daily_counts(day_totals(spark, trades, [as_of]))
        store.publish("total_trades", marts.running_total(store.daily_counts()))

    jobs = [
        lambda: store.publish("trades_per_symbol", marts.trades_per_symbol(trades, as_of)),
        running_total,
        lambda: store.publish("symbol_trade_series", marts.symbol_trade_series(trades, symbol, as_of)),
        lambda: store.publish(
            "symbol_candle_series", marts.symbol_candle_series(warehouse.table("klines"), symbol, as_of)),
    ]
    # The four marts are independent Spark jobs; they run concurrently.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        results = [f.result() for f in [pool.submit(j) for j in jobs]]
    return results[0]
