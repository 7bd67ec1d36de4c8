"""The typed warehouse and its incremental, repeatable load.

Tables are catalog tables ``USING parquet`` at a location under the warehouse
root, so they survive the session and can be re-attached.  A load:

* reads only the symbols and run dates of which more has landed than was loaded into each
  table (a small load log, written after the tables), up to the requested run date;
* keeps one copy per natural key and skips keys already in the table with a
  left anti-join, restricted per symbol to ids at or above the batch's lowest
  id, so a daily load compares against the recent tail, not the whole history.
  For trades, a small table of each symbol's id range on each trade date
  (written before the rows) names the dates that can hold
  such ids, and only those are read;
* numbers candles, tickers and symbol versions after each symbol's largest id;
* writes symbol versions before the rule tables, which read the versions back,
  so a load that fails between tables can simply be run again.

One write per table covers all symbols.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tickvault import schemas
from tickvault.functions.time import run_date
from tickvault.operators import normalize, rules
from tickvault.session import prepare, scratch_dir, stored
from tickvault.sinks.lake import ROWS_PER_TASK
from tickvault.sources.lake import read_lake

RULE_TABLES = {name: spec.table for name, spec in rules.RULES.items()}

# What had landed of a symbol's run date when it was loaded; rows that land later change the figures.
LOAD_LOG = StructType([
    StructField("table_name", StringType()), StructField("symbol", StringType()), StructField("run_date", StringType()),
    StructField("landed_rows", schemas.L), StructField("last_landed", TimestampType()),
])


def _rule_schema(name: str) -> StructType:
    kinds = {"dec": schemas.DEC, "int": schemas.I, "bool": schemas.B}
    spec = rules.RULES[name]
    return StructType(
        [StructField("symbol", schemas.S), StructField("version", schemas.L)]
        + [StructField(col, kinds[kind]) for _, col, kind in spec.fields]
    )


# (schema, partition columns).  Symbols are no partitions: each would add a file to every load, and a new market to all later ones.
TABLES: dict[str, tuple[StructType, list[str]]] = {
    "trades": (StructType(schemas.WH_TRADES.fields + [StructField("trade_date", schemas.S)]), ["trade_date"]),
    "klines": (schemas.WH_KLINES, []),
    "ticker_24h": (schemas.WH_TICKERS, []),
    "symbols": (schemas.WH_SYMBOLS, []),
    **{RULE_TABLES[n]: (_rule_schema(n), []) for n in rules.RULES},
}

# Id range of each symbol's stored trades of a date; one row per (symbol, trade_date) and load.
TRADE_PARTITIONS = StructType([
    StructField("symbol", StringType()), StructField("trade_date", StringType()),
    StructField("min_id", schemas.L), StructField("max_id", schemas.L),
])

#: What each quote asset's markets traded per day.  Trades are summed per symbol before they meet the assets.
QUOTE_ASSET_VOLUME = """
WITH latest AS (
  SELECT symbol, max_by(quote_asset, version) AS quote_asset FROM symbols GROUP BY symbol
), traded AS (
  SELECT symbol, trade_date, count(*) AS n_trades, sum(quote_qty) AS quote_volume FROM trades GROUP BY symbol, trade_date
)
SELECT CAST(trade_date AS DATE) AS trade_date, quote_asset, count(*) AS n_symbols, sum(n_trades) AS n_trades,
  CAST(sum(quote_volume) AS DECIMAL(38, 10)) AS quote_volume
FROM traded LEFT JOIN latest USING (symbol) GROUP BY 1, 2
"""


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions already present at a re-attached table's location.

    A new table has no folder yet, which leaves nothing to register.
    """
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as exc:
        if "FileNotFoundException" not in str(exc):
            raise


class Warehouse:
    """A warehouse database at ``root`` registered in the session catalog as ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "market_dw"):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.database = database

    # -------------------------------------------------------------- catalog

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> "Warehouse":
        """Create the database and every table if absent; re-attach existing data."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        extra = {"load_log": (LOAD_LOG, []), "trade_partitions": (TRADE_PARTITIONS, [])}
        for table, (schema, parts) in {**TABLES, **extra}.items():
            if self.spark.catalog.tableExists(f"{self.database}.{table}"):
                continue
            part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({schemas.ddl(schema)}) USING parquet{part} "
                f"LOCATION '{self.root}/{table}'"
            )
            if parts:
                recover_partitions(self.spark, self.name(table))
        return self

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def query(self, sql: str, views: dict[str, DataFrame] | None = None, **args) -> DataFrame:
        """Run SQL over the warehouse tables, addressed by name, and any temporary ``views``.

        Values are passed as named parameters (``:name`` in the text), never
        pasted into it.
        """
        for name, df in (views or {}).items():
            df.createOrReplaceTempView(name)
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql, args=args or None)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching the table's column order (partition columns last)."""
        cols = self.table(table).columns
        df.select(*cols).write.insertInto(self.name(table))


def _bases(existing: DataFrame, id_col: str) -> DataFrame:
    return existing.groupBy("symbol").agg(F.max(id_col).alias("base"))


def _skip_loaded(batch: DataFrame, existing: DataFrame, keys: list[str], ordered: str) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing``.

    ``existing`` is cut to rows with ``ordered`` at or above the batch's lowest value, which Parquet statistics
    use, and then to each symbol's own lowest; that keeps the anti-join to the recent tail.
    """
    low = batch.groupBy("symbol").agg(F.min(ordered).alias("_low"))
    floor = low.agg(F.min("_low")).first()[0]
    tail = existing.where(F.col(ordered) >= F.lit(floor)).join(low, "symbol").where(F.col(ordered) >= F.col("_low"))
    return batch.join(tail.select(*keys), keys, "left_anti")


def skip_loaded_trades(wh: Warehouse, batch: DataFrame, raw: DataFrame) -> DataFrame:
    """New trades of ``batch``: keys already stored are skipped, reading only partitions that can hold them.

    The id ranges of the stored partitions tell which of them reach a symbol's lowest id in the raw rows (the same keys as
    the deduplicated batch, without deduplicating twice).  The earliest date among them bounds the scan.  Trades without a time
    are stored in a partition without a date, which is read like any other.
    """
    low = raw.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("id").alias("_low"))
    date = F.coalesce("trade_date", F.lit("")).alias("_date")
    zones = (
        wh.table("trade_partitions").join(low, "symbol").where(F.col("max_id") >= F.col("_low"))
        .select("symbol", "trade_date", date).distinct()
    )
    floor, found = zones.agg(F.min("trade_date"), F.count("*")).first()
    if not found:
        return batch
    recent = F.col("trade_date").isNull() | (F.col("trade_date") >= F.lit(floor))
    tail = wh.table("trades").where(recent).select("symbol", "trade_id", date).join(zones.select("symbol", "_date"), ["symbol", "_date"], "left_semi")
    return batch.join(tail.select("symbol", "trade_id"), ["symbol", "trade_id"], "left_anti")


# Warehouse tables fed by each lake dataset.
FED_BY = {
    "trades": ["trades"],
    "klines": ["klines"],
    "ticker_24h": ["ticker_24h"],
    "symbol_info": ["symbols", *RULE_TABLES.values()],
}


def landed(spark: SparkSession, lake: str | Iterable[str]) -> DataFrame:
    """What has landed in the lake: rows and latest landing time per dataset, symbol and run date."""
    parts = [
        read_lake(spark, lake, t).where(F.col("symbol").isNotNull())
        .groupBy(F.lit(t).alias("dataset"), "symbol", run_date().alias("run_date"))
        .agg(F.count("*").alias("landed_rows"), F.max("ingested_at").alias("last_landed"))
        for t in FED_BY
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def load_warehouse(
    spark: SparkSession,
    lake: str | Iterable[str],
    warehouse: Warehouse,
    upto: _dt.date | str | None = None,
    available: DataFrame | None = None,
    tables: Iterable[str] | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Load every lake row with run date at most ``upto`` (all when None) that is not yet loaded.

    The load log holds, per table, symbol and run date, what had landed when it was loaded.  A date of a symbol is read
    again when more has landed since.  The log only saves work: every append skips keys already
    present, so a load interrupted before the log is written is simply repeated.
    ``tables`` restricts the load to some warehouse tables (rule tables need
    ``symbols`` loaded first).  ``symbols`` (one row per symbol, e.g. the
    latest run's manifest) restricts the load to those symbols.  ``available`` is the result of :func:`landed`, when
    the caller has it.  Returns the warehouse trades table with the published columns.
    """
    wh = warehouse.create()
    upto = upto.isoformat() if isinstance(upto, _dt.date) else upto
    chosen = set(tables) if tables is not None else set(TABLES)
    fed = spark.createDataFrame([(d, t) for d, ts in FED_BY.items() for t in ts if t in chosen], "dataset string, table_name string")
    state = (available if available is not None else landed(spark, lake)).join(F.broadcast(fed), "dataset")
    if upto is not None:
        state = state.where(F.col("run_date") <= upto)
    if symbols is not None:
        state = state.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    log_columns = LOAD_LOG.fieldNames()
    new = state.select(log_columns).join(wh.table("load_log"), log_columns, "left_anti")
    # Stored, so that the log says later exactly what was read now.
    new = stored(new, "pending-loads")
    dates: dict[str, list[str]] = {}
    landed_rows: dict[str, int] = {}
    for row in new.groupBy("table_name", "run_date").agg(F.sum("landed_rows").alias("n")).orderBy("run_date").collect():
        dates.setdefault(row.table_name, []).append(row.run_date)
        landed_rows[row.table_name] = landed_rows.get(row.table_name, 0) + row.n

    def tasks(table: str) -> int:
        """So many that none sorts too many rows, however much is loaded; Spark would merge tasks by their compressed size."""
        return -(-landed_rows[table] // ROWS_PER_TASK)

    def pending(lake_table: str, table: str) -> list[str]:
        return dates.get(table, [])

    def batch(lake_table: str, some_dates: list[str]) -> DataFrame:
        """The lake rows of the symbols and run dates of which something is new."""
        wanted = new.where(F.col("table_name").isin(FED_BY[lake_table])).select(
            "symbol", F.col("run_date").alias("_date")).distinct()
        rows = read_lake(spark, lake, lake_table)
        # The parts of the dates alone let Parquet skip what holds none of them.
        parts = [d.split("-") for d in some_dates]
        if all(len(p) == 3 for p in parts):  # a date with a part missing is shorter
            for name, values in zip(("year", "month", "day"), zip(*parts)):
                rows = rows.where(F.col(name).isin(sorted(set(values))))
        rows = rows.where(run_date().isin(some_dates)).withColumn("_date", run_date())
        return rows.join(wanted, ["symbol", "_date"], "left_semi").drop("_date")

    def load_trades() -> None:
        dates = pending("trades", "trades")
        if not dates:
            return
        raw = batch("trades", dates)
        unseen = skip_loaded_trades(wh, normalize.warehouse_trades(raw, shuffle_first=True), raw)
        added = unseen.withColumn("trade_date", F.date_format("trade_time", "yyyy-MM-dd")).persist()
        # The id ranges go first: a range without rows only widens a later read.
        wh.append("trade_partitions", added.groupBy("symbol", "trade_date").agg(
            F.min("trade_id").alias("min_id"), F.max("trade_id").alias("max_id")).coalesce(1))
        # In order, so that a file holds few dates and file statistics find a symbol.
        place = ["trade_date", "symbol", "trade_id"]
        wh.append("trades", added.repartitionByRange(tasks("trades"), *place).sortWithinPartitions(*place))
        added.unpersist()

    def load_klines() -> None:
        dates = pending("klines", "klines")
        if not dates:
            return
        existing = wh.table("klines")
        # By key before any are compared: copies come from different files, so comparing within each would only sort it all.
        rows = batch("klines", dates).repartition(tasks("klines"), "symbol", "_1")
        typed = normalize.typed_klines(normalize.kline_copies(rows))
        unseen = _skip_loaded(typed, existing, ["symbol", "open_time"], "open_time")
        numbered = normalize.number_within_symbol(
            unseen.repartition(tasks("klines"), "symbol"), ["open_time"], "kline_id", _bases(existing, "kline_id"))
        wh.append("klines", numbered)

    def load_tickers() -> None:
        dates = pending("ticker_24h", "ticker_24h")
        if not dates:
            return
        existing = wh.table("ticker_24h")
        typed = normalize.typed_tickers(normalize.ticker_copies(batch("ticker_24h", dates)))
        unseen = _skip_loaded(typed, existing, ["symbol", "close_time"], "close_time")
        numbered = normalize.number_within_symbol(unseen, ["close_time"], "ticker_id", _bases(existing, "ticker_id"))
        wh.append("ticker_24h", numbered)

    def load_symbols_and_rules() -> None:
        dates = pending("symbol_info", "symbols")
        if dates:
            existing = wh.table("symbols")
            snaps = normalize.snapshot_copies(batch("symbol_info", dates))
            unseen = snaps.join(existing.select("symbol", "run_id"), ["symbol", "run_id"], "left_anti")
            numbered = normalize.number_within_symbol(
                unseen, ["ingested_at", "run_id"], "version", _bases(existing, "version"))
            wh.append("symbols", normalize.symbol_versions(numbered).coalesce(1))

        rule_dates = {table: pending("symbol_info", table) for table in RULE_TABLES.values()}
        wanted = sorted({d for ds in rule_dates.values() for d in ds})
        if not wanted:
            return
        versions = wh.table("symbols").select("symbol", "run_id", "version")
        snaps = normalize.snapshot_copies(batch("symbol_info", wanted))
        versioned = snaps.join(versions, ["symbol", "run_id"]).select(
            "symbol", "version", "filters", run_date().alias("_run_date")
        ).persist()
        def load_rule(name: str, table: str) -> None:
            mine = versioned.where(F.col("_run_date").isin(rule_dates[table]))
            new_rules = rules.rule_table(mine, name).join(
                wh.table(table).select("symbol", "version"), ["symbol", "version"], "left_anti"
            )
            wh.append(table, new_rules.coalesce(1))

        with ThreadPoolExecutor(max_workers=len(RULE_TABLES)) as pool:
            futures = [pool.submit(load_rule, n, t) for n, t in RULE_TABLES.items() if rule_dates[t]]
            for f in futures:
                f.result()
        versioned.unpersist()

    # Independent tables load as concurrent Spark jobs; rule tables follow their versions.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(job) for job in (load_trades, load_klines, load_tickers, load_symbols_and_rules)]:
            f.result()

    if dates:
        wh.append("load_log", new.coalesce(1))
    return warehouse_trades(wh)


def warehouse_trades(wh: Warehouse) -> DataFrame:
    return wh.table("trades").select(*schemas.WH_TRADES.fieldNames())


def backfill_warehouse(spark: SparkSession, lake: str | Iterable[str], warehouse: Warehouse) -> DataFrame:
    """Replay the load run date by run date, ascending; ends equal to one full load."""
    available = landed(spark, lake).persist()
    for row in available.select("run_date").distinct().orderBy("run_date").collect():
        load_warehouse(spark, lake, warehouse, upto=row.run_date, available=available)
    available.unpersist()
    return warehouse_trades(warehouse)


def new_warehouse(spark: SparkSession, root: str | None = None, database: str | None = None) -> Warehouse:
    """A warehouse at ``root``; by default an empty one under the shared checkpoint folder."""
    root = root or scratch_dir(spark, "warehouse")
    database = database or "market_dw_" + root.rstrip("/").rsplit("-", 1)[-1]
    return Warehouse(spark, root, database)
