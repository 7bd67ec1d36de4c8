"""Training the price model from the lake and evaluating it.

One symbol and one run date of trades become per-second bars, which are split
by a hash of the bar's second (the same bar always lands in the same part,
whatever the data layout), fitted and scored.  The fitted pipeline is saved with
its symbol, grain and features so the stream scorer builds matching bars.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tickvault import config
from tickvault.functions.time import calendar_parts
from tickvault.operators import market, model, normalize
from tickvault.session import prepare, scratch_dir
from tickvault.sources.lake import scan_lake_day

def training_bars(
    spark: SparkSession, lake: str | Iterable[str], symbol: str, run_date: _dt.date | str
) -> DataFrame:
    """Per-second bars of one symbol's trades landed on one run date (one copy per id)."""
    raw = scan_lake_day(prepare(spark), lake, "trades", symbol, run_date)
    bars = market.second_bars(normalize.warehouse_trades(raw))
    return bars.select(*model.BAR_COLUMNS)


def training_trades(
    spark: SparkSession, lake: str | Iterable[str], symbol: str, run_date: _dt.date | str
) -> DataFrame:
    """Like :func:`training_bars`, but each trade is a row, with its own quantity and price."""
    trades = market.priced(normalize.warehouse_trades(scan_lake_day(prepare(spark), lake, "trades", symbol, run_date)))
    return trades.where(F.col("trade_time").isNotNull()).select(
        F.date_trunc("second", "trade_time").alias("window_start"), *calendar_parts("trade_time"),
        F.col("qty").cast(DoubleType()).alias("qty"), F.col("price").cast(DoubleType()).alias("price"))


#: What one training row stands for.
GRAINS = {"second": training_bars, "trade": training_trades}


class TrainedModel:
    """A fitted price model with what the scorer needs to build matching bars."""

    def __init__(self, pipeline: PipelineModel | None, symbol: str, grain: str, train_mean: float | None):
        self.pipeline = pipeline
        self.symbol = symbol
        self.grain = grain
        self.train_mean = train_mean

    def score(self, bars: DataFrame) -> DataFrame:
        if self.pipeline is None:
            return bars.withColumn("prediction", F.lit(self.train_mean).cast(DoubleType()))
        return model.predict(self.pipeline, bars)

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace any model at ``path``: the pipeline plus a one-row description."""
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = spark.createDataFrame(
            [(self.symbol, self.grain, self.pipeline is not None, self.train_mean)],
            "symbol string, grain string, fitted boolean, train_mean double",
        )
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        meta = spark.read.schema("symbol string, grain string, fitted boolean, train_mean double").json(
            f"{path}/description"
        ).first()
        pipeline = PipelineModel.load(f"{path}/pipeline") if meta.fitted else None
        return cls(pipeline, meta.symbol, meta.grain, meta.train_mean)


def fit(bars: DataFrame, degree: int, train_rate: float, seed: int, symbol: str, grain: str = "second") -> tuple[TrainedModel, DataFrame]:
    """Fit on the training part; return the model and all bars with ``split``."""
    split = model.assign_split(bars, train_rate, seed)
    train = split.where(F.col("split") == "train")
    pipeline = model.fit_price_model(train, degree)
    mean = None if pipeline is not None else train.agg(F.avg("price")).first()[0]
    return TrainedModel(pipeline, symbol, grain, mean), split


def train_and_save(
    spark: SparkSession,
    lake: str | Iterable[str],
    path: str,
    symbol: str = config.DEFAULT_SYMBOL,
    run_date: _dt.date | str = config.DEFAULT_TRAIN_DATE,
    degree: int = config.MODEL_DEGREE,
    train_rate: float = config.MODEL_TRAIN_RATE,
    seed: int = config.MODEL_SEED,
    grain: str = "second",
) -> TrainedModel:
    """Fit on one symbol's rows of one run date and save the model (replacing any earlier one) at ``path``.

    A row is a second or, with ``grain="trade"``, a trade.
    """
    bars = GRAINS[grain](prepare(spark), lake, symbol, run_date).persist()
    trained, _ = fit(bars, degree, train_rate, seed, symbol, grain)
    trained.save(spark, path)
    bars.unpersist()
    return trained


def train_from_lake(
    spark: SparkSession,
    lake: str | Iterable[str],
    symbol: str = config.DEFAULT_SYMBOL,
    run_date: _dt.date | str = config.DEFAULT_TRAIN_DATE,
    degree: int = config.MODEL_DEGREE,
    train_rate: float = config.MODEL_TRAIN_RATE,
    seed: int = config.MODEL_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Train, save and reload the model, and return the held-out bars with predictions.

    The total absolute error over these rows is :func:`model_error`.
    """
    spark = prepare(spark)
    bars = training_bars(spark, lake, symbol, run_date).persist()
    trained, split = fit(bars, degree, train_rate, seed, symbol)
    path = model_path or scratch_dir(spark, "price-model")
    trained.save(spark, path)
    reloaded = TrainedModel.load(spark, path)
    test = split.where(F.col("split") == "test").select(*model.BAR_COLUMNS)
    scored = reloaded.score(test).select(*model.BAR_COLUMNS, F.col("prediction").cast(DoubleType()))
    # The hold-out report is kept next to the model: bars in each part and the total absolute error.
    is_test = F.col("split") == "test"
    reloaded.score(split).agg(
        F.lit(symbol).alias("symbol"),
        F.count(F.when(~is_test, 1)).alias("n_train"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.coalesce(F.sum(F.when(is_test, F.abs(F.col("price") - F.col("prediction")))), F.lit(0.0)).alias(
            "total_abs_error"),
    ).coalesce(1).write.mode("overwrite").json(f"{path}/evaluation")
    return scored


def split_train_test(
    spark: SparkSession,
    lake: str | Iterable[str],
    symbol: str = config.DEFAULT_SYMBOL,
    run_date: _dt.date | str = config.DEFAULT_TRAIN_DATE,
    train_rate: float = config.MODEL_TRAIN_RATE,
    seed: int = config.MODEL_SEED,
) -> DataFrame:
    """The bucket and part of every training bar."""
    bars = training_bars(spark, lake, symbol, run_date)
    return model.assign_split(bars, train_rate, seed).select("window_start", "bucket", "split")


def model_error(
    spark: SparkSession,
    lake: str | Iterable[str],
    symbol: str = config.DEFAULT_SYMBOL,
    run_date: _dt.date | str = config.DEFAULT_TRAIN_DATE,
    degree: int = config.MODEL_DEGREE,
    train_rate: float = config.MODEL_TRAIN_RATE,
    seed: int = config.MODEL_SEED,
) -> DataFrame:
    """One row: bars in each part and the total absolute error on the test part."""
    spark = prepare(spark)
    bars = training_bars(spark, lake, symbol, run_date).persist()
    trained, split = fit(bars, degree, train_rate, seed, symbol)
    scored = trained.score(split)
    return scored.agg(
        F.count(F.when(F.col("split") == "train", 1)).cast(LongType()).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).cast(LongType()).alias("n_test"),
        F.coalesce(
            F.sum(F.when(F.col("split") == "test", F.abs(F.col("price") - F.col("prediction")))), F.lit(0.0)
        ).alias("total_abs_error"),
    ).select(F.lit(symbol).alias("symbol"), "n_train", "n_test", "total_abs_error")


def model_grid(
    spark: SparkSession,
    lake: str | Iterable[str],
    symbol: str = config.DEFAULT_SYMBOL,
    run_date: _dt.date | str = config.DEFAULT_TRAIN_DATE,
    degrees: Iterable[int] = config.GRID_DEGREES,
    train_rates: Iterable[float] = config.GRID_TRAIN_RATES,
    seed: int = config.MODEL_SEED,
) -> DataFrame:
    """Mean hold-out error for each (degree, train rate) pair on the same cached bars, ranked."""
    spark = prepare(spark)
    bars = model.split_buckets(training_bars(spark, lake, symbol, run_date), seed).persist()

    def evaluate(degree: int, rate: float) -> tuple:
        trained, split = fit(bars, degree, rate, seed, symbol)
        r = trained.score(split).agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
            F.avg(F.when(F.col("split") == "test", F.abs(F.col("price") - F.col("prediction")))).alias("mae"),
        ).first()
        return int(degree), float(rate), int(r.n_train), int(r.n_test), r.mae

    # The nine fits share the cached bars and are independent: they run as concurrent Spark jobs.
    pairs = [(d, r) for d in degrees for r in train_rates]
    with ThreadPoolExecutor(max_workers=min(4, len(pairs))) as pool:
        rows = list(pool.map(lambda p: evaluate(*p), pairs))
    bars.unpersist()
    schema = StructType([
        StructField("degree", IntegerType()), StructField("train_rate", DoubleType()),
        StructField("n_train", LongType()), StructField("n_test", LongType()),
        StructField("mean_abs_error", DoubleType()),
    ])
    grid = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.col("mean_abs_error").asc_nulls_last(), "degree", "train_rate")
    return grid.withColumn("rank", F.row_number().over(w).cast(IntegerType()))
