"""The polynomial price model: features, a reproducible split and the fit.

Bars are per-second aggregates of one symbol's trades.  The model regresses the
mean price on every monomial up to ``degree`` of the calendar parts and the
summed quantity.  Features that are constant over the training bars are
dropped, and the rest are centred and scaled before the polynomial expansion:
this spans the same polynomial space, so the least-squares predictions are
unchanged, but keeps the normal equations well conditioned.

Calendar parts take few distinct values in one run's bars (two days, say), so
some monomials are exact linear combinations of others (``day^2`` of a
two-valued day).  The normal equations are then singular and Spark's solver
would fall back to an iterative, approximate one.  Instead the Gram matrix of
the expanded features is aggregated on the executors (a p x p summary, p the
number of monomials), a linearly independent subset of monomials is chosen from
it in degree order, and only those enter the exact normal-equation solve.  The
fitted values are the same as for any least-squares solution over all
monomials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["year", "month", "day", "hour", "minute", "second", "qty"]
BAR_COLUMNS = ["window_start", "year", "month", "day", "hour", "minute", "second", "qty", "price"]


def split_buckets(bars: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``bucket`` in 0..99 from the bar's second, independent of partitioning.

    bucket = first 8 hex digits of md5("<seed>:<epoch seconds>") as an unsigned
    integer, modulo 100.
    """
    key = F.concat(F.lit(f"{seed}:"), F.unix_seconds("window_start").cast("string"))
    word = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return bars.withColumn("bucket", (word % 100).cast("int"))


def assign_split(bars: DataFrame, train_rate: float, seed: int = 42) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' when bucket < 100 * rate, else 'test')."""
    b = split_buckets(bars, seed) if "bucket" not in bars.columns else bars
    return b.withColumn("split", F.when(F.col("bucket") < F.lit(100 * train_rate), "train").otherwise("test"))


def varying_features(train: DataFrame, features: list[str] = FEATURES) -> list[str]:
    """Features that take more than one value over the training bars (one small aggregate)."""
    row = train.agg(*[F.count_distinct(c).alias(c) for c in features]).first()
    return [c for c in features if row is not None and row[c] > 1]


def expansion(features: list[str], degree: int) -> Pipeline:
    """Assemble, centre and scale, and expand to all monomials up to ``degree``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="scaled_features", withMean=True, withStd=True),
        PolynomialExpansion(inputCol="scaled_features", outputCol="all_terms", degree=degree),
    ])


def gram_matrix(expanded: DataFrame, column: str = "all_terms") -> np.ndarray:
    """X'X of [1, terms], summed block by block on the executors; only the p x p result reaches the driver."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                terms = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                block = np.column_stack([np.ones(len(terms)), terms])
                total = block.T @ block + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["i", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r) for r in table["sums"].to_pylist())
        return pa.table({"i": table["i"][:1], "sums": [total.tobytes()]})

    # Each row of the matrix is added up in a task of its own.
    parts = expanded.select(vector_to_array(column).alias("terms")).mapInArrow(sums, "i int, sums binary")
    rows = sorted(parts.groupBy("i").applyInArrow(add, "i int, sums binary").collect())
    return np.stack([np.frombuffer(r.sums) for r in rows])


def independent_terms(gram: np.ndarray, tolerance: float = 1e-9) -> list[int]:
    """Indices (into the term vector) of a linearly independent set of terms, lower degrees first.

    One pass of elimination over the Gram matrix: a term is kept when the part of it not
    explained by the terms kept so far (its Schur complement) is more than
    ``tolerance`` of its own squared norm.  Index 0 of ``gram`` is the intercept.
    """
    rest, kept = gram.astype(float), []
    for j in range(len(gram)):
        if j == 0 or rest[j, j] > tolerance * gram[j, j] > 0:
            kept.append(j)
            rest = rest - np.outer(rest[:, j], rest[j]) / rest[j, j]
    return [k - 1 for k in kept[1:]]


def fit_price_model(train: DataFrame, degree: int) -> PipelineModel | None:
    """Exact least squares on the training bars; None when no feature varies or there is no bar."""
    feats = varying_features(train)
    if not feats:
        return None
    expand = expansion(feats, degree).fit(train)
    expanded = expand.transform(train).persist()
    terms = independent_terms(gram_matrix(expanded))
    sliced = VectorSlicer(inputCol="all_terms", outputCol="features", indices=terms)
    regression = LinearRegression(featuresCol="features", labelCol="price", predictionCol="prediction",
                                  regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
                                  standardization=False)
    fitted = regression.fit(sliced.transform(expanded))
    expanded.unpersist()
    return PipelineModel(stages=[*expand.stages, sliced, fitted])


def predict(model: PipelineModel | None, bars: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Bars with ``prediction``; without a model every bar gets the training mean."""
    if model is None:
        mean = train.agg(F.avg("price")).first()[0] if train is not None else None
        return bars.withColumn("prediction", F.lit(mean).cast("double"))
    return model.transform(bars).drop("raw_features", "scaled_features", "all_terms", "features")


def total_absolute_error(scored: DataFrame) -> F.Column:
    """Sum, not mean, of |price - prediction|."""
    return F.coalesce(F.sum(F.abs(F.col("price") - F.col("prediction"))), F.lit(0.0))
