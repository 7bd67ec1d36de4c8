"""The price model predicts what least squares over the same monomials predicts, before and after reloading."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickvault.operators import model
from tickvault.plans import training


def _monomials(x: np.ndarray, degree: int) -> np.ndarray:
    cols = [np.ones(len(x))]
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(x.shape[1]), d):
            cols.append(np.prod(x[:, combo], axis=1))
    return np.column_stack(cols)


def test_predictions_match_least_squares(spark, tmp_path):
    sf = data_dir("sf0.01")
    bars = training.training_bars(spark, sf, "KVRUSDV", "2025-05-14")
    split = model.assign_split(bars, 0.9).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    feats = [c for c in model.FEATURES if train[c].nunique() > 1]
    mu, sd = train[feats].mean(), train[feats].std()

    def z(df):
        return ((df[feats] - mu) / sd).to_numpy(dtype=float)

    coef, *_ = np.linalg.lstsq(_monomials(z(train), 3), train.price.to_numpy(), rcond=None)
    expected = dict(zip(test.window_start, _monomials(z(test), 3) @ coef))

    got = training.train_from_lake(spark, sf, model_path=str(tmp_path / "m")).toPandas()
    assert len(got) == len(test) > 0
    scale = float(np.abs(train.price).max())
    for ws, pred in zip(got.window_start, got.prediction):
        assert abs(pred - expected[ws]) <= 1e-6 * scale

    reloaded = training.TrainedModel.load(spark, str(tmp_path / "m"))
    again = reloaded.score(spark.createDataFrame(test[model.BAR_COLUMNS])).select("window_start", "prediction")
    assert np.allclose(sorted(r.prediction for r in again.collect()), sorted(got.prediction), rtol=1e-12)


def test_model_error_is_a_sum_and_grid_is_ranked(spark):
    sf = data_dir("sf0.01")
    err = training.model_error(spark, sf).collect()[0]
    scored = training.train_from_lake(spark, sf)
    total = scored.agg(F.sum(F.abs(F.col("price") - F.col("prediction")))).collect()[0][0]
    assert err.n_test == scored.count() and abs(err.total_abs_error - total) <= 1e-6 * max(total, 1.0)
    grid = training.model_grid(spark, sf).orderBy("rank").collect()
    assert len(grid) == 9 and [g["rank"] for g in grid] == list(range(1, 10))
    errors = [g.mean_abs_error for g in grid if g.mean_abs_error is not None]
    assert errors == sorted(errors)
