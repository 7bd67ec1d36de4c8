"""Every test day of the backtest against a fresh least-squares fit on all earlier bars."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa

from tests.conftest import data_dir
from tickvault import jobs
from tickvault.operators.backtest import BLOCK, _blocks, backtest, exponents, terms_of
from tickvault.operators.model import FEATURES


def test_each_day_equals_a_fresh_fit(spark):
    sf = data_dir("sf0.01")
    bars = sorted(jobs.second_bars(spark, sf).where("symbol = 'KVRUSDV'").collect(), key=lambda r: r.window_start)
    x, price = np.array([[r[c] for c in FEATURES] for r in bars], float), np.array([r.price for r in bars])
    dates = np.array([r.window_start.date() for r in bars])
    rows = {r.test_date: r for r in jobs.backtest_model(spark, sf).collect()}
    assert sorted(rows) == sorted(set(dates))[7:]
    for date, r in rows.items():
        train, test = dates < date, dates == date
        varying = [k for k in range(len(FEATURES)) if np.ptp(x[train][:, k]) > 0]
        z = (x[:, varying] - x[train][:, varying].mean(0)) / x[train][:, varying].std(0)
        terms = terms_of(z, exponents(len(varying), 3))
        solved = np.linalg.lstsq(terms[train], price[train], rcond=1e-12)[0]
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        assert np.isclose(r.mean_abs_error, np.abs(price[test] - terms[test] @ solved).mean(), rtol=1e-6)
        assert np.isclose(r.last_price_error, np.abs(price[test] - price[train][-1]).mean(), rtol=1e-12)


def test_too_few_days(spark):
    bar = (dt.datetime(2025, 5, 1), 2025, 5, 1, 0, 0, 0, 1.0, 2.0)
    schema = "window_start timestamp, " + ", ".join(f"{c} int" for c in FEATURES[:-1]) + ", qty double, price double"
    assert backtest(spark.createDataFrame([bar], schema)).collect() == []


def test_a_full_day_is_taken_in_small_blocks():
    day = pa.table({"second": range(86_400)})
    blocks = list(_blocks(day))
    assert max(map(len, blocks)) <= BLOCK <= 4096 and pa.concat_tables(blocks) == day
