"""Whether the price model forecasts: each day is predicted by a model fitted on all days before it.

A least-squares fit needs only sums of products of its terms, and those of several days are the sum of each day's.  So every day is read once
for its sums and once to be scored, however many models are fitted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.model import FEATURES, independent_terms

#: Bars whose terms are held at once.
BLOCK = 4096
RESULT = "test_date date, n_train long, n_test long, mean_abs_error double, last_price_error double"


def exponents(features: int, degree: int) -> list[tuple[int, ...]]:
    """The features multiplied in each term, lower degrees first; the first term is constant."""
    return [term for d in range(degree + 1) for term in combinations_with_replacement(range(features), d)]


def terms_of(x: np.ndarray, terms: list[tuple[int, ...]]) -> np.ndarray:
    return np.stack([x[:, list(term)].prod(1) for term in terms], 1)


def _blocks(table: pa.Table) -> Iterator[pa.Table]:
    """A day's bars some at a time, as each bar has over a hundred terms."""
    return (table.slice(k, BLOCK) for k in range(0, len(table), BLOCK))


def _columns(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy().astype(np.float64) for name in names], 1)


def backtest(bars: DataFrame, degree: int = 3, least_days: int = 7) -> DataFrame:
    """One row per day of ``bars`` (one symbol's, with ``window_start``, the model's features and price) that has ``least_days`` earlier days.

    Returns test_date, n_train, n_test, mean_abs_error of the model fitted on all earlier bars, and last_price_error, that of keeping the
    price of the latest earlier bar.  Features that are constant over the training bars are left out.  A day has at most 86,400 bars, so one task
    takes it whole; the driver keeps one matrix of sums and, for each day, the coefficients.
    """
    dated = bars.withColumn("test_date", F.to_date("window_start"))
    days = dated.groupBy("test_date").agg(
        F.count("*").alias("n"), F.max_by("price", "window_start").alias("last"),
        *[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("low", F.min), ("high", F.max), ("mean", F.avg), ("square", lambda c: F.avg(F.col(c) * F.col(c))))],
    ).orderBy("test_date").collect()
    if len(days) <= least_days:
        return bars.sparkSession.createDataFrame([], RESULT)
    # Every model spans the same terms whatever the scale; that of the first training days keeps the sums well conditioned.
    first = days[:least_days]
    weight = np.array([d.n for d in first], float) / sum(d.n for d in first)
    centre = np.array([sum(w * d[f"mean_{c}"] for w, d in zip(weight, first)) for c in FEATURES])
    spread = np.sqrt(np.maximum([sum(w * d[f"square_{c}"] for w, d in zip(weight, first)) for c in FEATURES] - centre**2, 0))
    spread[spread <= 1e-9 * (1 + np.abs(centre))] = 1.0
    terms = exponents(len(FEATURES), degree)

    def sums(table: pa.Table) -> pa.Table:
        total = 0.0
        for block in _blocks(table):
            x = np.column_stack([terms_of((_columns(block, FEATURES) - centre) / spread, terms), block["price"].to_numpy()])
            total = total + x.T @ x
        return pa.table({"test_date": table["test_date"][:1], "sums": [total.tobytes()]})

    each_day = dated.groupBy("test_date").applyInArrow(sums, "test_date date, sums binary").orderBy("test_date")
    total, seen, models = np.zeros((len(terms) + 1, len(terms) + 1)), [], {}
    for day, row in zip(days, each_day.toLocalIterator()):
        if len(seen) >= least_days:
            varies = {k for k, c in enumerate(FEATURES) if min(d[f"low_{c}"] for d in seen) < max(d[f"high_{c}"] for d in seen)}
            able = np.array([k for k, term in enumerate(terms) if varies.issuperset(term)])
            kept = able[[0, *(k + 1 for k in independent_terms(total[np.ix_(able, able)]))]]
            size = np.sqrt(total[kept, kept])
            solved = np.linalg.solve(total[np.ix_(kept, kept)] / np.outer(size, size), total[kept, -1] / size) / size
            models[day.test_date] = kept, solved, seen[-1]["last"], sum(d.n for d in seen)
        total += np.frombuffer(row.sums).reshape(total.shape)
        seen.append(day)
    held = bars.sparkSession.sparkContext.broadcast(models)

    def score(table: pa.Table) -> pa.Table:
        date: _dt.date = table["test_date"][0].as_py()
        kept, solved, last, n_train = held.value[date]
        price = table["price"].to_numpy()
        predicted = np.concatenate([terms_of((_columns(b, FEATURES) - centre) / spread, [terms[k] for k in kept]) @ solved for b in _blocks(table)])
        return pa.table({"test_date": pa.array([date], pa.date32()), "n_train": [n_train], "n_test": [len(price)],
                         "mean_abs_error": [float(np.abs(price - predicted).mean())], "last_price_error": [float(np.abs(price - last).mean())]})

    tested = dated.where(F.col("test_date") >= F.lit(min(models)))
    return tested.groupBy("test_date").applyInArrow(score, RESULT)
