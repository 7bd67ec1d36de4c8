"""Jobs without an exact SQL answer, checked against brute-force computations."""

from __future__ import annotations

import json
import math

from tests.compare import duck
from tests.conftest import data_dir
from tickvault import jobs
from tickvault.functions.sql import TYPED_TRADES
from tickvault.streaming import jobs as stream_jobs
from tickvault.streaming import streams_sql


def test_approx_quantiles_within_rank_error(spark):
    sf = data_dir("sf0.01")
    _, rows = duck(sf, f"""WITH {TYPED_TRADES}
        SELECT symbol, trade_time::DATE AS d, list_sort(list(price)) AS prices
        FROM typed_trades WHERE price IS NOT NULL GROUP BY 1, 2""")
    exact = {(s, d): p for s, d, p in rows}
    got = jobs.approx_price_quantiles(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[(r.symbol, r.trade_date)]
        n = len(prices)
        assert r.n_trades == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.symbol, r.trade_date, q)


def test_list_sink_payloads_are_the_features(spark):
    sf = data_dir("sf0.01")
    cols, feats = duck(sf, streams_sql.STREAM_FEATURES)
    expected = {(f[0], f[1]): dict(zip(cols[2:], f[2:])) for f in feats}
    got = stream_jobs.stream_list_sink(spark, sf).collect()
    assert len(got) == len(expected)
    for r in got:
        payload = json.loads(r.payload)
        want = expected[(r.topic_partition, r.topic_offset)]
        assert set(payload) == set(want)
        for k, v in want.items():
            assert payload[k] == v if not isinstance(v, float) else math.isclose(payload[k], v, rel_tol=1e-15)
