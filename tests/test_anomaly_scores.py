"""Anomaly scores of made-up wallets, with values worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from statistics import mean

import pytest

from chainsift.operators.graph import pagerank
from chainsift.operators.models import wallet_anomaly_scores


def _low_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_scores(spark):
    counts = {f"hx{i}": n for i, n in enumerate([1, 2, 3, 4, 9])}
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Four wallets only call one contract; the fifth also sends a message.
    rows = [(w, "cxA", 10, day, "message" if (w, k) == ("hx4", 0) else "call")
            for w, n in counts.items() for k in range(n)]
    frame = spark.createDataFrame(rows, "from_address string, to_address string, value long, "
                                        "timestamp timestamp, data_type string")
    got = {r["address"]: r["score"] for r in wallet_anomaly_scores(frame).collect()}

    def z(values):
        off = [abs(v - _low_median(values)) for v in values]
        scale = 1.4826 * _low_median(off) or 1.2533 * mean(off) or 1.0
        return [o / scale for o in off]

    tx, calls = z(list(counts.values())), z([1, 1, 1, 1, 8 / 9])
    want = {w: math.sqrt((a * a + b * b) / 5) for w, a, b in zip(counts, tx, calls)}
    assert got == pytest.approx(want)
    assert max(got, key=got.get) == "hx4" and got["hx4"] < 10


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "b", 3)],
                                  "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_rounds=5)
