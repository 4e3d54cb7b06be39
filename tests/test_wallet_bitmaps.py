"""Distinct wallets from daily bitmaps against sets of addresses."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainsift.operators import wallet_bitmaps as WB
from chainsift.plans import jobs

WINDOWS = {"wallets_1d": 1, "wallets_7d": 7, "wallets_30d": 30}


def _expected(pairs, start, end, windows):
    by_day = {}
    for wallet, day in pairs:
        by_day.setdefault(day, set()).add(wallet)
    days = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
    return [(d, *[len(set().union(*[by_day.get(d - dt.timedelta(n), ()) for n in range(w)]))
                  for w in windows.values()]) for d in days]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_equal_sets_of_wallets(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    txs = jobs._by_hash(spark, root, "from_address", "timestamp").collect()
    pairs = {(r[0], r[1].date()) for r in txs if r[0] and r[0].startswith("hx") and r[1]}
    want = _expected(pairs, dt.date(2023, 12, 1), dt.date(2024, 3, 1), WINDOWS)
    assert sorted(map(tuple, jobs.active_wallets_by_window(spark, root).collect())) == want


def test_days_added_later_merge_with_stored_ones(spark, tmp_path):
    # Made-up wallets: more than one piece holds, a day without any, and a gap.
    txs = spark.range(100_000).select(
        F.concat(F.lit("hx"), F.col("id") % 40_000).alias("from_address"),
        F.timestamp_seconds(F.lit(1704067200) + F.expr("id DIV 10000 * 2") * 86400).alias("timestamp"))
    days = WB.wallet_days(txs)
    pairs = [tuple(r) for r in days.collect()]
    cut = dt.date(2024, 1, 6)
    early, late = days.where(F.col("day") < cut), days.where(F.col("day") >= cut)
    WB.number_wallets(early).write.parquet(str(tmp_path / "numbers"))
    known = spark.read.parquet(str(tmp_path / "numbers"))
    highest = known.agg(F.max("number")).first()[0]
    WB.number_wallets(late.join(known, "wallet", "left_anti"), highest).write.parquet(str(tmp_path / "more"))
    numbers = known.unionByName(spark.read.parquet(str(tmp_path / "more")))
    bitmaps = WB.daily_bitmaps(early, known).unionByName(WB.daily_bitmaps(late, numbers))
    start, end, windows = dt.date(2023, 12, 30), dt.date(2024, 1, 25), {"three": 3, "nine": 9}
    got = WB.active_wallets(bitmaps, start, end, windows).collect()
    assert sorted(map(tuple, got)) == _expected(pairs, start, end, windows)


def test_no_transactions(spark):
    none = spark.createDataFrame([], "from_address string, timestamp timestamp")
    days = WB.wallet_days(none)
    got = WB.active_wallets(WB.daily_bitmaps(days, WB.number_wallets(days)), "2024-01-01", "2024-01-02", WINDOWS)
    assert sorted(map(tuple, got.collect())) == [(dt.date(2024, 1, 1), 0, 0, 0), (dt.date(2024, 1, 2), 0, 0, 0)]
