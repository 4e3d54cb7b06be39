"""Plan properties and report laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainsift.plans import jobs
from chainsift.plans import reports as R
from chainsift.plans import views as V
from chainsift.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_per_destination_sums_to_per_wallet_with_unique_labels(spark, root):
    slim = jobs._by_hash(spark, root, "from_address", "to_address", "timestamp")
    cur = V.current_period(slim)
    labels = jobs._labels(spark, root).dropDuplicates(["address"])
    per_dest = R.tx_per_destination(cur, labels).agg(F.sum("total_tx")).first()[0]
    assert per_dest == R.tx_per_wallet(cur).first()["total_tx"]


@pytest.mark.parametrize("name", ["daily_activity", "tx_per_destination", "failure_rate_by_contract",
                                  "net_value_per_wallet", "method_calls_by_contract",
                                  "token_transfer_volume", "chain_continuity",
                                  "rolling_30d_active_wallets"])
def test_no_python_in_analytic_plans(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_labels_are_broadcast(spark, root):
    slim = jobs._by_hash(spark, root, "from_address", "to_address", "timestamp")
    report = R.tx_per_destination(V.current_period(slim), jobs._labels(spark, root))
    assert "BroadcastHashJoin" in _plan(report)


def test_date_filter_reaches_the_scan(spark, root):
    plan = _plan(jobs.scan_date_partition(spark, root))
    assert "PushedFilters: [IsNotNull(block_date), EqualTo(block_date,2024-01-15)]" in plan


def test_slim_reports_do_not_read_payloads(spark, root):
    plan = _plan(jobs.daily_activity(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = [c.strip() for c in scan.split("[", 1)[1].split("]", 1)[0].split(",")]
    read = {c.split("#")[0] for c in columns}
    assert "data" not in read and "signature" not in read and "from_address" in read


def test_stored_periods_prune_by_transaction_date(spark, root, tmp_path):
    raw = read_table(spark, root, "chain_txs")
    V.refresh_views(spark, raw, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "reduced_trans"))
    period = V.current_period(stored.where(F.col("tx_date") >= F.lit("2024-01-31").cast("date")))
    assert "PartitionFilters: [isnotnull(tx_date" in _plan(period)


def test_load_label_table_keeps_values(spark, tmp_path):
    # Made-up labels with padding, a repeat and a NULL name.
    csv = tmp_path / "labels.csv"
    csv.write_text("address,exchange\nhxA, padded \nhxA,dup\nhxB,\n")
    got = R.load_label_table(spark, str(csv), "exchange_wallets", str(tmp_path / "t")).collect()
    assert sorted((r.address, r.exchange) for r in got) == sorted(
        [("hxA", " padded "), ("hxA", "dup"), ("hxB", None)])
