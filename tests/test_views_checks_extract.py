"""Stored views, required-field checks and extraction with failover."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainsift.operators import checks as K
from chainsift.plans import views as V
from chainsift.operators.blocks import export_ranges
from chainsift.plans.export import backfill, export_blocks_and_transactions, read_exported_transactions
from chainsift.schemas import BLOCK_RAW, LOG_RAW, RECEIPT_RAW, TX_RAW
from chainsift.sources import extract as XT
from chainsift.sources.export_files import read_export_log
from chainsift.sources.tables import read_table
from tests.compare import normalise


def test_refresh_views_laws(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "chain_txs")
    counts = {r.view: r.row_count for r in
              V.refresh_views(spark, raw, str(tmp_path), "2024-03-01").collect()}
    reduced = V.read_view(spark, str(tmp_path), "reduced_trans")
    cur = V.read_view(spark, str(tmp_path), "current_period")
    prev = V.read_view(spark, str(tmp_path), "previous_period")
    assert counts == {"reduced_trans": reduced.count(), "current_period": cur.count(),
                      "previous_period": prev.count()}
    assert normalise(reduced.collect()) == normalise(V.reduced_transactions(raw).collect())
    assert normalise(cur.collect()) == normalise(V.current_period(reduced, "2024-03-01")
                                                 .collect())
    assert cur.join(prev, cur.columns, "inner").count() == 0
    assert cur.exceptAll(reduced).count() == 0 and prev.exceptAll(reduced).count() == 0


def test_missing_required_fields_on_built_rows(spark):
    d = dt.date(2024, 1, 1)
    blocks = spark.createDataFrame([(1, None, "p", "m", None, "v", "x", "s", "n", d),
                                    (2, "h", "p", "m", 5, "v", "x", "s", "n", d)], BLOCK_RAW)
    txs = spark.createDataFrame([("0x3", "a", "b", "1", "", "", "", "", None, None, "bh", 1, "",
                                  "", "", "", d)], TX_RAW)
    receipts = spark.createDataFrame([], RECEIPT_RAW)
    logs = spark.createDataFrame([(None, "t", 0, "b", None, "a", "[]", "[]", d)], LOG_RAW)
    got = K.missing_required_fields({"chain_blocks": blocks, "chain_txs": txs,
                                     "tx_receipts": receipts, "event_logs": logs}).collect()
    assert sorted((r.table_name, r.missing) for r in got) == [
        ("chain_blocks", ["hash", "timestamp"]), ("chain_txs", ["hash", "transaction_index"]),
        ("event_logs", ["log_index", "block_number"])]


# A made-up node: answers block numbers with an empty block of that height.
def fetch_empty_blocks(provider, numbers):
    if provider != "good":
        raise ConnectionError(f"{provider} down")
    return [{"number": n, "hash": f"h{n}", "parent_hash": f"h{n - 1}",
             "merkle_root_hash": "m", "timestamp": 1700000000 + n, "version": "2.0",
             "peer_id": "hxp", "signature": "s", "next_leader": "hxq",
             "transactions": [{"version": "0x3", "from_address": "hxa", "to_address": "cxb",
                               "value": "1", "step_limit": "", "timestamp": "0x1", "nid": "1",
                               "nonce": "", "hash": f"t{n}", "transaction_index": None,
                               "fee": "", "signature": "", "data_type": "call", "data": "{}"}]}
            for n in numbers]


def test_extraction_fails_over_and_splits(spark, tmp_path):
    ranges = spark.createDataFrame([(dt.date(2024, 1, 1), 10, 14), (dt.date(2024, 1, 2), 15, 16)],
                                   "block_day date, start_block bigint, end_block bigint")
    paths = export_blocks_and_transactions(spark, ranges, fetch_empty_blocks, ["bad", "good"],
                                           str(tmp_path / "export"), str(tmp_path / "work"),
                                           workers=3, batch_size=2)
    txs = read_exported_transactions(spark, paths["transactions"])
    got = sorted((r.hash, r.block_number, r.transaction_index, str(r.block_date))
                 for r in txs.collect())
    assert got == [(f"t{n}", n, 0, "2024-01-01" if n <= 14 else "2024-01-02")
                   for n in range(10, 17)]


def fetch_nothing(provider, keys):
    return []


def fetch_receipts_without_logs(provider, hashes):
    """Made-up receipts of transactions that emitted no event."""
    return [{"transaction_hash": h, "transaction_index": 0, "block_number": int(h[1:]), "logs": []} for h in hashes]


@pytest.mark.parametrize("fetch_blocks, fetch_receipts, want", [
    (fetch_nothing, fetch_nothing, {("blocks", 0), ("transactions", 0)}),
    (fetch_empty_blocks, fetch_receipts_without_logs,
     {("blocks", 5), ("transactions", 5), ("receipts", 5), ("logs", 0)}),
], ids=["no blocks", "no events"])
def test_backfill_of_a_day_without_rows(spark, tmp_path, fetch_blocks, fetch_receipts, want):
    day = dt.date(2024, 1, 1)
    ranges = spark.createDataFrame([(day, 10, 14)], "block_day date, start_block bigint, end_block bigint")
    backfill(spark, ranges, day, day, fetch_blocks, ["good"], fetch_receipts, ["good"], str(tmp_path / "export"),
             str(tmp_path / "table"), str(tmp_path / "work"), workers=2)
    log = read_export_log(spark, str(tmp_path / "export")).collect()
    assert {(r.table_name, r.row_count) for r in log} == want
    assert {r.block_date for r in log} == {day}


def test_ranges_to_export_leave_out_holes(spark):
    """Made-up chain with one block a million million heights above the others."""
    noon = 1704110400  # 2024-01-01
    blocks = spark.createDataFrame(
        [(99_990, noon), (100_020, noon + 60), (10 ** 12, noon + 120), (100_021, noon + 86_400)],
        "number long, timestamp long")
    got = [(str(r[0]), r[1], r[2]) for r in export_ranges(blocks).collect()]
    assert sorted(got) == [("2024-01-01", 99_990, 99_999), ("2024-01-01", 100_000, 199_999),
                           ("2024-01-01", 10 ** 12, 10 ** 12), ("2024-01-02", 100_021, 100_021)]


def test_a_range_of_several_days_is_listed_once(spark):
    ranges = spark.createDataFrame([(dt.date(2024, 1, d), 10, 12) for d in (3, 2, 4)] + [(dt.date(2024, 1, 5), 12, 13)],
                                   "block_day date, start_block bigint, end_block bigint")
    got = sorted((str(r.block_date), r.number) for r in XT.block_numbers(ranges).collect())
    assert got == [("2024-01-02", n) for n in (10, 11, 12)] + [("2024-01-05", n) for n in (12, 13)]


def test_extraction_raises_last_error_when_all_fail(spark):
    ranges = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 2)],
                                   "block_day date, start_block bigint, end_block bigint")
    nested = XT.extract_blocks(XT.block_numbers(ranges), fetch_empty_blocks, ["a", "b"], 1, 2)
    with pytest.raises(Exception, match="b down"):
        nested.collect()


def test_with_failover_order():
    calls = []

    def call(uri):
        calls.append(uri)
        if uri == "first":
            raise RuntimeError("first failed")
        return uri

    assert XT.with_failover(["first", "second", "third"], call) == "second"
    assert calls == ["first", "second"]
    with pytest.raises(ValueError):
        XT.with_failover([], call)


def test_split_blocks_keeps_given_index(spark):
    row = fetch_empty_blocks("good", [7])[0]
    row["transactions"][0]["transaction_index"] = 3
    nested = spark.createDataFrame([row], XT.BLOCK_RESPONSE)
    _, txs = XT.split_blocks(nested, F.lit(dt.date(2024, 1, 1)))
    assert [r.transaction_index for r in txs.collect()] == [3]


def test_export_log_tells_empty_days_from_missing(spark, tmp_path):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "data string, block_number bigint, block_date date"
    from chainsift.sources import export_files as X

    rows = spark.createDataFrame([("a", 1, d1)], schema)
    X.write_export_csv(rows, str(tmp_path), "logs", ["data", "block_number"])
    days = spark.createDataFrame([(d1,), (d2,)], "block_date date")
    X.log_exported(spark, str(tmp_path), "event_logs", days, rows)
    log = X.read_export_log(spark, str(tmp_path))
    assert sorted((str(r.block_date), r.row_count) for r in log.collect()) == [
        ("2024-01-01", 1), ("2024-01-02", 0)]
    empty = {t: spark.createDataFrame([], "block_date date")
             for t in ("chain_blocks", "chain_txs", "tx_receipts")}
    tables = dict(empty, event_logs=rows.select("block_date"))
    without = K.missing_export_dates(tables, d1, d2).where("table_name = 'event_logs'")
    with_log = K.missing_export_dates(tables, d1, d2, log).where("table_name = 'event_logs'")
    assert [str(r.block_date) for r in without.collect()] == ["2024-01-02"]
    assert with_log.count() == 0
