"""Export file writers and readers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainsift.operators.blocks import block_range_by_day
from chainsift.schemas import LOG_COLUMNS, RECEIPT_COLUMNS_8, RECEIPT_COLUMNS_9, TX_RAW_COLUMNS
from chainsift.sources import export_files as X
from chainsift.sources.tables import read_table
from tests.compare import normalise

TX_COLS = [c for c, _ in TX_RAW_COLUMNS]


def test_csv_round_trip_keeps_every_value(spark, data_dir, tmp_path):
    txs = read_table(spark, os.path.join(data_dir, "odd"), "chain_txs")
    path = X.write_export_csv(txs, str(tmp_path), "transactions", TX_COLS)
    back = X.with_partition_column(X.read_export_csv(spark, path, X.TX_EXPORT_LAYOUT))
    want = txs.select(*[F.coalesce(c, F.lit("")).alias(c) if t.typeName() == "string" else c
                        for c, t in TX_RAW_COLUMNS], "block_date")
    assert normalise(back.select(*want.columns).collect()) == normalise(want.collect())


def test_csv_hard_values(spark, tmp_path):
    # Made-up payloads: quotes, commas, newlines, padding and a 3 MB field.
    big = "x" * (3 * 1024 * 1024)
    values = ['{"m": "x,y"}', 'line1\nline2\r\nline3', '  padded  ', 'naïve 漢字', big, '""']
    rows = [(v, i, dt.date(2024, 1, 1)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "data string, block_number bigint, block_date date")
    path = X.write_export_csv(df, str(tmp_path), "t", ["data", "block_number"])
    layout = X._struct([("data", X.T.StringType()), ("block_number", X.T.LongType())])
    back = {r.block_number: r.data for r in X.read_export_csv(spark, path, layout).collect()}
    assert back == dict(enumerate(values))


def test_csv_header_must_match_layout(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1))],
                               "other string, block_number bigint, block_date date")
    path = X.write_export_csv(df, str(tmp_path), "t", ["other", "block_number"])
    layout = X._struct([("data", X.T.StringType()), ("block_number", X.T.LongType())])
    with pytest.raises(Exception):
        X.read_export_csv(spark, path, layout).collect()


def test_csv_rewrites_only_written_dates(spark, tmp_path):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "data string, block_number bigint, block_date date"
    X.write_export_csv(spark.createDataFrame([("a", 1, d1), ("b", 2, d2)], schema),
                       str(tmp_path), "t", ["data", "block_number"])
    X.write_export_csv(spark.createDataFrame([("c", 3, d2)], schema),
                       str(tmp_path), "t", ["data", "block_number"])
    layout = X._struct([("data", X.T.StringType()), ("block_number", X.T.LongType())])
    got = sorted(r.data for r in X.read_export_csv(spark, str(tmp_path / "t"), layout).collect())
    assert got == ["a", "c"]


def test_json_round_trip_and_unknown_keys(spark, data_dir, tmp_path):
    logs = read_table(spark, os.path.join(data_dir, "odd"), "event_logs")
    path = X.write_export_json(logs, str(tmp_path), "logs", [c for c, _ in LOG_COLUMNS])
    back = X.with_partition_column(X.read_export_json(spark, path, X.LOG_EXPORT_LAYOUT))
    assert normalise(back.select(*logs.columns).collect()) == normalise(logs.collect())
    extra = tmp_path / "extra"
    extra.mkdir()
    # A made-up log line with an unknown key and a missing one.
    (extra / "a.json").write_text('{"log_index": 1, "data": "[\\"0x1\\", \\"a b\\",null]", '
                                  '"zz": 3}\n')
    row = X.read_export_json(spark, str(extra), X.LOG_EXPORT_LAYOUT).first()
    assert row.data == '["0x1", "a b",null]' and row.address is None
    (extra / "b.json").write_text('{"log_index": 2, \n')
    with pytest.raises(Exception):
        X.read_export_json(spark, str(extra), X.LOG_EXPORT_LAYOUT).collect()


def test_receipts_any_layout(spark, data_dir, tmp_path):
    receipts = read_table(spark, os.path.join(data_dir, "odd"), "tx_receipts")
    root = str(tmp_path / "r")
    X.write_export_csv(receipts, root, "nine", RECEIPT_COLUMNS_9)
    X.write_export_csv(receipts, root, "eight", RECEIPT_COLUMNS_8)
    back = X.read_receipts_any_layout(spark, root)
    n = receipts.count()
    assert back.where("layout = 9").count() == n and back.where("layout = 8").count() == n
    nine = back.where("layout = 9").drop("layout", "step_price")
    eight = back.where("layout = 8").drop("layout", "step_price")
    assert normalise(nine.collect()) == normalise(eight.collect())
    assert back.where("layout = 8 and step_price is not null").count() == 0
    text = [F.coalesce(c, F.lit("")).alias(c) if c not in ("transaction_index", "block_number")
            else F.col(c) for c in RECEIPT_COLUMNS_9]
    want = receipts.select(*text, "block_date")
    got = back.where("layout = 9").select(*RECEIPT_COLUMNS_9, "block_date")
    assert normalise(got.collect()) == normalise(want.collect())


def test_receipts_unknown_header_fails(spark, tmp_path):
    df = spark.createDataFrame([("a", "b", dt.date(2024, 1, 1))],
                               "x string, y string, block_date date")
    X.write_export_csv(df, str(tmp_path), "bad", ["x", "y"])
    with pytest.raises(ValueError):
        X.read_receipts_any_layout(spark, str(tmp_path))


def test_block_manifest_round_trip(spark, data_dir, tmp_path):
    ranges = block_range_by_day(read_table(spark, os.path.join(data_dir, "odd"), "chain_blocks"))
    X.write_block_manifest(ranges, str(tmp_path / "m"))
    back = X.read_block_manifest(spark, str(tmp_path / "m"))
    assert normalise(back.collect()) == normalise(
        ranges.select("block_day", "start_block", "end_block").collect())
    one = X.read_block_manifest(spark, str(tmp_path / "m"), day="2024-01-15").collect()
    assert len(one) <= 1
