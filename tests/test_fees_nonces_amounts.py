"""Fees per sender, nonce gaps, long token amounts and strict event arrays,
against plain Python on rows built here."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainsift.operators import activity, checks, events
from chainsift.plans import jobs


def gaps_by_hand(rows) -> set:
    used = defaultdict(lambda: defaultdict(list))
    for wallet, nonce, h in rows:
        if (wallet or "").startswith("hx") and nonce and nonce.isascii() and nonce.isdigit():
            used[wallet][int(nonce)].append(h)
    out = set()
    for wallet, nonces in used.items():
        order = sorted(nonces)
        for n, after in zip(order, [*order[1:], None]):
            counts = (len(nonces[n]), len(set(nonces[n])))
            if after is not None and after > n + 1:
                out.add((wallet, "skipped", str(n), str(after), *counts))
            if counts[0] > 1:
                out.add((wallet, "reused", str(n), None, *counts))
    return out


def test_nonce_gaps(spark, sf01):
    big = 10 ** 77
    rows = [("hxa", n, f"h{i}") for i, n in enumerate(
        ["0", "1", "001", "3", "9", "10", "99", "100", "199", str(big - 1), str(big), str(big + 5), "", None, " 4", "-5"])]
    rows += [("hxb", "7", "x"), ("hxb", "7", "x"), ("cxc", "1", "y"), ("cxc", "5", "y"), (None, "1", "z")]
    frame = spark.createDataFrame(rows, "from_address string, nonce string, hash string")
    assert {tuple(r) for r in checks.sender_nonce_gaps(frame).collect()} == gaps_by_hand(rows)
    table = spark.read.parquet(f"{sf01}/numbered_txs.parquet").select("from_address", "nonce", "hash")
    got = [tuple(r) for r in jobs.sender_nonce_gaps(spark, sf01).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == gaps_by_hand([tuple(r) for r in table.collect()])


def test_fees_by_sender(spark, sf001):
    txs = spark.createDataFrame([("h1", 1, "hxa"), ("h2", 1, "hxa"), ("h3", 2, "hxb"), ("h4", 2, "cx"), ("h5", 3, "hxa")],
                                "hash string, block_number long, from_address string")
    most = Decimal("9" * 38)
    receipts = spark.createDataFrame(
        [("h1", 1, "d1", Decimal(3), Decimal(5)), ("h2", 1, "d1", Decimal(2), None), ("h3", 2, "d1", most, most),
         ("h4", 2, "d1", Decimal(1), Decimal(1)), ("h5", 9, "d1", Decimal(1), Decimal(1))],
        "transaction_hash string, block_number long, block_date string, step_used decimal(38,0), step_price decimal(38,0)")
    got = {tuple(r) for r in activity.fees_by_sender_daily(txs, receipts).collect()}
    assert got == {("d1", "hxa", 2, 1, Decimal(15)), ("d1", "hxb", 1, 0, None)}
    total = {r["block_date"]: r["total_fee"] for r in jobs.step_fees_daily(spark, sf001).collect()}
    paid = jobs.fees_by_sender_daily(spark, sf001).groupBy("block_date").agg(F.sum("total_fee")).collect()
    assert paid and all(fee <= total[day] for day, fee in paid)


def log(spark, data):
    indexed = f'["{events.TRANSFER_EVENT}","hxs","hxr","0x1"]'
    return spark.createDataFrame([(i, "h", 0, 1, "cxt", d, indexed, "d1") for i, d in enumerate(data)],
                                 "log_index long, transaction_hash string, transaction_index long, block_number long,"
                                 " address string, data string, indexed string, block_date string")


def test_long_amounts(spark):
    exact = events.token_transfer_volume(log(spark, [f'["{hex(10 ** 38 - 2)}"]', '["0x1"]', '["12"]', "[]"]))
    assert [tuple(r) for r in exact.collect()] == [("cxt", "d1", 2, Decimal(10 ** 38 - 1), 1)]
    over = events.token_transfer_volume(log(spark, ['["0x' + "f" * 64 + '"]', '["0x1"]']))
    assert [tuple(r) for r in over.collect()] == [("cxt", "d1", 2, None, 1)]


@pytest.mark.parametrize("text, want", [
    ('["a", "b"]', ["a", "b"]), ("[]", []), (' [null,"x"] ', [None, "x"]), ('["a"] junk', None), ("['a']", None),
    ('["a"]["b"]', None), ('["a"],"w":["b"]', None), ("", None), (None, None), ('{"a":1}', None)])
def test_event_arrays(spark, text, want):
    """Texts damaged on purpose."""
    assert events.parse_log_events(log(spark, [text])).first()["data_values"] == want


def test_repeated_json_keys(spark):
    frame = spark.createDataFrame([("cx", "hxa", "call", '{"method":"m","p":1,"p":2}')],
                                  "to_address string, from_address string, data_type string, data string")
    assert activity.method_calls_by_contract(frame).first()["method"] == "m"
