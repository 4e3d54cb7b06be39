"""Scalar expressions and cleaning rules on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainsift.functions import scalar as S
from chainsift.operators import clean as C
from chainsift.schemas import TX_RAW


def _one(spark, value, expr_fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr_fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,bare,want", [
    ("0x563a6cf330136", "hex", 1516942975500598),
    ("563a6cf330136", "hex", 1516942975500598),
    ("0X563A6CF330136", "hex", 1516942975500598),
    ("", "hex", 0),
    (None, "hex", 0),
    ("12zz", "hex", None),
    ("-1", "hex", None),
    ("ffffffffffffffff", "hex", None),
    ("1ffffffffffffffff", "hex", None),
    ("7fffffffffffffff", "hex", 9223372036854775807),
    (" 0x12", "hex", None),
    ("0x12\n", "hex", None),
    ("0x", "hex", None),
    ("1516819217223222", "hex", 1519544388737446434),
    ("1516819217223222", "decimal", 1516819217223222),
    ("0x10", "decimal", 16),
    ("9223372036854775808", "decimal", None),
])
def test_hex_epoch(spark, text, bare, want):
    df = spark.createDataFrame([(text,)], "v string")
    decoded, valid = S.hex_epoch("v", bare)
    row = df.select(decoded.alias("d"), valid.alias("ok")).first()
    assert row["d"] == want
    assert row["ok"] == (want is not None)


@pytest.mark.parametrize("epoch,want", [
    (1590883200, dt.datetime(2020, 5, 31)),
    (1592179200000, dt.datetime(2020, 6, 15)),
    (1593475200500000, dt.datetime(2020, 6, 30)),
    (1592179200000000000, dt.datetime(2020, 6, 15)),
    (0, dt.datetime(1970, 1, 1)),
])
def test_event_time(spark, epoch, want):
    assert _one(spark, epoch, S.event_time, "bigint") == want


def test_truncate_utf8(spark):
    assert _one(spark, "ab€€", lambda c: S.truncate_utf8(c, 7)) == "ab€"
    assert _one(spark, "ab€€", lambda c: S.truncate_utf8(c, 8)) == "ab€€"
    assert _one(spark, "a😀b", lambda c: S.truncate_utf8(c, 4)) == "a"
    assert _one(spark, "a😀b", lambda c: S.truncate_utf8(c, 5)) == "a😀"
    long_text = "é" * 40000
    cut = _one(spark, long_text, S.truncate_utf8)
    assert cut == "é" * 32767 and len(cut.encode()) == 65534


def test_blank_to_null(spark):
    rows = [("",), ("   ",), ("　 \t",), (" x ",), ("​",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(S.blank_to_null("v")).collect()]
    assert got == [None, None, None, " x ", "​", None]


@pytest.mark.parametrize("text,ok", [
    ("0", True), ("123", True), ("9" * 38, True), ("9" * 39, False), ("", False),
    ("1.5", False), ("-1", False), (" 1", False), ("1e3", False), ("١٢", False), (None, False),
])
def test_decimal_text(spark, text, ok):
    df = spark.createDataFrame([(text,)], "v string")
    valid, value = S.decimal_text("v")
    row = df.select(valid.alias("ok"), value.alias("x")).first()
    assert row["ok"] == ok
    assert row["x"] == (Decimal(text) if ok else None)


@pytest.mark.parametrize("text,want", [
    ("0x1", Decimal(1)), ("0X00ff", Decimal(255)), ("0x" + "f" * 16, Decimal(2 ** 64 - 1)),
    ("0x" + "f" * 31, Decimal(16 ** 31 - 1)), ("0x", None), ("ff", None), ("0xzz", None),
    ("0x" + "1" + "0" * 31, Decimal(16 ** 31)), (hex(10 ** 38 - 1), Decimal(10 ** 38 - 1)),
    (hex(10 ** 38), None), ("0x" + "f" * 40, None),
])
def test_hex_to_decimal(spark, text, want):
    assert _one(spark, text, S.hex_to_decimal) == want


def _tx(**over):
    base = dict(version="0x3", from_address="hxA", to_address="cxB", value="10",
                step_limit="100", timestamp="0x10", nid="1", nonce="5", hash="h",
                transaction_index=0, block_hash="b", block_number=1, fee="",
                signature="s", data_type="call", data="{}", block_date=dt.date(2024, 1, 1))
    base.update(over)
    return tuple(base[f.name] for f in TX_RAW.fields)


def test_clean_and_quarantine_partition_the_input(spark):
    # Made-up rows, each breaking one or more rules.
    rows = [
        _tx(hash="ok"),
        _tx(hash="v_empty", value=""),
        _tx(hash="v_frac", value="1.5"),
        _tx(hash="v_long", value="1" * 39),
        _tx(hash="ts_bad", timestamp="0xzz12"),
        _tx(hash="ts_neg", timestamp="-0x1"),
        _tx(hash="nid_big", nid="2147483648"),
        _tx(hash="nonce_bad", nonce="12a"),
        _tx(hash="many", value="", fee="x", step_limit="1.0"),
        _tx(hash=None),
        _tx(hash="nonce_long", nonce="9" * 78, nid="", step_limit=None, timestamp=""),
        _tx(hash="ok"),
    ]
    raw = spark.createDataFrame(rows, TX_RAW)
    clean = C.clean_transactions(raw).collect()
    bad = {r.hash: r.reasons for r in C.quarantine_report(raw).collect()}
    assert sorted(r.hash for r in clean) == ["nonce_long", "ok", "ok"]
    assert bad == {"v_empty": ["value"], "v_frac": ["value"], "v_long": ["value"],
                   "ts_bad": ["timestamp"], "ts_neg": ["timestamp"], "nid_big": ["nid"],
                   "nonce_bad": ["nonce"], "many": ["value", "step_limit", "fee"],
                   None: ["hash"]}
    longn = [r for r in clean if r.hash == "nonce_long"][0]
    assert longn.nonce == "9" * 78 and longn.nid is None and longn.step_limit is None
    assert longn.timestamp == 0 and longn.fee is None


def test_blanks_as_null_variant(spark):
    raw = spark.createDataFrame([_tx(from_address="  ", to_address="", data=" x ",
                                     data_type=" ")], TX_RAW)
    row = C.clean_transactions(raw, blanks_as_null=True).first()
    assert row.from_address is None and row.to_address is None
    assert row.data == " x " and row.data_type is None
    kept = C.clean_transactions(raw).first()
    assert kept.from_address == "  " and kept.to_address == ""


def test_clean_receipts_rules(spark):
    schema = ("transaction_hash string, transaction_index bigint, block_hash string, "
              "block_number bigint, cumulative_step_used string, step_used string, "
              "step_price string, score_address string, status string, block_date date")
    d = dt.date(2024, 1, 1)
    rows = [("a", 0, "b", 1, "10", "5", None, None, "0x1", d),
            ("b", 0, "b", 1, "10", "5", "", None, "0x0", d),
            ("c", 0, "b", 1, "10", "5", "7", None, "", d),
            ("d", 0, "b", 1, "10", "5", "7", None, "2", d),
            ("e", 0, "b", 1, "", "5", "7", None, "1", d)]
    raw = spark.createDataFrame(rows, schema)
    got = {r.transaction_hash: (r.status, r.step_price) for r in C.clean_receipts(raw).collect()}
    assert got == {"a": ("1", None), "b": ("0", None), "c": (None, Decimal(7))}
    assert {r.transaction_hash for r in C.rejected_receipts(raw).collect()} == {"d", "e"}
