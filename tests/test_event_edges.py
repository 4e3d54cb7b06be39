"""Event-log decoding on made-up edge rows: empty arrays, text that is not
JSON, a Transfer without sender or receiver."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chainsift.operators import events as E
from chainsift.schemas import LOG_RAW

D = dt.date(2024, 1, 1)
TRANSFER = '["Transfer(Address,Address,int,bytes)"]'
ROWS = [
    (0, "t0", 0, "b", 1, "cx", None, "[]", D),
    (1, "t1", 0, "b", 1, "cx", '["0x1"]', TRANSFER, D),
    (2, "t2", 0, "b", 1, "cx", "[]", "not json", D),
    (3, "t3", 0, "b", 1, "cx", '["a\\u0041", null, 5]', '["Sig(int)", "x"]', D),
]


def test_parse_edges(spark):
    got = {r.log_index: (r.event, r.indexed_values, r.data_values)
           for r in E.parse_log_events(spark.createDataFrame(ROWS, LOG_RAW)).collect()}
    assert got == {0: (None, [], None), 1: ("Transfer(Address,Address,int,bytes)", [], ["0x1"]),
                   2: (None, None, []), 3: ("Sig(int)", ["x"], ["aA", None, "5"])}


def test_transfer_without_parties(spark):
    df = spark.createDataFrame(ROWS, LOG_RAW)
    vol = [tuple(r) for r in E.token_transfer_volume(df).collect()]
    assert vol == [("cx", D, 1, Decimal(1), 0)]
    assert E.token_balance_changes(df).count() == 0
    counts = {(r.address, r.event): (r.log_count, r.tx_count)
              for r in E.event_counts_by_contract(df).collect()}
    assert counts == {("cx", None): (2, 2), ("cx", "Transfer(Address,Address,int,bytes)"): (1, 1),
                      ("cx", "Sig(int)"): (1, 1)}
