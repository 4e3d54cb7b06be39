"""Jobs without a SQL restatement, checked against plain-Python versions
over the raw rows (the odd-rows tables and sf0.01)."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from chainsift.plans import jobs
from chainsift.sources.tables import read_table


def _rows(spark, root, name):
    return read_table(spark, root, name).collect()


def _json_array(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    return [None if x is None else (x if isinstance(x, str) else json.dumps(x, separators=(",", ":")))
            for x in v]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_parse_log_events(spark, root):
    want = []
    for r in _rows(spark, root, "event_logs"):
        idx, dat = _json_array(r.indexed), _json_array(r.data)
        want.append((r.log_index, r.transaction_hash, r.block_number, r.address,
                     idx[0] if idx else None, idx[1:] if idx is not None else None, dat))
    got = [(r.log_index, r.transaction_hash, r.block_number, r.address, r.event,
            r.indexed_values, r.data_values) for r in jobs.parse_log_events(spark, root).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(want, key=key)


def test_token_transfer_volume(spark, root):
    seen = set()
    acc = defaultdict(lambda: [0, Decimal(0), set()])
    for r in _rows(spark, root, "event_logs"):
        if tuple(r) in seen:
            continue
        seen.add(tuple(r))
        idx, dat = _json_array(r.indexed), _json_array(r.data)
        if not idx or idx[0] != "Transfer(Address,Address,int,bytes)":
            continue
        first = dat[0] if dat else None
        if first is None or not re.fullmatch(r"0[xX][0-9a-fA-F]+", first):
            continue
        a = acc[(r.address, r.block_date)]
        a[0] += 1
        a[1] += Decimal(int(first[2:], 16))
        if len(idx) > 1 and idx[1] is not None:
            a[2].add(idx[1])
    want = {k: (v[0], v[1], len(v[2])) for k, v in acc.items()}
    got = {(r.address, r.block_date): (r.transfers, r.amount_total, r.senders)
           for r in jobs.token_transfer_volume(spark, root).collect()}
    assert got == want


def _one_per_hash(rows):
    """The kept row per hash, by the load's ordering rules."""
    best = {}
    for r in rows:
        key = (-r.block_number, -r.transaction_index, r.timestamp,
               (r.from_address is not None, r.from_address or ""),
               (r.to_address is not None, r.to_address or ""))
        if r.hash not in best or key < best[r.hash][0]:
            best[r.hash] = (key, r)
    return [v[1] for v in best.values()]


def test_method_calls_by_contract(spark, root):
    clean = jobs.clean_transactions(spark, root).collect()
    acc = defaultdict(lambda: [0, set()])
    for r in _one_per_hash(clean):
        if r.data_type != "call":
            continue
        method = None
        try:
            v = json.loads(r.data) if r.data is not None else None
            if isinstance(v, dict) and isinstance(v.get("method"), str):
                method = v["method"]
        except ValueError:
            pass
        a = acc[(r.to_address, method)]
        a[0] += 1
        if r.from_address is not None:
            a[1].add(r.from_address)
    want = {k: (v[0], len(v[1])) for k, v in acc.items()}
    got = {(r.to_address, r.method): (r.calls, r.senders)
           for r in jobs.method_calls_by_contract(spark, root).collect()}
    assert got == want


def test_quarantine_and_clean_partition_rows(spark, root):
    raw = read_table(spark, root, "chain_txs").count()
    clean = jobs.clean_transactions(spark, root).count()
    bad = jobs.quarantine_transactions(spark, root).collect()
    assert clean + len(bad) == raw
    assert all(r.reasons for r in bad)


def test_truncate_long_text(spark, root):
    want = {}
    for r in _rows(spark, root, "chain_txs"):
        if r.data is None:
            continue
        b = r.data.encode("utf-8")
        if len(b) > 65535:
            want.setdefault(r.hash, (len(b), b[:65535].decode("utf-8", "ignore")))
    got = jobs.truncate_long_text(spark, root).collect()
    for r in got:
        assert (r.original_bytes, r.data_cut) == want[r.hash]
        assert len(r.data_cut.encode()) <= 65535
    assert {r.hash for r in got} == set(want)


def test_blanks_variant_has_no_blank_text(spark, root):
    rows = jobs.clean_transactions_blanks_null(spark, root).collect()
    for r in rows:
        for c in ("version", "from_address", "to_address", "nonce", "signature", "data_type",
                  "data"):
            v = getattr(r, c)
            assert v is None or not re.fullmatch(r"\s*", v, re.UNICODE) or v == "​"
    assert len(rows) == jobs.clean_transactions(spark, root).count()


def test_approx_active_wallets_within_bounds(spark, root):
    exact = {r.day: (r.tx_count, r.wallet_senders) for r in jobs.daily_activity(spark, root)
             .collect()}
    got = jobs.approx_active_wallets_daily(spark, root).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        tx, ws = exact[r.day]
        assert r.tx_count == tx
        assert 0 <= r.approx_wallet_senders and abs(r.approx_wallet_senders - ws) <= 0.05 * ws + 2


def test_approx_value_quantiles_within_bounds(spark, root):
    values = defaultdict(list)
    for r in jobs.reduced_transactions(spark, root).collect():
        if r.value > 0:
            values[r.timestamp.date()].append(r.value)
    got = jobs.approx_value_quantiles(spark, root).collect()
    assert {r.day for r in got} == set(values)
    for r in got:
        v = sorted(values[r.day])
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, y in enumerate(v) if y == x]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_approx_top_destinations_within_bounds(spark, root):
    counts = Counter(r.to_address for r in jobs.reduced_transactions(spark, root).collect())
    n = sum(counts.values())
    got = {r.to_address: r.approx_count for r in jobs.approx_top_destinations(spark, root)
           .collect()}
    for addr, c in counts.items():
        if addr is None:
            continue
        if c >= 0.011 * n:
            assert addr in got
        if c < 0.009 * n:
            assert addr not in got
    for addr, a in got.items():
        assert abs(a - counts[addr]) <= 0.001 * n


def test_token_balance_changes(spark, root):
    seen = set()
    acc = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for r in _rows(spark, root, "event_logs"):
        if tuple(r) in seen:
            continue
        seen.add(tuple(r))
        idx, dat = _json_array(r.indexed), _json_array(r.data)
        if not idx or idx[0] != "Transfer(Address,Address,int,bytes)":
            continue
        first = dat[0] if dat else None
        if first is None or not re.fullmatch(r"0[xX][0-9a-fA-F]+", first):
            continue
        amount = Decimal(int(first[2:], 16))
        sender = idx[1] if len(idx) > 1 else None
        receiver = idx[2] if len(idx) > 2 else None
        if receiver is not None:
            a = acc[(r.address, receiver)]
            a[0] += 1
            a[1] += amount
        if sender is not None:
            a = acc[(r.address, sender)]
            a[2] += 1
            a[3] += amount
    want = {k: (v[0], v[1], v[2], v[3], v[1] - v[3]) for k, v in acc.items()}
    got = {(r.token, r.holder): (r.transfers_in, r.received, r.transfers_out, r.sent, r.net)
           for r in jobs.token_balance_changes(spark, root).collect()}
    assert got == want
