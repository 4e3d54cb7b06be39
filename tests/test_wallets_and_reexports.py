"""Balances, exchange distances, enriched rows and re-export differences
against the same results worked out row by row."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from chainsift.operators import checks as K
from chainsift.operators.checks import load_totals
from chainsift.plans import jobs
from chainsift.plans.views import transactions_by_hash
from chainsift.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def transactions(spark, root):
    columns = ["hash", "block_number", "block_date", "from_address", "to_address", "value"]
    return transactions_by_hash(read_table(spark, root, "chain_txs"), columns).collect()


@pytest.fixture(scope="module")
def succeeded(spark, root, transactions):
    ok = {(r.transaction_hash, r.block_number)
          for r in read_table(spark, root, "tx_receipts").collect() if r.status in ("1", "0x1")}
    return [t for t in transactions if (t.hash, t.block_number) in ok]


def _wallet(address):
    return address is not None and address.startswith("hx")


def test_daily_balances(spark, root, succeeded):
    days = defaultdict(lambda: [0, 0, 0])
    for t in succeeded:
        for place, address in enumerate((t.to_address, t.from_address)):
            if _wallet(address):
                days[address, t.block_date][place] += int(t.value)
    for r in jobs.fees_by_sender_daily(spark, root).collect():
        if r.total_fee and r.total_fee > 0:
            days[r.from_address, r.block_date][2] += int(r.total_fee)
    want, balance = {}, defaultdict(int)
    for (address, day), (received, sent, fees) in sorted(days.items()):
        balance[address] += received - sent - fees
        want[address, day] = (received, sent, fees, balance[address])
    got = jobs.wallet_daily_balances(spark, root).collect()
    assert len(got) == len(want)
    assert {(r.address, r.block_date): tuple(map(int, r[2:])) for r in got} == want


def test_hops_to_exchange(spark, root, succeeded):
    back = defaultdict(set)
    for t in succeeded:
        if t.value > 0 and _wallet(t.from_address) and _wallet(t.to_address):
            back[t.to_address].add(t.from_address)
    front = defaultdict(set)
    for r in read_table(spark, root, "exchange_wallets").collect():
        if _wallet(r.address) and r.exchange is not None:
            front[r.address].add(r.exchange)
    want, hops = {}, 0
    while front:
        want |= {a: (hops, min(names)) for a, names in front.items()}
        hops, reached = hops + 1, defaultdict(set)
        for address in front:
            for source in back[address] - want.keys():
                reached[source].add(want[address][1])
        front = reached
    got = jobs.hops_to_exchange(spark, root).collect()
    assert len(got) == len(want) and {r.address: (r.hops, r.exchange) for r in got} == want


def test_enriched_transactions(spark, root, transactions):
    names, outcomes, events, times = defaultdict(list), defaultdict(list), defaultdict(set), {}
    for r in jobs._labels(spark, root).collect():
        names[r.address] += [r.name] if None not in (r.address, r.name) else []
    for r in jobs.clean_receipts(spark, root).collect():
        outcomes[r.transaction_hash, r.block_number].append(r)
    for r in read_table(spark, root, "event_logs").collect():
        events[r.transaction_hash, r.block_number].add(tuple(r))
    for r in jobs.normalize_block_times(spark, root).collect():
        if r.block_time is not None:
            times[r.number] = min(r.block_time, times.get(r.number, r.block_time))
    want = {}
    for t in transactions:
        found = outcomes.get((t.hash, t.block_number), [])
        want[t.hash] = (t.hash, t.block_number, times.get(t.block_number),
                        t.from_address, min(names.get(t.from_address) or [None]),
                        t.to_address, min(names.get(t.to_address) or [None]), t.value,
                        min((r.status for r in found if r.status), default=None),
                        max((r.step_used for r in found), default=None),
                        len(events.get((t.hash, t.block_number), ())))
    got = jobs.enriched_transactions(spark, root).collect()
    assert len(got) == len(want) and {r.hash: tuple(r) for r in got} == want
    other = spark.newSession()
    assert other.table("transaction_details").count() == other.table("enriched_transactions").count()


def test_reexport_differences(spark, root):
    want = set()
    for name, source, again, keys in [
            ("blocks", "chain_blocks", "block_reexport", ["number"]),
            ("transactions", "chain_txs", "tx_reexport", ["block_number", "hash"]),
            ("receipts", "tx_receipts", "receipt_reexport", ["block_number", "transaction_hash"]),
            ("logs", "event_logs", "log_reexport", ["block_number", "transaction_hash", "log_index"])]:
        sides = []
        for table in (source, again):
            items = defaultdict(set)
            for r in read_table(spark, root, table).collect():
                items[tuple(r[k] for k in keys)].add(tuple(sorted(r.asDict().items())))
            sides.append(items)
        old, new = sides
        heights = {k[0] for k in new} - {None}
        for key in old.keys() | new.keys():
            a, b = old.get(key, set()), new.get(key, set())
            if key[0] not in heights or a == b:
                continue
            columns = None
            if a and b:
                columns = tuple(c for c in sorted(dict(next(iter(a))))
                                if {dict(r)[c] for r in a} != {dict(r)[c] for r in b})
            change = "changed" if a and b else "removed" if a else "added"
            want.add((name, *key, *[None] * (3 - len(key)), change, columns))
    got = jobs.reexport_differences(spark, root).collect()
    assert len(got) == len(want)
    assert {(*r[:5], None if r[5] is None else tuple(r[5])) for r in got} == want
    blocks = read_table(spark, root, "chain_blocks")
    assert K.reexport_differences(blocks, blocks, "blocks", "number",
                                  {"hash": None, "log_index": None}).count() == 0


def test_load_totals(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "ab"), (2, None, None)],
                                 "number bigint, a string, b string").selectExpr(
        "*", "date'2024-01-01' AS block_date")
    assert [tuple(r)[2:] for r in load_totals(rows, "made up", "number").collect()] == [(3, 2, 3, 4)]
