"""Appends and versions of all four tables, against the same loads done row by row."""

from __future__ import annotations

import os

import pytest

from chainsift.operators import checks
from chainsift.operators.clean import clean_receipts, clean_transactions, loadable_rows
from chainsift.plans import jobs
from chainsift.schemas import KEYS
from chainsift.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_append_daily_exports(spark, odd):
    want = []
    for name, source, again, _ in jobs.LOADED:
        loaded, rows = set(), 0
        for export, table in (("first", source), ("reexport", again)):
            raw = read_table(spark, odd, table).distinct()
            clean = {"chain_txs": clean_transactions, "tx_receipts": clean_receipts}.get(source, lambda r: r)(raw)
            files = {r[0]: [] for r in raw.select("block_date").distinct().collect()}
            for r in clean.select("block_date", *KEYS[source]).collect():
                files[r[0]].append(tuple(r)[1:])
            for day in sorted(files):
                keys = files[day]
                repeated = sum(keys.count(k) > 1 for k in set(keys))
                known = len(loaded & set(keys))
                if not repeated and not known:
                    loaded |= set(keys)
                    rows += len(keys)
                want.append((name, export, day, not repeated and not known, len(keys), repeated, known, rows))
    assert sorted(map(tuple, jobs.append_daily_exports(spark, odd).collect())) == sorted(want)


def test_versioned_table_merges(spark, odd):
    want = {}
    for name, source, again, layout in jobs.LOADED:
        def rows(table):
            return [r.asDict() for r in loadable_rows(read_table(spark, odd, table), source)[0].collect()]

        def totals(number, month, lost, gained, held):
            names = [f.name for f in layout.schema if f.dataType.simpleString() == "string"]
            texts = [r[c] for r in held for c in names]
            want[name, number] = (month, lost, gained, len(held), len({r[layout.block] for r in held}),
                                  sum(t is None for t in texts), sum(len(t.encode()) for t in texts if t is not None))

        held, batches = rows(source), rows(again)
        totals(0, None, 0, len(held), held)
        months = sorted({r[0].replace(day=1) for t in jobs.LOADED
                         for r in read_table(spark, odd, t[2]).select("block_date").distinct().collect()})
        for number, month in enumerate(months, 1):
            batch = [r for r in batches if r["block_date"].replace(day=1) == month]
            blocks = {r[layout.block] for r in batch}
            kept = [r for r in held if r[layout.block] not in blocks]
            lost, held = len(held) - len(kept), kept + batch
            totals(number, month, lost, len(batch), held)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.versioned_table_merges(spark, odd).collect()}
    assert got == want


def test_ranges_to_reexport_across_stretches(spark, odd, monkeypatch):
    whole = sorted(map(str, jobs.blocks_to_reexport(spark, odd).collect()))
    monkeypatch.setattr(checks, "HEIGHTS_TOGETHER", 5)
    assert sorted(map(str, jobs.blocks_to_reexport(spark, odd).collect())) == whole
    assert len(whole) > 3


def test_heights_far_apart_are_not_listed(spark, odd):
    """Made-up chain of three heights, the last a million million above."""
    far = 10 ** 12
    blocks = spark.createDataFrame([(n, f"b{n}") for n in (5, 6, far)], "number long, hash string")
    txs = spark.createDataFrame([(f"t{n}", n, 0, None) for n in (5, 6, far)],
                                "hash string, block_number long, transaction_index long, block_date date")
    receipts = spark.createDataFrame(
        [(f"t{n}", n, 0, 10, total) for n, total in ((5, 10), (6, 11), (far, 10))],
        "transaction_hash string, block_number long, transaction_index long, step_used long, "
        "cumulative_step_used long")
    logs = spark.createDataFrame([(far + 2, 0)], "block_number long, log_index long")
    got = checks.blocks_to_reexport(blocks, txs, receipts, logs, receipts).collect()
    assert sorted(map(tuple, got)) == [(6, far - 1, ["blocks", "transactions", "receipts"]),
                                       (far + 1, far + 2, ["blocks", "transactions"])]
