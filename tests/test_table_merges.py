"""Merged blocks, receipts and logs equal the same merge done row by row."""

from __future__ import annotations

import os

import pytest

from chainsift.operators.clean import clean_receipts
from chainsift.plans import jobs
from chainsift.schemas import REQUIRED
from chainsift.sources.tables import read_table
from tests.compare import normalise


def _loadable(value):
    if not isinstance(value, str):
        return value
    return value.encode()[:65535].decode(errors="ignore") if value.strip() else None


@pytest.mark.parametrize("job, name, batch, block", [
    ("load_blocks_replace_by_number", "chain_blocks", "block_reexport", "number"),
    ("load_receipts_replace_by_block", "tx_receipts", "receipt_reexport", "block_number"),
    ("load_logs_replace_by_block", "event_logs", "log_reexport", "block_number"),
])
def test_merge_by_block(spark, data_dir, job, name, batch, block):
    root = os.path.join(data_dir, "odd")

    def rows(source):
        raw = read_table(spark, root, source)
        raw = clean_receipts(raw) if name == "tx_receipts" else raw
        found = [{k: _loadable(v) for k, v in r.asDict().items()} for r in raw.collect()]
        return [r for r in found if all(r[c] is not None for c in REQUIRED[name])]

    new = rows(batch)
    replaced = {r[block] for r in new}
    want = [r for r in rows(name) if r[block] not in replaced] + new
    got = getattr(jobs, job)(spark, root)
    assert normalise(got.collect()) == normalise([[r[c] for c in got.columns] for r in want])
