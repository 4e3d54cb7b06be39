"""Load semantics: replace-by-block merge laws, key-checked append, reload."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from chainsift.operators.clean import clean_transactions
from chainsift.schemas import TX_TYPED
from chainsift.sources.tables import read_table
from tests.compare import normalise

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _row(h, block, date, idx=0, value=1):
    return ("0x3", "hxA", "cxB", Decimal(value), None, 1, None, None, h, idx, f"b{block}", block, None,
            "s", "call", "{}", date)


def _df(spark, rows):
    return spark.createDataFrame(rows, TX_TYPED)


class Stop(Exception):
    """Made up for the tests: the job ends here."""


def test_dedup_strategies_agree(spark, data_dir):
    from chainsift.operators.dedup import latest_per_hash

    clean = clean_transactions(read_table(spark, os.path.join(data_dir, "odd"), "chain_txs"))
    broadcast = latest_per_hash(clean, None)
    shuffled = latest_per_hash(clean, None, max_repeated=0)
    # The same choice by ranking all rows of a hash.
    order = [F.desc("block_number"), F.desc("transaction_index"), "timestamp", "from_address", "to_address",
             *[c for c in clean.columns if c not in ("hash", "block_number", "transaction_index", "timestamp",
                                                     "from_address", "to_address")]]
    ranked = clean.withColumn("n", F.row_number().over(Window.partitionBy("hash").orderBy(*order))).where("n = 1")
    want = normalise(ranked.select(*broadcast.columns).collect())
    assert normalise(broadcast.collect()) == want
    assert normalise(shuffled.collect()) == want


def test_distinct_rows_strategies_agree(spark, data_dir):
    from chainsift.operators.dedup import distinct_rows

    for name in ("event_logs", "tx_receipts", "chain_txs"):
        df = read_table(spark, os.path.join(data_dir, "odd"), name)
        want = normalise(df.distinct().collect())
        assert normalise(distinct_rows(df).collect()) == want
        assert normalise(distinct_rows(df, max_repeated=0).collect()) == want


@pytest.fixture
def stored_columns(spark, monkeypatch):
    """Columns of every DataFrame that is stored between steps."""
    found, kind = [], type(spark.range(1))
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *a: found.append(df.columns) or real(df, *a))
    return found
