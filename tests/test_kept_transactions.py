"""The stored transactions that count: arrivals give the rows that a full build gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainsift.operators.clean import clean_transactions
from chainsift.plans import jobs, kept, versions
from chainsift.sources.tables import read_table
from tests.compare import normalise


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    return read_table(spark, odd, "chain_txs").unionByName(read_table(spark, odd, "tx_reexport"))


def _rows(spark, path):
    return normalise(kept.read_kept(spark, path, [*kept.COLUMNS, "tx_date"]).collect())


def _by_window(raw):
    """The same choice by ranking all rows of a hash."""
    order = [F.desc("block_number"), F.desc("transaction_index"), "timestamp", "from_address", "to_address",
             "value", "data_type", "data", "block_date"]
    ranked = (clean_transactions(raw).withColumn("n", F.row_number().over(Window.partitionBy("hash").orderBy(*order)))
              .where("n = 1"))
    return normalise(kept._dated(ranked).withColumn("timestamp", kept.event_time("timestamp")).collect())


def test_arrivals_in_any_grouping_equal_a_full_build(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    # Later exports first, so that rows both win and lose against stored ones.
    parts = [raw.where("block_date >= '2024-02-01'"), raw.where("block_date < '2024-01-01'"),
             raw.where("block_date >= '2024-01-01' AND block_date < '2024-02-01'"), raw.where("block_date IS NULL"),
             raw.sample(0.2, seed=3)]
    for number, part in enumerate(parts):
        part.coalesce(2).write.mode("append").parquet(source)
        path = kept.follow(spark, source, str(tmp_path / "table"))
        assert versions.version_of(spark, path).number == number
        assert _rows(spark, path) == _by_window(spark.read.parquet(source))
    assert kept.follow(spark, source, path) == path
    assert versions.version_of(spark, path).number == len(parts) - 1


def test_only_dates_that_lose_a_row_are_written_anew(spark, raw, tmp_path):
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    raw.write.parquet(source)
    before = versions.version_of(spark, kept.follow(spark, source, table)).tables[kept.TABLE]
    hit = kept.read_kept(spark, table, ["hash", "tx_date"]).where("tx_date = '2024-01-15'").first()
    again = raw.where(F.col("hash") == hit["hash"]).limit(1)
    # Made-up re-inclusion in a later block, and a transaction never seen before.
    again = again.withColumn("block_number", F.col("block_number") + 10_000_000)
    again.unionByName(again.withColumn("hash", F.concat("hash", F.lit("0")))).write.mode("append").parquet(source)
    after = versions.version_of(spark, kept.follow(spark, source, table)).tables[kept.TABLE]
    assert {versions.date_of(f) for f in set(before) - set(after)} == {"2024-01-15"}
    assert _rows(spark, table) == _by_window(spark.read.parquet(source))


def test_changed_source_is_read_again(spark, raw, tmp_path):
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    for part in (raw, raw.where("block_date < '2024-01-10'"), raw.limit(0)):
        part.write.mode("overwrite").parquet(source)
        assert _rows(spark, kept.follow(spark, source, table)) == _by_window(part)


def test_stop_before_publishing_leaves_the_table(spark, raw, tmp_path, monkeypatch):
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    raw.where("block_date < '2024-01-10'").write.parquet(source)
    before = _rows(spark, kept.follow(spark, source, table))
    raw.where("block_date >= '2024-01-10'").write.mode("append").parquet(source)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            kept.follow(spark, source, table)
    assert _rows(spark, table) == before
    assert _rows(spark, kept.follow(spark, source, table)) == _by_window(spark.read.parquet(source))


def test_step_limits_are_stored(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    raw.write.parquet(source)
    held = kept.read_kept(spark, kept.follow(spark, source, str(tmp_path / "table")), ["hash", "step_limit"])
    want = {(r.hash, r.step_limit) for r in clean_transactions(raw).select("hash", "step_limit").collect()}
    got = {tuple(r) for r in held.collect()}
    assert got <= want
    assert any(limit is not None for _, limit in got)


@pytest.mark.parametrize("name", ["current_period", "previous_period"])
def test_periods_read_only_their_dates(spark, sf01, name):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tx_date" in plan
    assert "Exchange" not in plan
