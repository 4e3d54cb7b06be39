"""The command-line runner."""

from __future__ import annotations

import os

from chainsift.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "tx_per_destination" in names and "materialize" not in names
    assert names == job_names()


def test_runs_a_job_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["tx_per_wallet", os.path.join(data_dir, "sf0.001"), "--as-of", "2024-03-01",
                 "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total_tx > 0
