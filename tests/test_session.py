"""Work folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from chainsift.session import bounded_broadcast, run_dir, shared_dir


def test_run_dirs_sit_under_the_shared_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(configured.rstrip("/") + "/chainsift/job-") and a != b


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    hinted = bounded_broadcast(small, 10)._jdf.queryExecution().logical().toString()
    plain = bounded_broadcast(big, 10)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in plain.lower()
