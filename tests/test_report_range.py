"""Reports of a range of dates equal the reports made for each date alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainsift.plans import jobs, reports, report_range, views
from chainsift.session import run_dir

DATES = ["2023-12-31", "2024-01-20", "2024-02-02"]


def test_every_date_matches_its_own_reports(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "odd")
    # Some made-up transactions at midnight itself, which two periods share a border with.
    slim = jobs._by_hash(spark, root, *jobs._SLIM).withColumn("timestamp", F.when(
        F.pmod(F.hash("to_address", "from_address"), F.lit(5)) == 0, F.date_trunc("day", "timestamp"))
        .otherwise(F.col("timestamp"))).checkpoint()
    labels = jobs._labels(spark, root)
    lines = report_range.report_lines(slim, labels, DATES[0], DATES[-1]).checkpoint()
    for date in DATES:
        current, previous = views.current_period(slim, date), views.previous_period(slim, date)
        for name, report in [("tx_per_wallet", reports.tx_per_wallet(current)),
                             ("tx_per_destination", reports.tx_per_destination(current, labels)),
                             ("wallet_activity_change", reports.wallet_activity_change(previous, current, labels))]:
            path = reports.publish_report_csv(report, run_dir(spark, "alone"), date, name)
            want = [tuple(r) for r in reports.read_report_lines(spark, path).orderBy("line_no").collect()]
            got = lines.where((F.col("report") == name) & (F.col("report_date") == date)).orderBy("line_no")
            assert [(r["line_no"], r["line"]) for r in got.collect()] == want, (date, name)


def test_published_files(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "odd")
    folder = run_dir(spark, "range").removeprefix("file:")
    monkeypatch.setattr(jobs, "run_dir", lambda *_: folder)
    rows = jobs.nightly_report_backfill(spark, root, "2023-11-30", "2023-12-02").collect()
    assert [r["line"] for r in rows if str(r["report_date"]) == "2023-11-30"] == ['"0","0",""']
    for date in ("2023-11-30", "2023-12-02"):
        for name in ("tx_per_wallet", "tx_per_destination", "wallet_activity_change"):
            text = "".join(r["value"] for r in spark.read.text(
                reports.report_path(f"{folder}/reports", date, name), wholetext=True).collect())
            mine = sorted((r["line_no"], r["line"]) for r in rows
                          if (str(r["report_date"]), r["report"]) == (date, name))
            assert text == "".join(f"{line}\r\n" for _, line in mine)
