"""Eighteen hand-built transactions pin every period boundary and the three
nightly reports, in report order."""

from __future__ import annotations

import datetime as dt

import pytest

from chainsift.plans import reports as R
from chainsift.plans import views as V
from chainsift.schemas import TX_RAW

AS_OF = "2020-06-30"

# (hash, from, to, epoch of any resolution); made up for the test.
GOLDEN = [
    ("t01", "hxA", "cxG", 1593475200500000),
    ("t02", "hxA", "cxG", 1593475201000000),
    ("t03", "hxA", "cxG", 1590883200),
    ("t04", "hxB", "cxG", 1592179200000),
    ("t05", "cxZ", "cxG", 1592179200000000),
    ("t06", "hxA", "hxX", 1592179200000000000),
    ("t07", "hxC", None, 1592179200000000),
    ("t08", "hxA", "cxG", 1590796800000000),
    ("t09", "hxB", "cxG", 1590840000000000),
    ("t10", "hxA", "hxX", 1588291200000000),
    ("t11", "hxB", "hxX", 1589068800000000),
    ("t12", "hxC", None, 1589068800000000),
    ("t13", "hxC", "hxOld", 1589068800000000),
    ("t14", "hxA", "cxG", 0),
    ("t15", "hxB", "", 1592179200000000),
    ("t16", "hxB", "", 1589068800000000),
    ("t17", "hxC", "hxX", 1588291199000000),
    ("t18", "hxA", "hxX", 1592179200000001),
]


def _raw(spark):
    rows = []
    for i, (h, frm, to, ts) in enumerate(GOLDEN):
        hex_ts = "" if ts == 0 else hex(ts)
        rows.append(("0x3", frm, to, "1", "100", hex_ts, "1", "7", h, 0, f"b{i}", i, "",
                     "sig", "call", "{}", dt.date(2020, 6, 1)))
    return spark.createDataFrame(rows, TX_RAW)


@pytest.fixture(scope="module")
def golden(spark):
    reduced = V.reduced_transactions(_raw(spark))
    labels = R.address_labels(
        spark.createDataFrame([("hxX", "exch")], "address string, exchange string"),
        spark.createDataFrame([("cxG", "game")], "address string, name string"))
    return reduced, labels


def test_periods(spark, golden):
    reduced, _ = golden
    cur = V.current_period(reduced, AS_OF).collect()
    prev = V.previous_period(reduced, AS_OF).collect()
    assert len(cur) == 7 and len(prev) == 6
    assert max(r.timestamp for r in cur) == dt.datetime(2020, 6, 30)
    assert min(r.timestamp for r in prev) == dt.datetime(2020, 5, 1)


def test_tx_per_wallet(golden):
    reduced, _ = golden
    rows = [tuple(r) for r in R.tx_per_wallet(V.current_period(reduced, AS_OF)).collect()]
    assert rows == [(7, 3, 2)]


def test_tx_per_destination_in_order(golden):
    reduced, labels = golden
    rows = [tuple(r) for r in
            R.tx_per_destination(V.current_period(reduced, AS_OF), labels).collect()]
    assert rows == [("cxG", "game", 3, 2, 1), ("", None, 1, 1, 1), ("hxX", "exch", 2, 1, 2),
                    (None, None, 1, 1, 1)]


def test_wallet_activity_change_in_order(golden):
    reduced, labels = golden
    rows = [tuple(r) for r in R.wallet_activity_change(
        V.previous_period(reduced, AS_OF), V.current_period(reduced, AS_OF), labels).collect()]
    assert rows == [("hxX", "exch", 2, 1, -1), ("", None, 1, 1, 0), ("cxG", "game", 1, 2, 1)]


def test_empty_period_ratio_is_null(spark, golden):
    reduced, _ = golden
    rows = R.tx_per_wallet(V.current_period(reduced, "2030-01-01")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, None)]


def test_published_csv_lines(spark, golden, tmp_path):
    reduced, labels = golden
    report = R.tx_per_destination(V.current_period(reduced, AS_OF), labels)
    path = R.publish_report_csv(report, str(tmp_path / "reports"), AS_OF, "tx_per_destination")
    assert path.endswith("report_date=2020-06-30/tx_per_destination.sql-report.csv")
    lines = [(r.line_no, r.line) for r in R.read_report_lines(spark, path).orderBy("line_no")
             .collect()]
    assert lines == [(1, '"cxG","game","3","2","1"'), (2, '"","","1","1","1"'),
                     (3, '"hxX","exch","2","1","2"'), (4, '"","","1","1","1"')]
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "reports").rglob("*.csv"))
                   if p.is_file())
    assert raw.count(b"\r\n") == 4
    # Publishing again replaces the earlier copy.
    R.publish_report_csv(report.limit(1), str(tmp_path / "reports"), AS_OF,
                         "tx_per_destination")
    assert R.read_report_lines(spark, path).count() == 1


def test_csv_field_rules(spark, tmp_path):
    # A made-up row with quotes, spaces, NULL and ''.
    df = spark.createDataFrame([(' a"b ', None, "", 3)], "a string, b string, c string, d long")
    path = R.publish_report_csv(df, str(tmp_path), "2020-01-01", "odd")
    lines = [r.line for r in R.read_report_lines(spark, path).collect()]
    assert lines == ['" a""b ","","","3"']


def test_report_sql_files_match_dataframe_reports(spark, golden, tmp_path):
    reduced, _ = golden
    tables = {
        "current_period": V.current_period(reduced, AS_OF),
        "previous_period": V.previous_period(reduced, AS_OF),
        "exchange_wallets": spark.createDataFrame([("hxX", "exch")],
                                                  "address string, exchange string"),
        "score_addresses": spark.createDataFrame([("cxG", "game")], "address string, name string"),
    }
    out = R.run_report_folder(spark, R.REPORT_SQL_DIR, tables, str(tmp_path), AS_OF)
    got = {}
    for r in out.orderBy("report", "line_no").collect():
        got.setdefault(r.report, []).append(r.line)
    assert got["tx_per_wallet"] == ['"7","3","2"']
    assert got["tx_per_destination"] == ['"cxG","game","3","2","1"', '"","","1","1","1"',
                                         '"hxX","exch","2","1","2"', '"","","1","1","1"']
    assert got["wallet_activity_change"] == ['"hxX","exch","2","1","-1"', '"","","1","1","0"',
                                             '"cxG","game","1","2","1"']
