"""Nightly wallet-activity reports and their publication as CSV.

* ``tx_per_wallet``          - one row: transactions, active wallets, and their
                               integer ratio in the current period.
* ``tx_per_destination``     - the same per destination, with the label name,
                               most active first.
* ``wallet_activity_change`` - distinct active wallets per destination in both
                               periods and the change; largest loss first.

Reports aggregate first and join the (small, size-checked) label table
afterwards, so the label join touches one row per destination instead of
one per transaction.  Distinct counts are exact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsift.functions.scalar import integer_ratio, is_wallet
from chainsift.session import bounded_broadcast

REPORT_SQL_DIR = os.path.join(os.path.dirname(__file__), "report_sql")

# CSV dialect of a published report: every field quoted, quotes doubled,
# spaces kept, CR LF line ends, no header.
REPORT_CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def address_labels(exchange_wallets: DataFrame, score_addresses: DataFrame) -> DataFrame:
    """Exchange wallets and named contracts stacked as (address, name).

    Duplicates stay: an address labelled twice yields two report rows.
    """
    return (exchange_wallets.select("address", F.col("exchange").alias("name"))
            .unionByName(score_addresses.select("address", "name")))


def tx_per_wallet(current: DataFrame) -> DataFrame:
    """total_tx, total_active_wallets, average_tx_per_wallet (NULL if empty)."""
    return (current.agg(F.count(F.lit(1)).alias("total_tx"),
                        F.count_distinct("from_address").alias("total_active_wallets"))
            .select("total_tx", "total_active_wallets",
                    integer_ratio("total_tx", "total_active_wallets")
                    .alias("average_tx_per_wallet")))


def label_destinations(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``df`` with the label of ``to_address`` as ``name``; k labels give k rows."""
    lab = bounded_broadcast(labels.select(F.col("address").alias("_la"), "name"))
    return df.join(lab, df["to_address"] == lab["_la"], "left").drop("_la")


def tx_per_destination(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Per destination (NULL and '' are groups): counts, label, integer ratio."""
    per_dest = current.groupBy("to_address").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.count_distinct("from_address").alias("total_active_wallets"))
    return (label_destinations(per_dest, labels)
            .select("to_address", "name", "total_tx", "total_active_wallets",
                    integer_ratio("total_tx", "total_active_wallets")
                    .alias("average_tx_per_wallet"))
            .orderBy(F.desc("total_active_wallets"), F.asc_nulls_last("to_address"),
                     F.asc_nulls_last("name")))


def wallet_activity_change(previous: DataFrame, current: DataFrame,
                           labels: DataFrame) -> DataFrame:
    """Destinations active in both periods with their change in wallets.

    Both periods are counted in one aggregation over their union; a
    destination must have wallet senders in both, and NULL never matches.
    """
    both = (previous.select("to_address", "from_address", F.lit(True).alias("_prev"))
            .unionByName(current.select("to_address", "from_address",
                                        F.lit(False).alias("_prev")))
            .where(is_wallet("from_address") & F.col("to_address").isNotNull()))
    counts = (both.groupBy("to_address")
              .agg(F.count_distinct(F.when(F.col("_prev"), F.col("from_address")))
                   .alias("total_active_wallets_pp"),
                   F.count_distinct(F.when(~F.col("_prev"), F.col("from_address")))
                   .alias("total_active_wallets_cp"))
              .where((F.col("total_active_wallets_pp") > 0)
                     & (F.col("total_active_wallets_cp") > 0)))
    return (label_destinations(counts, labels)
            .select("to_address", "name", "total_active_wallets_pp",
                    "total_active_wallets_cp",
                    (F.col("total_active_wallets_cp") - F.col("total_active_wallets_pp"))
                    .alias("delta"))
            .orderBy(F.asc("delta"), F.asc_nulls_last("to_address"), F.asc_nulls_last("name")))


def report_path(report_root: str, report_date, name: str) -> str:
    """``<root>/report_date=YYYY-MM-DD/<name>.sql-report.csv``."""
    return f"{report_root.rstrip('/')}/report_date={report_date}/{name}.sql-report.csv"


def publish_report_csv(report: DataFrame, report_root: str, report_date, name: str) -> str:
    """Write ``report`` in its own row order as one headerless, fully quoted
    CSV under its report date, replacing an earlier copy for that date.

    Reports are small (one row per destination at most), so a single file
    per report and date is what readers expect.  Its one task may receive the
    report's sorted partitions in any order, so rows carry their place along.
    """
    path = report_path(report_root, report_date, name)
    (report.withColumn("_place", F.monotonically_increasing_id()).coalesce(1)
     .sortWithinPartitions("_place").drop("_place").write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path))
    return path


def with_line_numbers(lines: DataFrame, order_col: str = "_pos") -> DataFrame:
    """Number rows 1..n in file order without gathering them in one task.

    Each partition numbers its own rows; partition offsets come from a
    per-partition count (one row per partition), as ``zipWithIndex`` does.
    """
    tagged = lines.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias(order_col))
    local = tagged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn("line_no", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_n"))
                        .cast("bigint"))
            .drop("_pid", "_n", "_off", order_col))


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """A published report read back as (line_no, line), CR LF removed."""
    text = spark.read.option("lineSep", "\r\n").text(path)
    return with_line_numbers(text.withColumnRenamed("value", "line")).select("line_no", "line")


def run_report_folder(spark: SparkSession, sql_dir: str, tables: dict, report_root: str,
                      report_date) -> DataFrame:
    """Run every ``*.sql`` file of ``sql_dir`` over ``tables`` and publish each.

    ``tables`` maps view names to DataFrames (the refreshed views and the
    label tables); each is registered as a temporary view.  A file's name
    without ``.sql`` names its report.  Returns the published lines of all
    reports as (report, line_no, line).
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    files = sorted(f for f in os.listdir(sql_dir) if f.endswith(".sql"))
    if not files:
        raise FileNotFoundError(f"no .sql report files in {sql_dir}")
    out = None
    for fname in files:
        with open(os.path.join(sql_dir, fname), encoding="utf-8") as fh:
            text = fh.read()
        name = fname[:-4]
        path = publish_report_csv(spark.sql(text), report_root, report_date, name)
        lines = read_report_lines(spark, path).select(F.lit(name).alias("report"), "*")
        out = lines if out is None else out.unionByName(lines)
    return out


LABEL_COLUMNS = {"exchange_wallets": ["address", "exchange"],
                 "score_addresses": ["address", "name"]}


def load_label_table(spark: SparkSession, source, table: str, destination: str) -> DataFrame:
    """Fill a label table from a headed CSV file (path) or from rows, and
    store it as Parquet at ``destination``.  Values are kept as given: no
    trimming, no case change, no de-duplication (labels have no key)."""
    cols = LABEL_COLUMNS[table]
    schema = ", ".join(f"{c} string" for c in cols)
    if isinstance(source, str):
        df = (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").csv(source))
    else:
        df = spark.createDataFrame(list(source), schema)
    df.write.mode("overwrite").parquet(destination)
    return spark.read.schema(schema).parquet(destination)
