"""Dated export files: CSV for blocks, transactions and receipts, newline-
delimited JSON for logs, and the per-date block-range manifest.

Layout under an export root::

    <root>/<table>/block_date=YYYY-MM-DD/part-*.csv|json

A write replaces only the dates it writes (dynamic partition overwrite).
CSV values keep leading and trailing spaces, quotes are doubled, and fields
may hold newlines, so CSV files are read with ``multiLine`` (one task per
file; convert to Parquet once for repeated reads).  A CSV file's header must
name the expected layout, else the read fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift.schemas import (LOG_COLUMNS, RECEIPT_COLUMNS_8, RECEIPT_COLUMNS_9,
                               TX_RAW_COLUMNS, _struct)
from chainsift.session import hadoop_fs

EXPORT_CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "partitionOverwriteMode": "dynamic",
}

EXPORT_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _writer(df: DataFrame, partition_col: str):
    # Ranges over (date, block) keep each task within few dates and each
    # block within one file, while a busy date spreads over several tasks.
    within = [c for c in ("block_number", "number") if c in df.columns][:1]
    return (df.repartitionByRange(partition_col, *within).write.mode("overwrite")
            .partitionBy(partition_col))


def write_export_csv(df: DataFrame, root: str, table: str, columns,
                     partition_col: str = "block_date") -> str:
    """Write ``columns`` of ``df`` as dated CSV export files of ``table``."""
    path = f"{root.rstrip('/')}/{table}"
    _writer(df.select(*columns, partition_col), partition_col).options(
        **EXPORT_CSV_WRITE).csv(path)
    return path


def read_export_csv(spark: SparkSession, path: str, layout: T.StructType,
                    empty_text: bool = True) -> DataFrame:
    """Read dated CSV export files under ``layout`` (bound by header name).

    A CSV field cannot tell NULL from '', so with ``empty_text`` every text
    column reads back as '' where the file is empty.
    """
    df = (spark.read.schema(layout).options(**EXPORT_CSV_READ).csv(path))
    if not empty_text:
        return df
    cols = [F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in layout.fields]
    return df.select(*cols, *[c for c in df.columns if c not in layout.fieldNames()])


TX_EXPORT_LAYOUT = _struct(TX_RAW_COLUMNS)


def write_export_json(df: DataFrame, root: str, table: str, columns,
                      partition_col: str = "block_date") -> str:
    """Write ``columns`` of ``df`` as dated newline-delimited JSON files."""
    path = f"{root.rstrip('/')}/{table}"
    (_writer(df.select(*columns, partition_col), partition_col)
     .option("partitionOverwriteMode", "dynamic").json(path))
    return path


LOG_EXPORT_LAYOUT = _struct(LOG_COLUMNS)


def dated(layout: T.StructType, name: str = "block_date") -> T.StructType:
    """``layout`` with the date that the folders are named by.  An export without
    rows has no such folders, so its date column is known from the layout only."""
    return T.StructType([*layout.fields, T.StructField(name, T.DateType())])


def read_export_json(spark: SparkSession, path: str, layout: T.StructType) -> DataFrame:
    """Read JSON lines by key: unknown keys are ignored, missing keys are
    NULL and a malformed line fails the read."""
    return spark.read.schema(layout).option("mode", "FAILFAST").json(path)


def with_partition_column(df: DataFrame, name: str = "block_date") -> DataFrame:
    """Type the discovered partition column as a date."""
    return df.withColumn(name, F.col(name).cast("date"))


# ------------------------------------------------------------- manifest

def write_block_manifest(ranges: DataFrame, path: str, day_col: str = "block_day") -> None:
    """One headerless ``start,end`` file per day: the block range manifest."""
    (ranges.select("start_block", "end_block", day_col)
     .repartition(day_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).option("header", "false").csv(path))


def read_block_manifest(spark: SparkSession, path: str, day=None,
                        day_col: str = "block_day") -> DataFrame:
    """The manifest read back, optionally for one day only (partition pruned)."""
    df = (spark.read.schema(f"start_block bigint, end_block bigint, {day_col} date")
          .option("header", "false").option("mode", "FAILFAST").csv(path))
    if day is not None:
        df = df.where(F.col(day_col) == F.lit(str(day)).cast("date"))
    return df.select(day_col, "start_block", "end_block")


# ------------------------------------------------- receipts, two layouts

# Concurrent first-line reads when choosing receipt layouts.
HEADER_READERS = 16

RECEIPT_HEADERS = {
    9: ",".join(RECEIPT_COLUMNS_9),
    8: ",".join(RECEIPT_COLUMNS_8),
}


def _receipt_layout(columns) -> T.StructType:
    return _struct([(c, T.LongType() if c in ("transaction_index", "block_number")
                     else T.StringType()) for c in columns])


def _data_files(spark: SparkSession, path: str):
    fs, p = hadoop_fs(spark, path)
    it = fs.listFiles(p, True)
    files = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")) and st.getLen() > 0:
            files.append(st.getPath().toString())
    return fs, files


def _first_line(spark: SparkSession, fs, file: str) -> str:
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(file))
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").rstrip("\r").replace('"', "")


def read_receipts_any_layout(spark: SparkSession, path: str) -> DataFrame:
    """Receipt CSV files of either layout, chosen per file by its header.

    Only each file's first line is read on the driver (concurrently; file
    metadata, not data); each layout's files are then read in parallel under
    their own schema.  A header naming neither layout fails the read.  Output columns
    follow the nine-column layout plus ``layout``; step_price is NULL for
    eight-column files.
    """
    fs, files = _data_files(spark, path)
    by_layout = {8: [], 9: []}
    # First lines are small, independent reads; fetch them concurrently.
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: _first_line(spark, fs, f), files))
    for f, header in zip(files, headers):
        match = [n for n, h in RECEIPT_HEADERS.items() if h == header]
        if not match:
            raise ValueError(f"receipt file {f} has an unknown header: {header[:200]!r}")
        by_layout[match[0]].append(f)
    parts = []
    base = path.rstrip("/")
    for n, cols in ((9, RECEIPT_COLUMNS_9), (8, RECEIPT_COLUMNS_8)):
        if not by_layout[n]:
            continue
        df = (spark.read.schema(_receipt_layout(cols)).options(**EXPORT_CSV_READ)
              .option("basePath", base).csv(by_layout[n]))
        out = [F.lit(n).alias("layout")]
        for c in RECEIPT_COLUMNS_9:
            if c not in cols:
                out.append(F.lit(None).cast("string").alias(c))
            elif c in ("transaction_index", "block_number"):
                out.append(F.col(c))
            else:
                out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        parts.append(df.select(*out, F.col("block_date").cast("date").alias("block_date")))
    if not parts:
        raise FileNotFoundError(f"no receipt files under {path}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ export log

def log_exported(spark: SparkSession, root: str, table: str, days: DataFrame,
                 written: DataFrame, partition_col: str = "block_date") -> None:
    """Record that ``table`` was exported for every day of ``days``, with
    its row count (0 for a day without rows).  Spark writes no folder for a
    day without rows, so this log is what tells an empty day from a missing
    export.  Appended under ``<root>/_export_log``; repeats are harmless."""
    counts = written.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
    (days.select(F.col(partition_col).cast("date").alias("block_date")).distinct()
     .join(counts.withColumnRenamed(partition_col, "block_date"), "block_date", "left")
     .select(F.lit(table).alias("table_name"), "block_date",
             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
     .write.mode("append").parquet(f"{root.rstrip('/')}/_export_log"))


def read_export_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("table_name string, block_date date, row_count bigint").parquet(
        f"{root.rstrip('/')}/_export_log")
