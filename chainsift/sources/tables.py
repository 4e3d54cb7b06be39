"""Reading the export tables from a folder of Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(root, name))


def scan_date(df: DataFrame, date, column: str = "block_date") -> DataFrame:
    """Rows of one export date.  The filter reaches the Parquet scan, so a
    table partitioned by ``block_date`` reads one folder and a flat file
    skips row groups by their statistics."""
    return df.where(F.col(column) == F.lit(str(date)).cast("date"))
