"""Exporting dates from a chain node into dated files, and backfills.

``export_blocks_and_transactions`` fetches every height of the given days'
block ranges, stores the responses once, splits them into blocks and
transactions and writes both as dated CSV export files.
``export_receipts_and_logs`` does the same for the receipts and logs of the
exported transaction hashes.  ``backfill`` re-exports a range of dates,
optionally one table pair only, and merges the transactions into the
loaded table by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators.clean import clean_transactions, rejected_transactions
from chainsift.plans.loads import replace_by_block
from chainsift.schemas import BLOCK_COLUMNS, LOG_COLUMNS, RECEIPT_COLUMNS_9, TX_RAW_COLUMNS
from chainsift.sources import export_files as X
from chainsift.sources import extract as XT

BLOCK_LAYOUT = X._struct(BLOCK_COLUMNS)


def export_blocks_and_transactions(spark: SparkSession, ranges: DataFrame, fetch, providers,
                                   export_root: str, work: str, workers: int = 10,
                                   batch_size: int = 10) -> dict:
    """Fetch the heights of ``ranges`` (block_day, start_block, end_block)
    and write blocks and transactions under their day.  Returns the paths."""
    numbers = XT.block_numbers(ranges)
    responses = f"{work}/block_responses"
    fetched = XT.extract_blocks(numbers, fetch, providers, workers, batch_size,
                                carry=["block_date"])
    fetched.write.mode("overwrite").parquet(responses)
    stored = spark.read.schema(fetched.schema).parquet(responses)
    blocks, txs = XT.split_blocks(stored, F.col("block_date"))
    paths = {
        "blocks": X.write_export_csv(blocks, export_root, "blocks",
                                     [n for n, _ in BLOCK_COLUMNS]),
        "transactions": X.write_export_csv(txs, export_root, "transactions",
                                           [n for n, _ in TX_RAW_COLUMNS]),
    }
    days = ranges.select(F.col("block_day").alias("block_date"))
    X.log_exported(spark, export_root, "blocks", days,
                   read_exported_blocks(spark, paths["blocks"]))
    X.log_exported(spark, export_root, "transactions", days,
                   read_exported_transactions(spark, paths["transactions"]))
    return paths


def export_receipts_and_logs(spark: SparkSession, hashes: DataFrame, fetch, providers,
                             export_root: str, work: str, workers: int = 10,
                             batch_size: int = 10) -> dict:
    """Fetch the receipt and logs of every (hash, block_date) in ``hashes``
    and write receipts (CSV) and logs (JSON lines) under that date."""
    responses = f"{work}/receipt_responses"
    fetched = XT.extract_receipts(hashes, fetch, providers, workers, batch_size,
                                  carry=["block_date"])
    fetched.write.mode("overwrite").parquet(responses)
    stored = spark.read.schema(fetched.schema).parquet(responses)
    receipts, logs = XT.split_receipts(stored)
    paths = {
        "receipts": X.write_export_csv(receipts, export_root, "receipts", RECEIPT_COLUMNS_9),
        "logs": X.write_export_json(logs, export_root, "logs", [n for n, _ in LOG_COLUMNS]),
    }
    days = hashes.select("block_date")
    X.log_exported(spark, export_root, "receipts", days,
                   spark.read.parquet(responses).select("block_date"))
    X.log_exported(spark, export_root, "logs", days,
                   X.read_export_json(spark, paths["logs"], X.dated(X.LOG_EXPORT_LAYOUT))
                   .select("block_date"))
    return paths


def read_exported_blocks(spark: SparkSession, path: str) -> DataFrame:
    return X.read_export_csv(spark, path, X.dated(BLOCK_LAYOUT))


def read_exported_transactions(spark: SparkSession, path: str) -> DataFrame:
    return X.read_export_csv(spark, path, X.dated(X.TX_EXPORT_LAYOUT))


def backfill(spark: SparkSession, ranges: DataFrame, start, end, fetch_blocks,
             block_providers, fetch_receipts, receipt_providers, export_root: str,
             table: str, work: str,
             tables=("blocks_and_transactions", "receipts_and_logs"),
             workers: int = 10, batch_size: int = 10) -> list:
    """Re-export the days from ``start`` to ``end`` and merge their
    transactions into ``table`` by block.  ``tables`` picks the table pairs
    to export.  Returns the rows that the merge replaced and added."""
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = ranges.where(F.col("block_day").between(lo, hi))
    merged = None
    if "blocks_and_transactions" in tables:
        paths = export_blocks_and_transactions(spark, days, fetch_blocks, block_providers,
                                               export_root, work, workers, batch_size)
        raw = read_exported_transactions(spark, paths["transactions"]).where(
            F.col("block_date").between(lo, hi))
        rejected_transactions(raw).write.mode("overwrite").parquet(f"{work}/quarantine")
        merged = replace_by_block(spark, table, clean_transactions(raw))
    if "receipts_and_logs" in tables:
        txs = read_exported_transactions(spark, f"{export_root}/transactions").where(
            F.col("block_date").between(lo, hi))
        export_receipts_and_logs(spark, txs.select("hash", "block_date"), fetch_receipts,
                                 receipt_providers, export_root, work, workers, batch_size)
    return merged.changes["rows"] if merged else [0, 0]
