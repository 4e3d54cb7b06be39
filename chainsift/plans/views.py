"""The slim transaction view and the two rolling periods.

``reduced_transactions`` keeps one row per hash with destination, sender,
value, payload and a real event time.  ``current_period`` is the wallet-sent
rows of the 30 days up to a report date, both midnights included;
``previous_period`` the 30 days before that, ending at midnight 31 days
before the report date, so the day between them belongs to neither.
``refresh_views`` materialises all three, the periods split by transaction
date so readers prune by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.scalar import event_time, is_wallet, period_start
from chainsift.operators.clean import clean_transactions
from chainsift.operators.dedup import latest_per_hash

REDUCED_COLUMNS = ["to_address", "from_address", "value", "timestamp", "data_type", "data"]

DEFAULT_AS_OF = "2024-03-01"


def transactions_by_hash(raw_txs: DataFrame, columns) -> DataFrame:
    """Clean transactions, one per hash, with ``timestamp`` as event time.

    Only ``columns`` (plus the ordering keys the choice needs) are read, so a
    report that never looks at payloads never scans them.
    """
    cols = list(columns)
    picked = latest_per_hash(clean_transactions(raw_txs), cols)
    if "timestamp" in cols:
        picked = picked.withColumn("timestamp", event_time("timestamp"))
    return picked.select(*cols)


def reduced_transactions(raw_txs: DataFrame) -> DataFrame:
    """One row per loaded transaction: to, from, value, event time, payload."""
    return transactions_by_hash(raw_txs, REDUCED_COLUMNS)


def in_period(reduced: DataFrame, as_of, first_day: int, last_day: int) -> DataFrame:
    """Wallet-sent rows from midnight ``first_day`` days before ``as_of`` to
    midnight ``last_day`` days before it, both bounds included.

    Of rows stored by ``tx_date``, only the dates of the period are read."""
    lo, hi = period_start(as_of, first_day), period_start(as_of, last_day)
    if "tx_date" in reduced.columns:
        as_of_day = F.lit(str(as_of)).cast("date")
        reduced = reduced.where(F.col("tx_date").between(F.date_sub(as_of_day, first_day),
                                                         F.date_sub(as_of_day, last_day)))
    return reduced.where(is_wallet("from_address") & F.col("timestamp").between(lo, hi))


def current_period(reduced: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return in_period(reduced, as_of, days, 0)


def previous_period(reduced: DataFrame, as_of=DEFAULT_AS_OF, first_day: int = 60,
                    last_day: int = 31) -> DataFrame:
    return in_period(reduced, as_of, first_day, last_day)


def by_date(rows: DataFrame) -> DataFrame:
    """``rows`` laid out for writing by ``tx_date``: each task holds few dates, and
    a busy date spreads over several tasks once Spark has seen its size."""
    return rows.hint("rebalance", F.col("tx_date"))


def refresh_views(spark: SparkSession, raw_txs: DataFrame, root: str,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write ``reduced_trans`` in full, then both periods derived from the
    written copy, each split by ``tx_date``.  Returns (view, row_count)."""
    reduced_path = f"{root}/reduced_trans"
    (reduced_transactions(raw_txs)
     .withColumn("tx_date", F.to_date("timestamp")).transform(by_date)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tx_date").parquet(reduced_path))
    stored = spark.read.parquet(reduced_path)
    views = {}
    for name, (first, last) in {"current_period": (30, 0), "previous_period": (60, 31)}.items():
        period = in_period(stored, as_of, first, last)
        path = f"{root}/{name}"
        period.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tx_date").parquet(path)
        views[name] = path
    counts = [spark.read.parquet(reduced_path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("reduced_trans").alias("view"), "row_count")]
    for name, path in views.items():
        # An empty period writes no data file, so the schema is given.
        counts.append(spark.read.schema(stored.schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("view"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored view without its partition column."""
    schema = spark.read.parquet(f"{root}/reduced_trans").schema
    return spark.read.schema(schema).parquet(f"{root}/{name}").drop("tx_date")
