"""Approximate aggregates for dashboards over full history.

All three are mergeable sketches evaluated as ordinary aggregates: each task
builds a partial sketch, partial sketches merge after the shuffle, and no
group's rows are ever held together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import is_wallet
from chainsift.session import bounded_broadcast, ensure_checkpoint_dir


def approx_active_wallets_daily(txs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact transaction count and a HyperLogLog++ estimate of
    distinct wallet senders (relative standard deviation ``rsd``; small
    counts are exact in its sparse mode)."""
    return (txs.withColumn("day", F.to_date("timestamp")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.approx_count_distinct(
                     F.when(is_wallet("from_address"), F.col("from_address")), rsd)
                 .cast("bigint").alias("approx_wallet_senders")))


def approx_value_quantiles(txs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, over positive values: exact count and approximate median,
    90th and 99th percentile (Greenwald-Khanna; rank error about n/accuracy).

    The sketch works on doubles, which cannot hold every 38-digit amount, so
    its results are cut points: each percentile is then the smallest actual
    value at or above its cut, found by a second map-side-combined
    aggregation against the one-row-per-day cut table.  Every returned
    percentile is therefore a value that occurs in the day's data.
    """
    ensure_checkpoint_dir(txs.sparkSession)
    base = (txs.where(F.col("value") > 0)
            .select(F.to_date("timestamp").alias("day"), "value",
                    F.col("value").cast("double").alias("_v")))
    cuts = (base.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .checkpoint())  # a row for each day, counted and joined below
    picked = base.join(bounded_broadcast(cuts), "day")
    return (picked.groupBy("day", "n")
            .agg(*[F.min(F.when(F.col("_v") >= F.col("q")[i], F.col("value")))
                   .cast("decimal(38,0)").alias(name)
                   for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_destinations(txs: DataFrame, share: float = 0.01,
                            max_tracked: int = 10000) -> DataFrame:
    """Destinations receiving at least ``share`` of all transactions, with
    counts from a frequent-items sketch tracking ``max_tracked`` items.

    At most 1/share destinations can reach the share, so asking the sketch
    for twice that many keeps every qualifying one; its count error is a
    small fraction of all rows (about 3.5 / max_tracked).
    """
    total = txs.agg(F.count(F.lit(1))).scalar()
    k = int(2 / share) + 1
    top = (txs.where(F.col("to_address").isNotNull())
           .agg(F.expr(f"approx_top_k(to_address, {k}, {max_tracked})").alias("top"))
           .select(F.inline("top")))
    item, count = top.columns[0], top.columns[1]
    return (top.select(F.col(item).alias("to_address"),
                       F.col(count).cast("bigint").alias("approx_count"))
            .where(F.col("approx_count") >= F.lit(share) * total))
