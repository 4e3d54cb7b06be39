"""Block-header analytics: block times, date ranges, intervals, validators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import epoch_seconds


def block_times(blocks: DataFrame) -> DataFrame:
    """(number, seconds, block_day) per row, from mixed-resolution epochs."""
    secs = epoch_seconds("timestamp")
    return blocks.select("number", secs.alias("seconds"),
                         F.to_date(F.timestamp_seconds(secs)).alias("block_day"))


def block_range_by_day(blocks: DataFrame) -> DataFrame:
    """First and last block of every UTC day of block time.

    Repeats and forks do not change a minimum or maximum, so no
    de-duplication is needed; the aggregate combines map-side.
    """
    return (block_times(blocks).where(F.col("block_day").isNotNull())
            .groupBy("block_day")
            .agg(F.min("number").alias("start_block"), F.max("number").alias("end_block")))


# A day has about 43,200 blocks, one every two seconds: a hole of this length
# lies between chains or tables, not within a day.
HOLE = 100_000


def export_ranges(blocks: DataFrame) -> DataFrame:
    """Heights to export for every day: ``block_range_by_day``, cut at multiples
    of ``HOLE`` and without the pieces in which no block is known at all.

    One block with a wrong time or height would otherwise make a day's range as
    long as the chain, or far longer.
    """
    piece = F.floor(F.col("number") / HOLE) * HOLE
    known = blocks.where(F.col("number").isNotNull()).select(piece.alias("piece")).distinct()
    days = F.broadcast(block_range_by_day(blocks))  # one row for each day
    last = F.col("piece") + HOLE - 1
    return known.join(days, (F.col("start_block") <= last) & (F.col("end_block") >= F.col("piece"))).select(
        "block_day", F.greatest("start_block", "piece").alias("start_block"), F.least("end_block", last).alias("end_block"))


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Daily count, min, max and mean of seconds between consecutive heights.

    Each height keeps its smallest block time; a height is paired with the
    one below it by an equi-join on ``number - 1``, which Spark distributes,
    instead of a window ordered over the whole chain.
    """
    per_number = (block_times(blocks).groupBy("number")
                  .agg(F.min("seconds").alias("seconds")))
    prev = per_number.select((F.col("number") + 1).alias("number"),
                             F.col("seconds").alias("prev_seconds"))
    pairs = per_number.join(prev, "number", "inner").select(
        F.to_date(F.timestamp_seconds("seconds")).alias("block_day"),
        (F.col("seconds") - F.col("prev_seconds")).alias("interval"))
    return (pairs.groupBy("block_day")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.min("interval").alias("min_interval"),
                 F.max("interval").alias("max_interval"),
                 F.avg("interval").alias("avg_interval")))


def validator_block_counts(blocks: DataFrame) -> DataFrame:
    """Blocks per validator, first and last height, and heights without a
    next leader.  Distinct counts make exact repeats harmless."""
    no_leader = F.col("next_leader").isNull() | (F.col("next_leader") == "")
    return (blocks.where(F.col("peer_id").isNotNull())
            .groupBy("peer_id")
            .agg(F.count_distinct("number").alias("blocks"),
                 F.min("number").alias("first_block"),
                 F.max("number").alias("last_block"),
                 F.count_distinct(F.when(no_leader, F.col("number"))).alias("no_next_leader")))


def block_fullness_daily(txs: DataFrame, clean_receipts: DataFrame) -> DataFrame:
    """Per export date: blocks with transactions, transactions per block
    (mean and maximum) and steps used per block (mean and maximum).

    Transactions are one per hash as loaded; steps come from clean receipts,
    exact repeats counted once, matched to their block by block_number.
    """
    per_block_tx = (txs.groupBy("block_date", "block_number")
                    .agg(F.count(F.lit(1)).alias("txs")))
    steps = (clean_receipts.select("transaction_hash", "transaction_index", "block_number",
                                   "step_used").distinct()
             .groupBy("block_number").agg(F.sum("step_used").alias("steps")))
    per_block = per_block_tx.join(steps, "block_number", "left")
    zero = F.lit(0).cast("decimal(38,0)")
    return (per_block.groupBy("block_date")
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.avg("txs").alias("avg_tx_per_block"),
                 F.max("txs").alias("max_tx_per_block"),
                 F.avg(F.coalesce("steps", zero).cast("double")).alias("avg_steps_per_block"),
                 F.max(F.coalesce("steps", zero)).cast("decimal(38,0)")
                 .alias("max_steps_per_block")))


def leader_handoff_misses(blocks: DataFrame) -> DataFrame:
    """Per named next leader: hand-offs and how many it missed.

    A block names the validator expected to produce the next height.  For
    every distinct (height, named leader) whose next height was exported,
    the hand-off is missed when no row of the next height has that leader
    as its producer.  Exact repeats count once; fork rows each count.  All
    steps are equi-joins on (height, validator), so no step orders the chain.
    """
    b = blocks.select("number", "peer_id", "next_leader").distinct()
    named = (b.where(F.col("next_leader").isNotNull() & (F.col("next_leader") != ""))
             .select("number", "next_leader").distinct())
    next_exists = b.select((F.col("number") - 1).alias("number")).distinct()
    producers = (b.where(F.col("peer_id").isNotNull())
                 .select((F.col("number") - 1).alias("number"),
                         F.col("peer_id").alias("next_leader"), F.lit(1).alias("_made"))
                 .distinct())
    handoffs = named.join(next_exists, "number", "left_semi")
    return (handoffs.join(producers, ["number", "next_leader"], "left")
            .groupBy("next_leader")
            .agg(F.count(F.lit(1)).alias("handoffs"),
                 F.sum(F.when(F.col("_made").isNull(), 1).otherwise(0)).cast("bigint")
                 .alias("missed")))
