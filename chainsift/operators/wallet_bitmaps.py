"""Distinct active wallets of any run of days, from one set of bitmaps a day.

Wallets are numbered once, and each day keeps a bit for every wallet active on
it, in pieces of 32,768 wallets.  The union of some days' pieces counts their
distinct wallets exactly, so a week, a month or any other window needs neither
the transactions nor a distinct count of its own; a new day only adds its pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.scalar import is_wallet


def wallet_days(txs: DataFrame) -> DataFrame:
    """(wallet, day): the days on which each wallet sent a transaction."""
    return (txs.where(is_wallet("from_address"))
            .select(F.col("from_address").alias("wallet"), F.to_date("timestamp").alias("day")).distinct())


def number_wallets(days: DataFrame, after: int = -1) -> DataFrame:
    """(wallet, number) with numbers above ``after``; store them before use.

    Wallets first seen together get neighbouring numbers, so a day's bits lie in few
    pieces.  Numbers have gaps between tasks, which cost nothing.
    """
    first = days.groupBy("wallet").agg(F.min("day").alias("first"))
    return (first.sortWithinPartitions("first")
            .select("wallet", (F.monotonically_increasing_id() + after + 1).alias("number")))


def daily_bitmaps(days: DataFrame, numbers: DataFrame) -> DataFrame:
    """(day, piece, wallets): the bits of the wallets active on each day."""
    return (days.join(numbers, "wallet")
            .groupBy("day", F.bitmap_bucket_number("number").alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("wallets")))


def active_wallets(bitmaps: DataFrame, start, end, windows: dict[str, int]) -> DataFrame:
    """For every day from ``start`` to ``end``, the distinct wallets of the days up to
    it: a column for each of ``windows``, which gives their number of days.

    A task holds one piece of the wallets with at most one row a day.
    """
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    held = bitmaps.where(F.col("day").between(F.date_sub(first, max(windows.values()) - 1), last))
    asked = held.select("piece").distinct().select(
        F.explode(F.sequence(first, last)).alias("day"), "piece", F.lit(None).cast("binary").alias("wallets"),
        F.lit(True).alias("asked"))
    along = Window.partitionBy("piece").orderBy(F.unix_date("day"))
    counts = (held.select("day", "piece", "wallets", F.lit(False).alias("asked")).unionByName(asked)
              .select("day", "asked", *[F.bitmap_count(F.bitmap_or_agg("wallets").over(
                  along.rangeBetween(1 - days, 0))).alias(name) for name, days in windows.items()])
              .where("asked").groupBy("day").agg(*[F.sum(name).alias(name) for name in windows]))
    calendar = bitmaps.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    return calendar.join(counts, "day", "left").na.fill(0)
