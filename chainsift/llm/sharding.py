"""Weighted rendezvous sharding.

Every record scores every shard from a hash of (record key, shard number) and
goes to the highest score.  The choice needs no stored state, follows the
shard weights, and adding a shard moves only the records that the new shard
wins.

Edge cases: a null key is a key like any other; repeated rows land together;
a null text counts no bytes; an empty table gives an empty result; only the
named columns are read, so extra columns never clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records of one shard are numbered in this many independent pieces.
SLOT_PIECES = 1024
# Bytes that each record takes beside its text.
RECORD_OVERHEAD = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) of ``key``.

    The score ``-weight / ln(u)``, with u uniform in (0, 1) per key and shard,
    makes a shard's share of the keys proportional to its weight.  Equal
    scores go to the lower shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(2 ** 53)
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"),
                        F.lit(-shard).alias("shard"))

    best = F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))
    return -best["shard"]


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: each shard's rows numbered 0, 1, 2, ... without gaps.

    ``placed`` has an integer ``shard`` column.  A shard is cut into pieces by
    a hash of the whole row; pieces are numbered side by side and shifted by
    the rows before them, so no task orders a whole shard.  Exactly repeated
    rows are counted first and spread out again at the end, so a row repeated
    any number of times is one row to sort.
    """
    columns = placed.columns
    piece = F.pmod(F.xxhash64(*columns), F.lit(SLOT_PIECES)).alias("_piece")
    counted = placed.groupBy(*columns, piece).agg(F.count(F.lit(1)).alias("_copies"))
    # At most shards x SLOT_PIECES rows, whatever the input: small by construction.
    pieces = counted.groupBy("shard", "_piece").agg(F.sum("_copies").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_piece")
    starts = pieces.select("shard", "_piece",
                           (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"))
    within = Window.partitionBy("shard", "_piece").orderBy(*columns)
    numbered = counted.join(F.broadcast(starts), ["shard", "_piece"]).withColumn(
        "_first", F.col("_start") + F.sum("_copies").over(within) - F.col("_copies"))
    slot = F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1))
    return numbered.select(*columns, slot.alias("slot"))


def shard_manifest(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where each document is stored: (key, size, text_crc32, law, shard,
    slot, grown_shard), one row per input row.

    ``grown_shard`` is the shard after one more shard of average weight joins:
    either the same shard or the new one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(key),
        (F.octet_length(content) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"))
    return number_slots(placed).select(
        key, "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
