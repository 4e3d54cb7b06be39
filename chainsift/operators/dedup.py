"""One row per transaction hash.

A loaded transactions table holds each hash once.  When an export repeats a
hash (exact repeats, or a re-inclusion in a later block) the row kept is the
one in the greatest block_number, then the greatest transaction_index; among
rows that still differ, the smallest timestamp, then from_address, then
to_address, NULL first.

The choice is an aggregation - ``min`` of a struct ordered by those keys -
rather than a ``row_number`` window: the aggregate combines map-side, so a
hash repeated in millions of rows never lands whole in one task, and only
the requested columns travel through the shuffle.

Almost every hash occurs once, so the wide rows need not travel at all:
hashes are first counted on that column alone (a narrow, map-side-combined
aggregate).  Rows of unrepeated hashes pass through untouched and only the
others are aggregated.  The repeated hashes are broadcast when they are proven
few, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.schemas import TX_TYPED
from chainsift.session import BROADCAST_ROW_LIMIT, bounded_broadcast, ensure_checkpoint_dir

_ORDER = ["block_number", "transaction_index", "timestamp", "from_address", "to_address"]


def latest_per_hash(clean: DataFrame, columns=None,
                    max_repeated: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per ``hash`` from typed transactions, with ``columns`` kept.

    ``columns`` defaults to every typed column.  Columns beyond the ordering
    keys break remaining ties in the table's column order, so the same row
    wins whichever columns are requested whenever the keys decide.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    wanted = list([f.name for f in TX_TYPED.fields] if columns is None else columns)
    names = ["hash"] + [c for c in wanted if c != "hash"]
    # Stored, because its size is checked and both joins below read it.
    repeated = bounded_broadcast(
        clean.groupBy("hash").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("hash").checkpoint(), max_repeated)
    return (clean.join(repeated, "hash", "left_anti").select(*names)
            .unionByName(_pick(clean.join(repeated, "hash", "left_semi"), wanted)))


def _pick(clean: DataFrame, wanted) -> DataFrame:
    """``min(struct)`` over the ordering keys, per hash."""
    all_cols = [f.name for f in TX_TYPED.fields]
    extra = [c for c in all_cols if c in wanted and c not in _ORDER and c != "hash"]
    key = F.struct(
        (-F.col("block_number")).alias("nb"),
        (-F.col("transaction_index")).alias("nti"),
        F.col("timestamp").alias("ts"),
        F.col("from_address").alias("fa"),
        F.col("to_address").alias("ta"),
        *[F.col(c).alias(f"x{i}") for i, c in enumerate(extra)],
    )
    best = clean.groupBy("hash").agg(F.min(key).alias("w"))
    out = {
        "hash": F.col("hash"),
        "block_number": -F.col("w.nb"),
        "transaction_index": -F.col("w.nti"),
        "timestamp": F.col("w.ts"),
        "from_address": F.col("w.fa"),
        "to_address": F.col("w.ta"),
    }
    for i, c in enumerate(extra):
        out[c] = F.col(f"w.x{i}")
    names = ["hash"] + [c for c in wanted if c != "hash"]
    return best.select(*[out[c].alias(c) for c in names])


def distinct_rows(df: DataFrame, max_repeated: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df.distinct()``, without shuffling rows that cannot be repeats.

    Exact repeats share a 64-bit hash of the whole row, so a row whose hash
    occurs once is unique and passes through.  Only rows with a shared hash
    (repeats, or rare collisions) go through an exact ``distinct``.  The shared
    hashes are broadcast when they are proven few, and joined by shuffle otherwise.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    tagged = df.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in cols]))
    shared = bounded_broadcast(
        tagged.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("_row_hash").checkpoint(), max_repeated)
    return (tagged.join(shared, "_row_hash", "left_anti").select(*cols)
            .unionByName(tagged.join(shared, "_row_hash", "left_semi").select(*cols).distinct()))
