"""Data checks on export tables.  Each returns the offending keys or rows.

Repeated-key checks first find the repeated keys with a narrow aggregation
(keys only, combined map-side), then compare full rows only for those keys.
The repeated keys are broadcast when their count is proven small, so the
wide columns of the many unrepeated rows never cross the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.scalar import is_wallet
from chainsift.operators.dedup import distinct_rows
from chainsift.schemas import EXPORT_TABLES, REQUIRED
from chainsift.session import bounded_broadcast, ensure_checkpoint_dir


def _semi(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    return df.join(bounded_broadcast(keys_df), on, "left_semi")


def repeated_keys(df: DataFrame, keys, extra_counts=None) -> DataFrame:
    """Per key occurring in two or more rows: the key, row_count and
    distinct_rows (distinct full rows; NULLs compare equal)."""
    keys = list(keys)
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1))
    rows = _semi(df, repeated.select(*keys), keys)
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("distinct_rows")] + list(extra_counts or [])
    detail = per_row.groupBy(*keys).agg(*aggs)
    return repeated.join(detail, keys, "inner")


def duplicate_transaction_keys(txs: DataFrame) -> DataFrame:
    out = repeated_keys(txs, ["hash"],
                        [F.count_distinct("block_number").alias("block_count")])
    return out.select("hash", "row_count", "distinct_rows", "block_count")


def duplicate_block_numbers(blocks: DataFrame) -> DataFrame:
    out = repeated_keys(blocks, ["number"], [F.count_distinct("hash").alias("hash_count")])
    return out.select("number", "row_count", "hash_count", "distinct_rows")


def duplicate_receipt_keys(receipts: DataFrame) -> DataFrame:
    out = repeated_keys(receipts, ["transaction_hash", "transaction_index"])
    return out.select("transaction_hash", "transaction_index", "row_count", "distinct_rows")


def duplicate_log_keys(logs: DataFrame) -> DataFrame:
    out = repeated_keys(logs, ["log_index", "transaction_hash", "transaction_index"])
    return out.select("log_index", "transaction_hash", "transaction_index", "row_count",
                      "distinct_rows")


def duplicate_label_addresses(labels: DataFrame) -> DataFrame:
    """Addresses labelled more than once, with their distinct names sorted."""
    return (labels.where(F.col("address").isNotNull())
            .groupBy("address")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("row_count") > 1))


def missing_required_fields(tables: dict) -> DataFrame:
    """Rows lacking a required column (NULL only), per table, repeats kept."""
    out = None
    for name in EXPORT_TABLES:
        df = tables[name]
        cols = REQUIRED[name]
        any_null = F.col(cols[0]).isNull()
        for c in cols[1:]:
            any_null = any_null | F.col(c).isNull()
        joined = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        part = (df.where(any_null)
                .select(F.lit(name).alias("table_name"), "block_date",
                        F.split(joined, ",").alias("missing")))
        out = part if out is None else out.unionByName(part)
    return out


def missing_export_dates(tables: dict, start, end, export_log: DataFrame | None = None
                         ) -> DataFrame:
    """(table_name, block_date) pairs in [start, end] with no exported row.

    The calendar is generated (one row per table and day); the dates present
    come from a per-table distinct on block_date, which combines map-side.
    With ``export_log`` (table_name, block_date, ...), a day the exporter
    logged as done counts as present even when it had no rows.
    """
    spark = next(iter(tables.values())).sparkSession
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    calendar = (spark.range(1)
                .select(F.explode(F.array(*[F.lit(t) for t in EXPORT_TABLES])).alias("table_name"),
                        F.explode(F.sequence(lo, hi)).alias("block_date")))
    present = None
    for name in EXPORT_TABLES:
        part = (tables[name].where(F.col("block_date").between(lo, hi))
                .select(F.lit(name).alias("table_name"), "block_date").distinct())
        present = part if present is None else present.unionByName(part)
    if export_log is not None:
        present = present.unionByName(export_log.select("table_name", "block_date"))
    return calendar.join(present, ["table_name", "block_date"], "left_anti")


def key_conflicts(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Batch rows whose hash is already loaded; each batch row at most once.

    The batch is the small side: its distinct hashes filter the loaded table
    (broadcast when proven small), and only matching hashes come back.
    """
    batch_hashes = batch.select("hash").distinct()
    loaded_hits = _semi(loaded.select("hash"), batch_hashes, ["hash"]).distinct()
    return batch.join(loaded_hits, "hash", "left_semi").select(*batch.columns)


def drop_replaced_blocks(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Loaded rows whose block_number occurs in no batch row."""
    blocks = batch.select("block_number").distinct()
    return loaded.join(bounded_broadcast(blocks), "block_number", "left_anti").select(
        *loaded.columns)


def orphan_transactions(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct (hash, block_number, block_date) whose block header is absent."""
    numbers = blocks.select(F.col("number").alias("block_number")).distinct()
    return (txs.select("hash", "block_number", "block_date").distinct()
            .join(numbers, "block_number", "left_anti")
            .select("hash", "block_number", "block_date"))


def missing_receipts(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (hash, block_number) with no receipt in the same block."""
    have = receipts.select(F.col("transaction_hash").alias("hash"), "block_number").distinct()
    return (txs.groupBy("hash", "block_number").agg(F.min("block_date").alias("block_date"))
            .join(have, ["hash", "block_number"], "left_anti"))


def chain_continuity(blocks: DataFrame) -> DataFrame:
    """(number, issue) for height gaps, forks and broken parent links.

    One distinct (number, hash, parent_hash) table feeds every rule.  A
    height links to the one below when one of its parent hashes equals one
    of that height's hashes: a semi-join of (number, parent_hash) against
    (number + 1, hash).  Per height, one aggregate then counts hashes and
    links; a height with no row below (other than the lowest) is a gap.
    All steps are equi-joins and aggregates, so no step orders the chain or
    gathers a height's rows into a list.
    """
    b = blocks.select("number", "hash", "parent_hash").distinct()
    below = b.select((F.col("number") + 1).alias("number"),
                     F.col("hash").alias("parent_hash"))
    linked = b.join(below, ["number", "parent_hash"], "left_semi").select(
        "number", F.lit(1).alias("_linked"))
    has_below = below.select("number").distinct().select("number", F.lit(1).alias("_below"))
    per = (b.groupBy("number").agg(F.count_distinct("hash").alias("hash_count"))
           .join(has_below, "number", "left")
           .join(linked.distinct(), "number", "left"))
    lowest = b.agg(F.min("number")).scalar()
    issues = F.array_compact(F.array(
        F.when(F.col("_below").isNull() & (F.col("number") > lowest), F.lit("gap")),
        F.when(F.col("hash_count") > 1, F.lit("fork")),
        F.when(F.col("_below").isNotNull() & F.col("_linked").isNull(), F.lit("broken_link"))))
    return per.select("number", F.explode(issues).alias("issue"))


def sender_nonce_gaps(txs: DataFrame) -> DataFrame:
    """Nonces that a wallet skipped or used more than once.

    Nonces are whole numbers of any length, kept as text.  A gap starts at a
    nonce whose successor is missing and ends at one that succeeds none; only
    these few are put in order per wallet, so a busy wallet stays spread.
    """
    whole = F.regexp_replace("nonce", r"^0+(?=.)", "")
    used = (txs.where(is_wallet("from_address") & F.col("nonce").rlike(r"^[0-9]+\z"))
            .groupBy("from_address", whole.alias("nonce"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("hash").alias("hash_count")))
    head = F.regexp_replace("nonce", r"9+\z", "")
    raised = F.when(head == "", F.lit("1")).otherwise(F.concat(
        F.expr("left(_head, length(_head) - 1)"), (F.right("_head", F.lit(1)).cast("int") + 1).cast("string")))
    after = (used.withColumn("_head", head)
             .select("from_address", F.col("nonce").alias("before"), F.concat(
                 raised, F.expr("repeat('0', length(nonce) - length(_head))")).alias("nonce")))
    starts = (after.join(used, ["from_address", "nonce"], "left_anti")
              .select("from_address", F.col("before").alias("nonce"), F.lit(1).alias("start")))
    ends = (used.join(after, ["from_address", "nonce"], "left_anti")
            .select("from_address", "nonce", F.lit(0).alias("start")))
    order = Window.partitionBy("from_address").orderBy(F.length("nonce"), "nonce", "start")
    skipped = (starts.unionByName(ends).withColumn("next_nonce", F.lead("nonce").over(order))
               .where((F.col("start") == 1) & F.col("next_nonce").isNotNull())
               .join(used, ["from_address", "nonce"])
               .select("from_address", F.lit("skipped").alias("issue"), "nonce", "next_nonce",
                       "row_count", "hash_count"))
    reused = used.where("row_count > 1").select(
        "from_address", F.lit("reused").alias("issue"), "nonce",
        F.lit(None).cast("string").alias("next_nonce"), "row_count", "hash_count")
    return skipped.unionByName(reused)


def _totals(table: DataFrame, block: str) -> list[Column]:
    texts = [c for c, t in table.dtypes if t == "string"]
    return [F.count(F.lit(1)).alias("row_count"), F.count_distinct(block).alias("blocks"),
            F.coalesce(F.sum(sum(F.col(c).isNull().cast("bigint") for c in texts)), F.lit(0)).alias("null_texts"),
            F.coalesce(F.sum(sum(F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c in texts)),
                       F.lit(0)).alias("text_bytes")]


def load_totals(table: DataFrame, name: str, block: str) -> DataFrame:
    """Control totals of a loaded table per block_date: rows, distinct blocks,
    NULL texts and the bytes of all other texts."""
    return table.groupBy("block_date").agg(*_totals(table, block)).select(
        F.lit(name).alias("table_name"), "block_date", "row_count", "blocks", "null_texts", "text_bytes")


def table_totals(table: DataFrame, block: str) -> DataFrame:
    """The same totals of the whole table, as one row."""
    return table.agg(*_totals(table, block))


def reexport_differences(loaded: DataFrame, again: DataFrame, name: str, block: str,
                         item: dict[str, str | None]) -> DataFrame:
    """What a re-export adds, removes or changes within the blocks it holds.

    ``item`` maps the output columns hash and log_index to the columns that,
    with the block number, name one item of the table (None: not part of it).
    Exact repeated rows count once; two sets of rows are compared as wholes.
    """
    heights = again.where(F.col(block).isNotNull()).select(block).distinct()
    columns = sorted(again.columns)
    keys = [block] + [c for c in item.values() if c]
    # One row per distinct row of either export, marked with where it occurs.
    rows = (loaded.join(heights, block, "left_semi").withColumn("_new", F.lit(False))
            .unionByName(again.where(F.col(block).isNotNull()).withColumn("_new", F.lit(True)))
            .groupBy(*columns).agg(F.bool_or("_new").alias("_new"),
                                   F.bool_or(~F.col("_new")).alias("_old")))

    def values(column: str, side: str):  # a struct keeps NULL in the set
        return F.array_sort(F.collect_set(F.when(F.col(side), F.struct(column))))

    compared = [c for c in columns if c not in keys]
    items = rows.groupBy(*keys).agg(
        F.bool_or("_old").alias("_had"), F.bool_or("_new").alias("_has"),
        F.bool_and(F.col("_old") & F.col("_new")).alias("_same"),
        F.array_compact(F.array(*[F.when(values(c, "_old") != values(c, "_new"), F.lit(c))
                                  for c in compared])).alias("_columns"))
    change = (F.when(~F.col("_had"), "added").when(~F.col("_has"), "removed").otherwise("changed"))
    types = {"hash": "string", "log_index": "bigint"}
    return items.where(~F.col("_same")).select(
        F.lit(name).alias("table_name"), F.col(block).alias("block_number"),
        *[(F.col(c) if c else F.lit(None)).cast(types[out]).alias(out) for out, c in item.items()],
        change.alias("change"),
        F.when(change == "changed", F.col("_columns")).alias("changed_columns"))


# Heights that are put in order together, in one task.
HEIGHTS_TOGETHER = 100_000


def _numbered_from_zero(index: str) -> Column:
    """Whether a group's distinct values are 0, 1, 2 and so on."""
    return (F.min(index) == 0) & (F.max(index) == F.count_distinct(index) - 1)


def blocks_to_reexport(blocks: DataFrame, txs: DataFrame, receipts: DataFrame, logs: DataFrame,
                       clean_receipts: DataFrame) -> DataFrame:
    """(start_block, end_block, faults): the longest runs of heights whose exports
    are incomplete or disagree, with the tables at fault.

    ``blocks`` must hold every height once, without forks; ``txs`` and ``logs``
    count up from zero in each block; every transaction has a readable receipt
    in its block, and receipts add up their steps.  ``clean_receipts`` are the
    readable ones of ``receipts``.

    Only heights that some table holds are worked through: a run lies between two
    sound heights, so the heights that no table holds follow from its length.
    """
    ensure_checkpoint_dir(blocks.sparkSession)
    up_to = Window.partitionBy("block_number").orderBy("transaction_index")  # ties included
    steps = (distinct_rows(clean_receipts)
             .select("block_number", "transaction_index", "step_used", "cumulative_step_used")
             .withColumn("steps", F.try_sum("step_used").over(up_to)))
    found = [
        blocks.groupBy(F.col("number").alias("block_number")).agg((F.count_distinct("hash") <= 1).alias("blocks")),
        txs.groupBy("block_number").agg(_numbered_from_zero("transaction_index").alias("transactions")),
        logs.groupBy("block_number").agg(_numbered_from_zero("log_index").alias("logs")),
        receipts.groupBy("block_number").agg(F.count(F.lit(1)).alias("unreadable")),
        clean_receipts.groupBy("block_number").agg((-F.count(F.lit(1))).alias("unreadable")),
        missing_receipts(txs, receipts).select("block_number", F.lit(True).alias("receipts")),
        steps.where(~F.col("steps").eqNullSafe(F.col("cumulative_step_used")))
        .select("block_number", F.lit(True).alias("receipts")),
    ]
    faults = {"blocks": ~F.coalesce("blocks", F.lit(False)), "transactions": ~F.coalesce("transactions", F.lit(False)),
              "receipts": F.coalesce("receipts", F.lit(False)) | (F.coalesce("unreadable", F.lit(0)) != 0),
              "logs": ~F.coalesce("logs", F.lit(True))}
    heights = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
               .where(F.col("block_number").isNotNull()).groupBy("block_number")
               .agg(*[F.max(c).alias(c) for c in faults], F.sum("unreadable").alias("unreadable"))
               .select("block_number", *[f.alias(n) for n, f in faults.items()],
                       F.floor(F.col("block_number") / HEIGHTS_TOGETHER).alias("stretch"))
               .withColumn("sound", F.when(~F.expr(" OR ".join(faults)), F.col("block_number"))).checkpoint())
    # The last sound height below each one, first within its stretch, then from the stretches before.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each stretch
    carried = (heights.groupBy("stretch").agg(F.max("sound").alias("last"))
               .select("stretch", F.max("last").over(earlier).alias("carried")))
    below = Window.partitionBy("stretch").orderBy("block_number").rowsBetween(Window.unboundedPreceding, -1)
    runs = (heights.withColumn("below", F.max("sound").over(below)).join(carried, "stretch")
            .groupBy(F.coalesce("below", "carried").alias("below"))
            .agg(F.min("block_number").alias("first"), F.max("block_number").alias("last"),
                 F.min("sound").alias("above"), F.count_if(F.col("sound").isNull()).alias("held"),
                 *[F.max(n).alias(n) for n in faults])
            .withColumn("start_block", F.coalesce(F.col("below") + 1, "first"))
            .withColumn("end_block", F.coalesce(F.col("above") - 1, "last"))
            .where("start_block <= end_block"))
    absent = F.col("end_block") - F.col("start_block") + 1 > F.col("held")
    at_fault = {n: F.col(n) | absent if n in ("blocks", "transactions") else F.col(n) for n in faults}
    return runs.select("start_block", "end_block",
                       F.array_compact(F.array(*[F.when(f, F.lit(n)) for n, f in at_fault.items()])).alias("faults"))
