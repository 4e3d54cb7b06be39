"""Wallet and destination activity over the slim transaction view.

Inputs are one-row-per-hash transactions with ``timestamp`` as event time
(see ``plans.views.transactions_by_hash``).  Days are UTC dates of event
time.  Distinct counts are exact; Spark plans them as a shuffle on
(group, value) followed by a second, map-side-combined aggregation, so a
destination receiving a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsift.functions.scalar import exact_sum, is_wallet
from chainsift.operators.dedup import distinct_rows
from chainsift.session import bounded_broadcast

SUCCESS = ("1", "0x1")
FAILURE = ("0", "0x0")


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("timestamp"))


def daily_activity(txs: DataFrame) -> DataFrame:
    """Per day: transactions, wallet senders, senders and destinations."""
    return (_day(txs).groupBy("day")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct(F.when(is_wallet("from_address"), F.col("from_address")))
                 .alias("wallet_senders"),
                 F.count_distinct("from_address").alias("senders"),
                 F.count_distinct("to_address").alias("destinations")))


def daily_new_wallets(txs: DataFrame) -> DataFrame:
    """Per day, the wallets whose earliest transaction falls on it."""
    first = (txs.where(is_wallet("from_address")).groupBy("from_address")
             .agg(F.min("timestamp").alias("timestamp")))
    return _day(first).groupBy("day").agg(F.count(F.lit(1)).alias("new_wallets"))


def rolling_active_wallets(txs: DataFrame, start, end, window_days: int = 30) -> DataFrame:
    """For every day d in [start, end]: distinct wallets and their
    transactions in the ``window_days`` days ending with d.

    A wallet active on day a covers days a .. a + window - 1.  Per wallet,
    its active days (at most one row per calendar day) are merged into
    covered intervals with a window ordered by day; each interval adds +1 at
    its first day and -1 after its last.  A running sum over the calendar
    (one row per day) then counts covering intervals.  Work is linear in
    distinct (wallet, day) pairs, with no per-day fan-out.
    """
    spark = txs.sparkSession
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    w = window_days
    wallet_days = (_day(txs).where(is_wallet("from_address"))
                   .groupBy("from_address", "day").agg(F.count(F.lit(1)).alias("n")))
    by_wallet = Window.partitionBy("from_address").orderBy("day")
    runs = (wallet_days.select("from_address", "day",
                               F.lag("day").over(by_wallet).alias("prev"))
            .withColumn("new_run", F.when(
                F.col("prev").isNull() | (F.datediff("day", "prev") > w), 1).otherwise(0))
            .withColumn("run", F.sum("new_run").over(
                by_wallet.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("from_address", "run")
            .agg(F.min("day").alias("first"), F.max("day").alias("last")))
    # Deltas before the range all affect its first day alike; fold them there.
    deltas = (runs.select(F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("d")),
        F.struct(F.date_add("last", w).alias("day"), F.lit(-1).alias("d")))).alias("e"))
        .select(F.greatest(F.col("e.day"), lo).alias("day"), F.col("e.d").alias("d"))
        .where(F.col("day") <= hi)
        .groupBy("day").agg(F.sum("d").alias("delta")))
    daily_tx = (wallet_days.groupBy("day").agg(F.sum("n").alias("tx"))
                .where(F.col("day").between(F.date_sub(lo, w - 1), hi)))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(lo, w - 1), hi)).alias("day"))
    order = Window.orderBy("day")
    filled = (calendar.join(deltas, "day", "left").join(daily_tx, "day", "left")
              .select("day", F.coalesce("delta", F.lit(0)).alias("delta"),
                      F.coalesce("tx", F.lit(0)).alias("tx")))
    return (filled
            .withColumn("active_wallets",
                        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("tx_count", F.sum("tx").over(order.rowsBetween(-(w - 1), 0)))
            .where(F.col("day") >= lo)
            .select("day", F.col("active_wallets").cast("bigint").alias("active_wallets"),
                    F.col("tx_count").cast("bigint").alias("tx_count")))


def top_destinations_per_day(txs: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The k busiest non-NULL destinations of each day; ties by address.

    Two-level top-k: destinations are first ranked within (day, hash bucket
    of the address), keeping k per bucket, then the at most k * buckets
    candidates of a day are ranked together.  A day holding a third of all
    rows therefore never puts all its destinations in one task.
    """
    counts = (_day(txs).where(F.col("to_address").isNotNull())
              .groupBy("day", "to_address").agg(F.count(F.lit(1)).alias("tx_count"))
              .withColumn("_b", F.pmod(F.xxhash64("to_address"), F.lit(buckets))))
    order = [F.desc("tx_count"), F.asc("to_address")]
    local = (counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("day", "_b").orderBy(*order))).where(F.col("_r") <= k))
    w = Window.partitionBy("day").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "to_address", "tx_count"))


def wallet_retention(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Senders of the previous period that stay, leave, or newly appear."""
    tagged = (previous.select("from_address", F.lit(1).alias("p"), F.lit(0).alias("c"))
              .unionByName(current.select("from_address", F.lit(0).alias("p"),
                                          F.lit(1).alias("c")))
              .where(F.col("from_address").isNotNull()))
    per = tagged.groupBy("from_address").agg(F.max("p").alias("p"), F.max("c").alias("c"))
    return per.agg(
        F.sum("p").cast("bigint").alias("previous_wallets"),
        F.sum("c").cast("bigint").alias("current_wallets"),
        F.coalesce(F.sum(F.col("p") * F.col("c")), F.lit(0)).cast("bigint").alias("retained"),
        F.coalesce(F.sum(F.col("p") * (1 - F.col("c"))), F.lit(0)).cast("bigint")
        .alias("churned"),
        F.coalesce(F.sum((1 - F.col("p")) * F.col("c")), F.lit(0)).cast("bigint")
        .alias("new_wallets"))


def exchange_flows_daily(txs: DataFrame, exchange_wallets: DataFrame) -> DataFrame:
    """Daily count and value into and out of each labelled exchange.

    Each transaction is exploded into its two ends (destination = inflow,
    sender = outflow) and joined once with the size-checked owner table.
    """
    owners = bounded_broadcast(
        exchange_wallets.where(F.col("address").isNotNull() & F.col("exchange").isNotNull())
        .select("address", "exchange").distinct())
    ends = _day(txs).select("day", "value", F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(True).alias("inflow")),
        F.struct(F.col("from_address").alias("address"), F.lit(False).alias("inflow"))))
        .alias("e")).select("day", "value", "e.address", "e.inflow")
    zero = F.lit(0).cast("decimal(38,0)")
    flows = ends.join(owners, "address", "inner")
    return (flows.groupBy("day", "exchange")
            .agg(F.sum(F.when(F.col("inflow"), 1).otherwise(0)).cast("bigint").alias("inflow_tx"),
                 F.coalesce(F.sum(F.when(F.col("inflow"), F.col("value"))), zero)
                 .cast("decimal(38,0)").alias("inflow_value"),
                 F.sum(F.when(~F.col("inflow"), 1).otherwise(0)).cast("bigint")
                 .alias("outflow_tx"),
                 F.coalesce(F.sum(F.when(~F.col("inflow"), F.col("value"))), zero)
                 .cast("decimal(38,0)").alias("outflow_value")))


def receipt_outcomes(receipts: DataFrame) -> DataFrame:
    """Per (hash, block_number): whether any receipt says success / failure."""
    st = F.col("status")
    return (receipts.groupBy(F.col("transaction_hash").alias("hash"), "block_number")
            .agg(F.max(st.isin(*SUCCESS)).alias("succeeded"),
                 F.max(st.isin(*FAILURE)).alias("failed")))


def successful(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    ok = receipts.where(F.col("status").isin(*SUCCESS)).select(
        F.col("transaction_hash").alias("hash"), "block_number").distinct()
    return txs.join(ok, ["hash", "block_number"], "left_semi")


def net_value_per_wallet(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Value received, sent and net per wallet over successful transactions."""
    ok = successful(txs, receipts)
    ends = ok.select("value", F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(True).alias("inbound")),
        F.struct(F.col("from_address").alias("address"), F.lit(False).alias("inbound"))))
        .alias("e")).select("value", "e.address", "e.inbound").where(is_wallet("address"))
    zero = F.lit(0).cast("decimal(38,0)")
    per = ends.groupBy("address").agg(
        F.sum(F.when(F.col("inbound"), 1).otherwise(0)).cast("bigint").alias("tx_in"),
        F.coalesce(F.sum(F.when(F.col("inbound"), F.col("value"))), zero)
        .cast("decimal(38,0)").alias("received"),
        F.sum(F.when(~F.col("inbound"), 1).otherwise(0)).cast("bigint").alias("tx_out"),
        F.coalesce(F.sum(F.when(~F.col("inbound"), F.col("value"))), zero)
        .cast("decimal(38,0)").alias("sent"))
    return per.withColumn("net", (F.col("received") - F.col("sent")).cast("decimal(38,0)"))


def largest_transfers(txs: DataFrame, k: int = 100) -> DataFrame:
    """The k largest transactions by value, ties by hash.  The limit is the
    report itself; Spark keeps a k-row heap per task and merges them."""
    top = txs.orderBy(F.desc("value"), F.asc("hash")).limit(k)
    w = Window.orderBy(F.desc("value"), F.asc("hash"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hash",
                      "from_address", "to_address", "value", "timestamp")


def failure_rate_by_contract(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Share of failed transactions per destination contract."""
    contract_txs = txs.where(F.coalesce(F.col("to_address").startswith("cx"), F.lit(False)))
    joined = contract_txs.join(receipt_outcomes(receipts), ["hash", "block_number"], "inner")
    counted = joined.where(F.col("succeeded") | F.col("failed"))
    return (counted.groupBy("to_address")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("bigint")
                 .alias("failed_count"))
            .withColumn("failure_rate", F.col("failed_count") / F.col("tx_count")))


def step_fees_daily(clean_receipts: DataFrame) -> DataFrame:
    """Per export date: receipts, priced receipts, steps used, fees, failures.
    Callers drop exact repeats of exported rows before cleaning."""
    r = clean_receipts
    zero = F.lit(0).cast("decimal(38,0)")
    return (r.groupBy("block_date")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count("step_price").alias("priced"),
                 F.coalesce(F.sum("step_used"), zero).cast("decimal(38,0)")
                 .alias("total_step_used"),
                 F.coalesce(F.sum(F.col("step_used") * F.col("step_price")), zero)
                 .cast("decimal(38,0)").alias("total_fee"),
                 F.sum(F.when(F.col("status") == "0", 1).otherwise(0)).cast("bigint")
                 .alias("failed")))


def fees_by_sender_daily(txs: DataFrame, clean_receipts: DataFrame) -> DataFrame:
    """Fees paid per receipt date and sending wallet, failed transactions
    included; ``txs`` has one row per hash, receipts are joined in the same block."""
    fee = F.try_multiply("step_used", "step_price").cast("decimal(38,0)")
    paid = (txs.where(is_wallet("from_address")).select("hash", "block_number", "from_address")
            .join(clean_receipts.select(F.col("transaction_hash").alias("hash"), "block_number",
                                        "block_date", "step_used", "step_price"),
                  ["hash", "block_number"]))
    return (paid.groupBy("block_date", "from_address")
            .agg(F.count_distinct("hash").alias("tx_count"),
                 F.count_if(F.col("step_price").isNull()).alias("unpriced"),
                 exact_sum(fee, F.col("step_price").isNotNull()).alias("total_fee")))


def method_calls_by_contract(txs: DataFrame) -> DataFrame:
    """Calls and distinct senders per (destination, called method).

    ``method`` is the string value of the payload's top-level ``method`` key
    when the payload parses as JSON; a non-string value or unparsable
    payload gives NULL.  Parsing uses Spark's native variant type; if a key
    is repeated, its last value counts (``session.use_library_settings``).
    """
    calls = (txs.where(F.col("data_type") == "call")
             .select("to_address", "from_address",
                     F.expr("variant_get(try_parse_json(data), '$.method')").alias("_m"))
             .select("to_address", "from_address",
                     F.expr("CASE WHEN schema_of_variant(_m) = 'STRING' "
                            "THEN variant_get(_m, '$', 'string') END").alias("method")))
    return (calls.groupBy("to_address", "method")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_distinct("from_address").alias("senders")))


def late_transactions(txs: DataFrame, block_seconds: DataFrame,
                      late_after: int = 3600) -> DataFrame:
    """Per export date: transactions joined to their block, those signed more
    than ``late_after`` seconds before it, those whose event day differs
    from the export date, and the largest delay."""
    blocks = block_seconds.groupBy(F.col("number").alias("block_number")).agg(
        F.min("seconds").alias("block_seconds"))
    j = txs.join(blocks, "block_number", "inner").withColumn(
        "delay", F.col("block_seconds") - F.unix_seconds("timestamp"))
    return (j.groupBy("block_date")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum(F.when(F.col("delay") > late_after, 1).otherwise(0)).cast("bigint")
                 .alias("late_tx"),
                 F.sum(F.when(F.to_date("timestamp") != F.col("block_date"), 1).otherwise(0))
                 .cast("bigint").alias("cross_day"),
                 F.max("delay").alias("max_delay_seconds")))


def contract_deployments_daily(txs: DataFrame, clean_receipts: DataFrame) -> DataFrame:
    """Per export date: contracts created and the wallets that deployed them.

    A contract is created by a receipt with a score_address; its deployer is
    the sender of the transaction with that hash in the same block (one row
    per hash, as loaded).  Exact repeated receipts count once.
    """
    created = (clean_receipts.where(F.col("score_address").isNotNull()
                                    & (F.col("score_address") != ""))
               .select(F.col("transaction_hash").alias("hash"), "block_number",
                       "block_date", "score_address", "status").distinct())
    joined = created.join(txs.select("hash", "block_number", "from_address"),
                          ["hash", "block_number"], "left")
    return (joined.groupBy("block_date")
            .agg(F.count_distinct("score_address").alias("contracts_created"),
                 F.count_distinct(F.when(is_wallet("from_address"), F.col("from_address")))
                 .alias("deployers"),
                 F.count_distinct(F.when(F.col("status") == "0", F.col("score_address")))
                 .alias("failed_deploys")))


def wallet_daily_balances(txs: DataFrame, receipts: DataFrame, fees: DataFrame) -> DataFrame:
    """Per wallet and export date with movement: amounts received and sent by
    successful transactions, fees paid, and the balance up to that date.

    ``txs`` has one row per hash; ``fees`` comes from ``fees_by_sender_daily``.
    Days are summed first, so a wallet's running total sees one row a day.
    """
    moved = successful(txs, receipts)
    zero = F.lit(0).cast("decimal(38,0)")
    entries = (moved.select(F.col("to_address").alias("address"), "block_date",
                            F.col("value").alias("received"), zero.alias("sent"), zero.alias("fees"))
               .unionByName(moved.select(F.col("from_address").alias("address"), "block_date",
                                         zero.alias("received"), F.col("value").alias("sent"),
                                         zero.alias("fees")))
               .unionByName(fees.where("total_fee > 0").select(
                   F.col("from_address").alias("address"), "block_date", zero.alias("received"),
                   zero.alias("sent"), F.col("total_fee").alias("fees"))))
    days = (entries.where(is_wallet("address")).groupBy("address", "block_date")
            .agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("received", "sent", "fees")]))
    so_far = Window.partitionBy("address").orderBy("block_date")
    change = (F.col("received") - F.col("sent") - F.col("fees")).cast("decimal(38,0)")
    return days.withColumn("balance", F.sum(change).over(so_far).cast("decimal(38,0)"))


def enriched_transactions(txs: DataFrame, block_times: DataFrame, clean_receipts: DataFrame,
                          logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Transactions (one per hash) with block time, outcome, steps, events and
    the names of both ends.

    Everything joined has one row per key first, so no transaction is repeated
    or dropped.  Of several names of an address the first one counts.
    """
    times = block_times.groupBy("number").agg(
        F.timestamp_seconds(F.min("seconds")).alias("block_time")).withColumnRenamed(
        "number", "block_number")
    outcomes = (clean_receipts.groupBy(F.col("transaction_hash").alias("hash"), "block_number")
                .agg(F.min("status").alias("status"), F.max("step_used").alias("step_used")))
    events = (distinct_rows(logs).groupBy(F.col("transaction_hash").alias("hash"), "block_number")
              .agg(F.count(F.lit(1)).alias("events")))
    names = labels.where("name IS NOT NULL").groupBy("address").agg(F.min("name").alias("name"))
    out = (txs.join(times, "block_number", "left")
           .join(outcomes, ["hash", "block_number"], "left")
           .join(events, ["hash", "block_number"], "left"))
    for end in ("from", "to"):
        out = out.join(bounded_broadcast(names.select(F.col("address").alias(f"{end}_address"),
                                                      F.col("name").alias(f"{end}_name"))),
                       f"{end}_address", "left")
    return out.select("hash", "block_number", "block_time", "from_address", "from_name",
                      "to_address", "to_name", "value", "status", "step_used",
                      F.coalesce("events", F.lit(0).cast("bigint")).alias("events"))


def address_profiles(txs: DataFrame, clean_receipts: DataFrame, logs: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Every wallet and contract seen: name, creation, totals and activity span.

    Each source gives rows of one address and what they add to its totals, so
    all totals come from one aggregation, combined before the shuffle.
    """
    outcome = (clean_receipts.groupBy(F.col("transaction_hash").alias("hash"), "block_number")
               .agg(F.min("status").alias("status")))
    ends = txs.join(outcome, ["hash", "block_number"], "left").select(
        "block_number", "from_address", "to_address", (F.col("status").eqNullSafe("0")).cast("long").alias("failed"))
    pairs = F.explode(F.array(F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other")),
                              F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other"))))
    known = F.col("address").startswith("hx") | F.col("address").startswith("cx")
    other = F.col("other").startswith("hx") | F.col("other").startswith("cx")
    created = clean_receipts.where("status = '1' AND score_address IS NOT NULL").select(
        F.col("score_address").alias("address"), "block_number", "transaction_index", "transaction_hash")

    def adds(rows: DataFrame, address: str, **totals: str) -> DataFrame:
        return rows.select(F.col(address).alias("address"), "block_number", *[
            F.expr(totals.get(t, "0L")).alias(t) for t in PROFILE_TOTALS])

    parts = [adds(ends, "from_address", sent_tx="1L", failed_tx="failed"), adds(ends, "to_address", received_tx="1L"),
             adds(ends.select(pairs.alias("p")).select("p.*").where(known & other & (F.col("address") != F.col("other")))
                  .distinct().withColumn("block_number", F.lit(None).cast("long")), "address", counterparties="1L"),
             adds(created, "address"), adds(distinct_rows(logs), "address", events="1L")]
    totals = (reduce(DataFrame.unionByName, parts).where(known).groupBy("address")
              .agg(*[F.sum(t).alias(t) for t in PROFILE_TOTALS], F.min("block_number").alias("first_block"),
                   F.max("block_number").alias("last_block")))
    origin = created.groupBy("address").agg(
        F.min(F.struct("block_number", "transaction_index", "transaction_hash")).alias("first"))
    names = labels.where("name IS NOT NULL").groupBy("address").agg(F.min("name").alias("name"))
    return (totals.join(bounded_broadcast(names), "address", "left").join(bounded_broadcast(origin), "address", "left")
            .select("address", "name", F.col("first.transaction_hash").alias("created_in"), *PROFILE_TOTALS,
                    "first_block", "last_block"))


PROFILE_TOTALS = ["sent_tx", "received_tx", "failed_tx", "counterparties", "events"]
