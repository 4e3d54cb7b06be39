"""Named jobs over a folder of export tables.

Every job takes ``(spark, root)``, where ``root`` holds the export tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that store tables or files
write them under a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsift.functions.scalar import (epoch_seconds, hex_epoch, is_wallet, truncate_utf8,
                                         utf8_bytes)
from chainsift.operators import activity as A
from chainsift.operators import blocks as B
from chainsift.operators import checks as K
from chainsift.operators import clean as C
from chainsift.operators import events as E
from chainsift.operators import graph as G
from chainsift.operators import models as M
from chainsift.operators import sketches as S
from chainsift.operators import wallet_bitmaps as WB
from chainsift.operators.dedup import distinct_rows
from chainsift.plans import catalog as CAT
from chainsift.plans import kept as KT
from chainsift.plans import loads as LD
from chainsift.plans import report_range as RR
from chainsift.plans import reports as R
from chainsift.plans import views as V
from chainsift.schemas import EXPORT_TABLES, KEYS, TEXT_COLUMN_BYTES
from chainsift.session import run_dir, use_library_settings
from chainsift.sources import export_files as X
from chainsift.sources.tables import read_table, scan_date, table_path

AS_OF = V.DEFAULT_AS_OF


def _tables(spark: SparkSession, root: str, *names):
    use_library_settings(spark)
    out = [read_table(spark, root, n) for n in names]
    return out[0] if len(out) == 1 else out


def materialize(spark: SparkSession, df: DataFrame, path: str, *partition_by) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- cleaning

def clean_transactions(spark, root):
    """Raw transactions validated and typed; rows breaking a rule are left out."""
    return C.clean_transactions(_tables(spark, root, "chain_txs"))


def clean_transactions_blanks_null(spark, root):
    """As ``clean_transactions``, storing empty or blank text as NULL."""
    return C.clean_transactions(_tables(spark, root, "chain_txs"), blanks_as_null=True)


def quarantine_transactions(spark, root):
    """Rejected raw transactions with every broken rule; the raw rows are
    written to a quarantine table first."""
    raw = _tables(spark, root, "chain_txs")
    stored = materialize(spark, C.rejected_transactions(raw),
                         run_dir(spark, "quarantine") + "/chain_txs")
    return stored.select("hash", "block_number", "transaction_index", "block_date", "reasons")


def clean_receipts(spark, root):
    """Receipts with exact step amounts and a normalised status; rejected
    receipts are written to a quarantine table."""
    raw = _tables(spark, root, "tx_receipts")
    materialize(spark, C.rejected_receipts(raw), run_dir(spark, "quarantine") + "/tx_receipts")
    return C.clean_receipts(raw)


def decode_tx_timestamps(spark, root, bare: str = "hex"):
    """Every raw transaction timestamp decoded, with a validity flag."""
    raw = _tables(spark, root, "chain_txs")
    decoded, valid = hex_epoch("timestamp", bare)
    return raw.select("hash", "block_number", F.col("timestamp").alias("raw"),
                      decoded.alias("decoded"), valid.alias("valid"))


def normalize_block_times(spark, root):
    """Block epochs of any resolution as UTC timestamps and days; flags
    blocks filed under a later export date."""
    blocks = _tables(spark, root, "chain_blocks")
    secs = epoch_seconds("timestamp")
    return (blocks.select("number", "hash", F.col("timestamp").alias("raw"),
                          secs.alias("seconds"), "block_date")
            .withColumn("block_time", F.timestamp_seconds("seconds"))
            .withColumn("block_day", F.to_date("block_time"))
            .select("number", "hash", "raw", "seconds", "block_time", "block_day",
                    (F.col("block_date") > F.col("block_day")).alias("late_export")))


def truncate_long_text(spark, root):
    """Payloads wider than the 65,535-byte text column, cut on a character
    boundary."""
    raw = _tables(spark, root, "chain_txs")
    return (raw.where(F.octet_length("data") > TEXT_COLUMN_BYTES)
            .select("hash", "block_number", utf8_bytes("data").alias("original_bytes"),
                    truncate_utf8("data").alias("data_cut")))


def scan_date_partition(spark, root, date: str = "2024-01-15"):
    """Every raw transaction exported under one date."""
    return scan_date(_tables(spark, root, "chain_txs"), date)


def transaction_hashes_by_date(spark, root):
    """Distinct (block_date, hash): the input of the receipt and log export."""
    return _tables(spark, root, "chain_txs").select("block_date", "hash").distinct()


# ------------------------------------------------------- views and reports

def reduced_transactions(spark, root):
    """The slim view: one row per loaded transaction with event time."""
    return _by_hash(spark, root, *V.REDUCED_COLUMNS)


def current_period(spark, root, as_of=AS_OF):
    """Wallet-sent transactions of the 30 days up to the report date, both midnights
    included."""
    return V.current_period(_by_hash(spark, root, *V.REDUCED_COLUMNS, "tx_date"), as_of).drop("tx_date")


def previous_period(spark, root, as_of=AS_OF):
    """Wallet-sent transactions of the 30 days before the current period."""
    return V.previous_period(_by_hash(spark, root, *V.REDUCED_COLUMNS, "tx_date"), as_of).drop("tx_date")


def refresh_views(spark, root, as_of=AS_OF):
    """Store the slim view in full, then both periods from the stored copy."""
    raw = _tables(spark, root, "chain_txs")
    return V.refresh_views(spark, raw, run_dir(spark, "views"), as_of)


def address_labels(spark, root):
    """Both label tables stacked and saved as one table."""
    wallets, scores = _tables(spark, root, "exchange_wallets", "score_addresses")
    return materialize(spark, R.address_labels(wallets, scores),
                       run_dir(spark, "labels") + "/address_labels")


def _labels(spark, root):
    wallets, scores = _tables(spark, root, "exchange_wallets", "score_addresses")
    return R.address_labels(wallets, scores)


def _publish(spark, report: DataFrame, name: str, as_of, order) -> DataFrame:
    """Store a report once, publish it as CSV in its order, return it.

    A report has at most one row per destination and is published as one
    file, so its order is a sort inside one partition rather than a global
    range sort (which would sample the data first).
    """
    base = run_dir(spark, "reports")
    stored = materialize(spark, report, f"{base}/tables/{name}")
    ordered = stored.coalesce(1).sortWithinPartitions(*order) if order else stored
    R.publish_report_csv(ordered, f"{base}/csv", as_of, name)
    return ordered


_SLIM = ("from_address", "to_address", "timestamp", "tx_date")


def _dest_order():
    return [F.desc("total_active_wallets"), F.asc_nulls_last("to_address"),
            F.asc_nulls_last("name")]


def _change_order():
    return [F.asc("delta"), F.asc_nulls_last("to_address"), F.asc_nulls_last("name")]


def tx_per_wallet(spark, root, as_of=AS_OF):
    """Nightly report, published as CSV: transactions, active wallets, integer ratio."""
    cur = V.current_period(_by_hash(spark, root, *_SLIM), as_of)
    return _publish(spark, R.tx_per_wallet(cur), "tx_per_wallet", as_of, [])


def tx_per_destination(spark, root, as_of=AS_OF):
    """Nightly report per destination, published as CSV: counts, label, integer average."""
    cur = V.current_period(_by_hash(spark, root, *_SLIM), as_of)
    report = R.tx_per_destination(cur, _labels(spark, root))
    return _publish(spark, report, "tx_per_destination", as_of, _dest_order())


def wallet_activity_change(spark, root, as_of=AS_OF):
    """Nightly report, published as CSV: change in active wallets per destination."""
    reduced = _by_hash(spark, root, *_SLIM)
    report = R.wallet_activity_change(V.previous_period(reduced, as_of),
                                      V.current_period(reduced, as_of), _labels(spark, root))
    return _publish(spark, report, "wallet_activity_change", as_of, _change_order())


def publish_report_csv(spark, root, as_of=AS_OF):
    """The per-destination report published as CSV and read back as lines."""
    cur = V.current_period(_by_hash(spark, root, *_SLIM), as_of)
    report = R.tx_per_destination(cur, _labels(spark, root))
    path = R.publish_report_csv(report, run_dir(spark, "reports"), as_of, "tx_per_destination")
    return R.read_report_lines(spark, path)


def nightly_reports(spark, root, as_of=AS_OF):
    """Refresh the views, then run every report SQL file over them and
    publish each result; returns all published lines."""
    base = run_dir(spark, "nightly")
    raw = _tables(spark, root, "chain_txs")
    V.refresh_views(spark, raw, f"{base}/views", as_of)
    wallets, scores = _tables(spark, root, "exchange_wallets", "score_addresses")
    tables = {
        "reduced_trans": V.read_view(spark, f"{base}/views", "reduced_trans"),
        "current_period": V.read_view(spark, f"{base}/views", "current_period"),
        "previous_period": V.read_view(spark, f"{base}/views", "previous_period"),
        "exchange_wallets": wallets,
        "score_addresses": scores,
    }
    return R.run_report_folder(spark, R.REPORT_SQL_DIR, tables, f"{base}/reports", as_of)


def nightly_report_backfill(spark, root, start="2023-12-01", end="2024-03-01"):
    """The three nightly reports of every date in a range, each for its own
    date, published as CSV; returns all their lines."""
    base = run_dir(spark, "report-range")
    slim = materialize(spark, _by_hash(spark, root, *_SLIM), f"{base}/transactions")
    lines = RR.report_lines(slim, _labels(spark, root), start, end)
    return RR.publish_range(lines, f"{base}/lines", f"{base}/reports", start, end)


# ------------------------------------------------------------- data checks

def duplicate_transaction_keys(spark, root):
    """Hashes exported more than once: exact repeats versus re-inclusions."""
    return K.duplicate_transaction_keys(_tables(spark, root, "chain_txs"))


def duplicate_block_numbers(spark, root):
    """Heights exported more than once, with their distinct hashes (forks)."""
    return K.duplicate_block_numbers(_tables(spark, root, "chain_blocks"))


def duplicate_receipt_keys(spark, root):
    """Receipt keys exported more than once."""
    return K.duplicate_receipt_keys(_tables(spark, root, "tx_receipts"))


def duplicate_log_keys(spark, root):
    """Event-log keys exported more than once."""
    return K.duplicate_log_keys(_tables(spark, root, "event_logs"))


def duplicate_label_addresses(spark, root):
    """Addresses labelled more than once; each repeat duplicates report rows."""
    return K.duplicate_label_addresses(_labels(spark, root))


def _export_tables(spark, root):
    return dict(zip(EXPORT_TABLES, _tables(spark, root, *EXPORT_TABLES)))


def missing_required_fields(spark, root):
    """Exported rows lacking a key or block reference, naming the columns."""
    return K.missing_required_fields(_export_tables(spark, root))


def missing_export_dates(spark, root, start="2023-12-01", end="2024-03-01"):
    """Table and date pairs in a range with no exported rows."""
    return K.missing_export_dates(_export_tables(spark, root), start, end)


def key_conflicts(spark, root):
    """Re-exported rows whose hash is already loaded, found before an append."""
    loaded, batch = _tables(spark, root, "chain_txs", "tx_reexport")
    return K.key_conflicts(batch, loaded)


def drop_replaced_blocks(spark, root):
    """Loaded transactions whose block the re-export does not replace."""
    loaded, batch = _tables(spark, root, "chain_txs", "tx_reexport")
    return K.drop_replaced_blocks(loaded, batch)


def orphan_transactions(spark, root):
    """Exported transactions whose block header is missing."""
    txs, blocks = _tables(spark, root, "chain_txs", "chain_blocks")
    return K.orphan_transactions(txs, blocks)


def missing_receipts(spark, root):
    """Exported transactions with no receipt in the same block."""
    txs, receipts = _tables(spark, root, "chain_txs", "tx_receipts")
    return K.missing_receipts(txs, receipts)


def chain_continuity(spark, root):
    """Height gaps, forks and parent links that miss the block below."""
    return K.chain_continuity(_tables(spark, root, "chain_blocks"))


def blocks_to_reexport(spark, root):
    """Ranges of blocks to export again: their tables are incomplete or disagree."""
    blocks, txs, receipts, logs = _tables(spark, root, "chain_blocks", "chain_txs", "tx_receipts", "event_logs")
    return K.blocks_to_reexport(blocks, txs, receipts, logs, C.clean_receipts(receipts))


# ------------------------------------------------------------------ blocks

def block_range_manifest(spark, root):
    """First and last block per day, stored as a dated start,end manifest
    and read back."""
    ranges = B.block_range_by_day(_tables(spark, root, "chain_blocks"))
    path = run_dir(spark, "manifest") + "/blocks_meta"
    X.write_block_manifest(ranges, path)
    return X.read_block_manifest(spark, path)


def block_interval_stats(spark, root):
    """Per day: count, min, max and mean seconds between consecutive heights (chain
    health)."""
    return B.block_interval_stats(_tables(spark, root, "chain_blocks"))


def validator_block_counts(spark, root):
    """Blocks per validator with first and last height and missing hand-offs."""
    return B.validator_block_counts(_tables(spark, root, "chain_blocks"))


# ------------------------------------------------------------------ events

def parse_log_events(spark, root):
    """Each log's event signature, indexed values and data values."""
    return E.parse_log_events(_tables(spark, root, "event_logs"))


def event_counts_by_contract(spark, root):
    """Events and emitting transactions per contract and event signature."""
    return E.event_counts_by_contract(_tables(spark, root, "event_logs"))


def token_transfer_volume(spark, root):
    """Per token contract and export date: Transfer events, amount and senders."""
    return E.token_transfer_volume(_tables(spark, root, "event_logs"))


# ---------------------------------------------------------------- activity

def _by_hash(spark, root, *columns):
    """The loaded transactions, one per hash, from the table kept for them."""
    use_library_settings(spark)
    return KT.read_kept(spark, KT.follow(spark, table_path(root, "chain_txs")), columns)


def daily_activity(spark, root):
    """Per day of event time: transactions, wallet senders, senders and destinations."""
    return A.daily_activity(_by_hash(spark, root, "from_address", "to_address", "timestamp"))


def daily_new_wallets(spark, root):
    """Per day, the wallets sending their first transaction that day."""
    return A.daily_new_wallets(_by_hash(spark, root, "from_address", "timestamp"))


def rolling_30d_active_wallets(spark, root, start="2023-12-01", end="2024-03-01"):
    """For each day of a range, distinct wallets and transactions of the 30 days ending
    then."""
    return A.rolling_active_wallets(_by_hash(spark, root, "from_address", "timestamp"),
                                    start, end)


def active_wallets_by_window(spark, root, start="2023-12-01", end="2024-03-01"):
    """For every day in a range, the distinct wallets of that day, of the week and of
    the 30 days up to it, from stored daily bitmaps."""
    base = run_dir(spark, "wallet-bitmaps")
    days = materialize(spark, WB.wallet_days(_by_hash(spark, root, "from_address", "timestamp")), f"{base}/days")
    numbers = materialize(spark, WB.number_wallets(days), f"{base}/numbers")
    bitmaps = materialize(spark, WB.daily_bitmaps(days, numbers), f"{base}/bitmaps")
    return WB.active_wallets(bitmaps, start, end, {"wallets_1d": 1, "wallets_7d": 7, "wallets_30d": 30})


def top_destinations_per_day(spark, root, k: int = 5):
    """The busiest destinations of each day."""
    return A.top_destinations_per_day(_by_hash(spark, root, "to_address", "timestamp"), k)


def wallet_retention(spark, root, as_of=AS_OF):
    """Wallets of the previous period that stay or leave, and new ones."""
    reduced = _by_hash(spark, root, *_SLIM)
    return A.wallet_retention(V.previous_period(reduced, as_of), V.current_period(reduced, as_of))


def exchange_flows_daily(spark, root):
    """Per day and exchange: transactions and value flowing in and out."""
    txs = _by_hash(spark, root, "from_address", "to_address", "value", "timestamp")
    return A.exchange_flows_daily(txs, _tables(spark, root, "exchange_wallets"))


def net_value_per_wallet(spark, root):
    """Value received, sent and net per wallet over successful transactions."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address", "to_address", "value")
    return A.net_value_per_wallet(txs, _tables(spark, root, "tx_receipts"))


def largest_transfers(spark, root, k: int = 100):
    """The hundred largest transactions by value."""
    txs = _by_hash(spark, root, "hash", "from_address", "to_address", "value", "timestamp")
    return A.largest_transfers(txs, k)


def failure_rate_by_contract(spark, root):
    """Share of failed transactions per destination contract."""
    txs = _by_hash(spark, root, "hash", "block_number", "to_address")
    return A.failure_rate_by_contract(txs, _tables(spark, root, "tx_receipts"))


def step_fees_daily(spark, root):
    """Daily fees over clean receipts; exact repeats of an exported row count once."""
    return A.step_fees_daily(C.clean_receipts(distinct_rows(_tables(spark, root, "tx_receipts"))))


def fees_by_sender_daily(spark, root):
    """Fees paid per day and sending wallet."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address")
    return A.fees_by_sender_daily(txs, C.clean_receipts(distinct_rows(_tables(spark, root, "tx_receipts"))))


def sender_nonce_gaps(spark, root):
    """Nonces that wallets skipped or used more than once."""
    return K.sender_nonce_gaps(_tables(spark, root, "numbered_txs"))


def method_calls_by_contract(spark, root):
    """Calls and distinct senders per contract and called method."""
    txs = _by_hash(spark, root, "to_address", "from_address", "data_type", "data")
    return A.method_calls_by_contract(txs)


def late_transactions(spark, root):
    """Per export date: transactions signed well before their block or filed a day late."""
    txs = _by_hash(spark, root, "block_number", "block_date", "timestamp")
    blocks = B.block_times(_tables(spark, root, "chain_blocks"))
    return A.late_transactions(txs, blocks)


# ------------------------------------------------------------- sketches

def approx_active_wallets_daily(spark, root):
    """Per day: exact transactions and a HyperLogLog estimate of wallet senders, for cheap
    dashboards."""
    return S.approx_active_wallets_daily(_by_hash(spark, root, "from_address", "timestamp"))


def approx_value_quantiles(spark, root):
    """Per day: approximate median, 90th and 99th percentile of positive values."""
    return S.approx_value_quantiles(_by_hash(spark, root, "value", "timestamp"))


def approx_top_destinations(spark, root):
    """Destinations receiving at least 1% of all transactions, with sketch counts."""
    return S.approx_top_destinations(_by_hash(spark, root, "to_address"))


# ------------------------------------------------------------------- loads

def _quarantined(spark, raw: DataFrame, base: str, name: str, carry=()) -> DataFrame:
    """Write rejected raw rows to ``<base>/quarantine/<name>``; return clean rows."""
    C.rejected_transactions(raw).write.mode("overwrite").parquet(f"{base}/quarantine/{name}")
    return C.clean_transactions(raw, carry=carry)


def reload_transactions_full(spark, root):
    """Replace the transactions table with every exported date in one write."""
    base = run_dir(spark, "reload")
    clean = _quarantined(spark, _tables(spark, root, "chain_txs"), base, "chain_txs")
    LD.reload_full(clean, f"{base}/transactions")
    return LD.read_loaded(spark, f"{base}/transactions")


def write_clustered_by_block(spark, root):
    """Clean transactions written by date, blocks kept whole and sorted."""
    base = run_dir(spark, "clustered")
    clean = C.clean_transactions(_tables(spark, root, "chain_txs"))
    LD.write_clustered(clean, f"{base}/transactions")
    return spark.read.schema(clean.schema).parquet(f"{base}/transactions")


def load_transactions_replace_by_block(spark, root):
    """Load all exported transactions, then merge the re-export by block."""
    base = run_dir(spark, "merge")
    table = f"{base}/transactions"
    target_raw, batch_raw = _tables(spark, root, "chain_txs", "tx_reexport")
    LD.reload_full(_quarantined(spark, target_raw, base, "chain_txs"), table)
    batch = _quarantined(spark, batch_raw, base, "tx_reexport")
    LD.replace_by_block(spark, table, batch)
    return LD.read_loaded(spark, table)


def _merge_reexport(spark, root, name, reexport, layout):
    """Load table ``name``, then merge its re-export by block.  Rows without a
    required value, and receipts with unreadable ones, go to quarantine."""
    base = run_dir(spark, "merge")
    table = f"{base}/{name}"

    def accepted(source):
        rows, left_out = C.loadable_rows(_tables(spark, root, source), name)
        for reason, rejected in left_out.items():
            rejected.write.parquet(f"{base}/quarantine/{source}/{reason}")
        return rows

    LD.reload_full(accepted(name), table, layout)
    LD.replace_by_block(spark, table, accepted(reexport), layout)
    return LD.read_loaded(spark, table, layout)


def load_blocks_replace_by_number(spark, root):
    """Load all block headers, then replace every re-exported height."""
    return _merge_reexport(spark, root, "chain_blocks", "block_reexport", LD.BLOCKS)


def load_receipts_replace_by_block(spark, root):
    """Load all receipts, then replace those of every re-exported block."""
    return _merge_reexport(spark, root, "tx_receipts", "receipt_reexport", LD.RECEIPTS)


def load_logs_replace_by_block(spark, root):
    """Load all event logs, then replace those of every re-exported block."""
    return _merge_reexport(spark, root, "event_logs", "log_reexport", LD.LOGS)


def load_transactions_append(spark, root):
    """Key-checked daily appends into an empty table; refused dates and
    their conflicting hashes are written beside it."""
    base = run_dir(spark, "append")
    table = f"{base}/transactions"
    clean = _quarantined(spark, _tables(spark, root, "chain_txs"), base, "chain_txs")
    _, refused = LD.append_files(spark, table, clean, KEYS["chain_txs"])
    refused.write.mode("overwrite").parquet(f"{base}/refused_dates")
    return LD.read_loaded(spark, table)


# Loaded tables: name, first export, re-export and layout.
LOADED = [("blocks", "chain_blocks", "block_reexport", LD.BLOCKS),
          ("transactions", "chain_txs", "tx_reexport", LD.TRANSACTIONS),
          ("receipts", "tx_receipts", "receipt_reexport", LD.RECEIPTS),
          ("logs", "event_logs", "log_reexport", LD.LOGS)]


def append_daily_exports(spark, root):
    """Append every daily export file of all four tables, first exports before
    re-exports, each in one commit; files whose keys repeat or are loaded
    already are refused.  One row per file says what became of it; rejected
    rows and conflicting keys are stored beside the tables."""
    base = run_dir(spark, "append-all")
    reports = []
    for name, source, again, layout in LOADED:
        raw = reduce(DataFrame.unionByName, [
            distinct_rows(_tables(spark, root, t)).withColumn("export", F.lit(export))
            for t, export in [(source, "first"), (again, "reexport")]])
        rows = raw
        if source == "chain_txs":
            rows = _quarantined(spark, raw, base, name, ("export",))
        elif source == "tx_receipts":
            C.rejected_receipts(raw).write.parquet(f"{base}/quarantine/{name}")
            rows = C.clean_receipts(raw, ("export",))
        report, conflicts = LD.append_files(spark, f"{base}/tables", rows, KEYS[source], layout,
                                            ("export", "block_date"), name)
        conflicts.write.parquet(f"{base}/conflicts/{name}")
        # A file without accepted rows adds nothing and counts as loaded.
        so_far = Window.partitionBy("table_name").orderBy("export", "block_date")
        reports.append(
            raw.select("export", "block_date").distinct().join(report, ["export", "block_date"], "left")
            .withColumn("table_name", F.lit(name))
            .select("table_name", "export", "block_date",
                    F.coalesce("loaded", F.lit(True)).alias("loaded"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in LD.REPORT_COUNTS[:-1]],
                    F.coalesce(F.max("table_rows").over(so_far), F.lit(0)).alias("table_rows")))
    return reduce(DataFrame.unionByName, reports)


def versioned_table_merges(spark, root):
    """Load all four tables, then merge their re-exports month by month, each
    month as one version of all tables; totals of every version, read back
    from it after the last merge."""
    base = run_dir(spark, "versions")
    path = f"{base}/tables"

    def accepted(column: int) -> dict:
        found = {}
        for table in LOADED:
            rows, left_out = C.loadable_rows(_tables(spark, root, table[column]), table[1])
            for reason, rejected in left_out.items():
                rejected.write.parquet(f"{base}/quarantine/{table[column]}/{reason}")
            found[table[0]] = (rows, table[3])
        return found

    LD.reload_tables(path, accepted(1))
    again = accepted(2)
    month = F.trunc("block_date", "month").alias("month")
    months = sorted(r[0] for r in reduce(DataFrame.union, [
        _tables(spark, root, t[2]).select(month) for t in LOADED]).distinct().collect())
    versions = [(None, {})]
    for first in months:
        merged = LD.merge_by_block(spark, path, {
            name: (rows.where(month == F.lit(first)), layout) for name, (rows, layout) in again.items()})
        versions.append((first, merged.changes))
    totals = []
    for name, _, _, layout in LOADED:
        for number, (first, changes) in enumerate(versions):
            deleted, inserted = changes.get(name, (0, None))
            totals.append(K.table_totals(LD.read_loaded(spark, path, layout, name, number), layout.block).select(
                F.lit(name).alias("table_name"), F.lit(number).alias("version"),
                F.lit(first).cast("date").alias("batch_month"), F.lit(deleted).cast("long").alias("deleted_rows"),
                F.coalesce(F.lit(inserted).cast("long"), F.col("row_count")).alias("inserted_rows"),
                "row_count", "blocks", "null_texts", "text_bytes"))
    return reduce(DataFrame.unionByName, totals)


# ------------------------------------------------------- graph and models

def wallet_transfer_components(spark, root):
    """Wallet clusters connected by direct wallet-to-wallet transfers."""
    return G.wallet_components(_by_hash(spark, root, "from_address", "to_address"))


def wallet_rank(spark, root):
    """PageRank of wallets in the transfer graph, links weighted by count."""
    return G.wallet_rank(_by_hash(spark, root, "from_address", "to_address"))


def failure_risk_model(spark, root):
    """Failure probability of held-out transactions from their own fields."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address", "to_address", "value",
                   "step_limit", "data_type", "data")
    return M.failure_risk(txs, _tables(spark, root, "tx_receipts"))


def wallet_anomaly_scores(spark, root):
    """Per wallet behaviour features and a robust anomaly score."""
    txs = _by_hash(spark, root, "from_address", "to_address", "value", "timestamp", "data_type")
    return M.wallet_anomaly_scores(txs)


# ------------------------------------------------------------ SQL catalog

def save_query_result(spark, root, as_of=AS_OF):
    """Run the per-destination report SQL over the current period and save it."""
    base = run_dir(spark, "saved")
    reduced = _by_hash(spark, root, *V.REDUCED_COLUMNS, "tx_date")
    wallets, scores = _tables(spark, root, "exchange_wallets", "score_addresses")
    CAT.register_tables(spark, {"current_period": V.current_period(reduced, as_of),
                                "exchange_wallets": wallets, "score_addresses": scores})
    with open(f"{R.REPORT_SQL_DIR}/tx_per_destination.sql", encoding="utf-8") as fh:
        sql = fh.read()
    return CAT.save_query_result(spark, sql, f"{base}/tx_per_destination")


def create_or_replace_view(spark, root):
    """Load the transactions, define a daily view over them, then redefine
    it; the view's final definition is returned."""
    base = run_dir(spark, "views")
    table = f"{base}/transactions"
    LD.reload_full(C.clean_transactions(_tables(spark, root, "chain_txs")), table)
    CAT.register_tables(spark, {"transactions": LD.read_loaded(spark, table)})
    CAT.create_or_replace_view(
        spark, "daily_transactions",
        "SELECT block_date, count(*) AS tx_count FROM transactions GROUP BY block_date")
    CAT.create_or_replace_view(
        spark, "daily_transactions",
        "SELECT block_date, count(*) AS tx_count, count(DISTINCT from_address) AS senders "
        "FROM transactions GROUP BY block_date")
    return spark.table("daily_transactions")


# ------------------------------------------------------ further analytics

def contract_deployments_daily(spark, root):
    """Contracts created per export date, with deployers and failed deploys."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address")
    return A.contract_deployments_daily(txs, C.clean_receipts(_tables(spark, root,
                                                                      "tx_receipts")))


def block_fullness_daily(spark, root):
    """Transactions and steps per block, per export date."""
    txs = _by_hash(spark, root, "hash", "block_number", "block_date")
    return B.block_fullness_daily(txs, C.clean_receipts(_tables(spark, root, "tx_receipts")))


def wallet_daily_balances(spark, root):
    """Balance of every wallet at the end of each day that changed it."""
    txs = _by_hash(spark, root, "hash", "block_number", "block_date", "from_address", "to_address",
                   "value")
    return A.wallet_daily_balances(txs, _tables(spark, root, "tx_receipts"),
                                   fees_by_sender_daily(spark, root))


def enriched_transactions(spark, root):
    """Transactions with outcome, events and names, saved as a named table and
    read through a named view."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address", "to_address", "value")
    blocks, receipts, logs = _tables(spark, root, "chain_blocks", "tx_receipts", "event_logs")
    CAT.save_named_table(
        A.enriched_transactions(txs, B.block_times(blocks), C.clean_receipts(receipts), logs,
                                _labels(spark, root)),
        "enriched_transactions", run_dir(spark, "enriched"))
    return CAT.create_or_replace_named_view(spark, "transaction_details",
                                            "SELECT * FROM enriched_transactions")


def address_profiles(spark, root):
    """Every wallet and contract seen, with name, origin and totals, saved as a
    named table."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address", "to_address")
    receipts, logs = _tables(spark, root, "tx_receipts", "event_logs")
    return CAT.save_named_table(A.address_profiles(txs, C.clean_receipts(receipts), logs, _labels(spark, root)),
                                "address_profiles", run_dir(spark, "profiles"))


def hops_to_exchange(spark, root):
    """Fewest transfers by which each wallet's money can reach an exchange."""
    txs = _by_hash(spark, root, "hash", "block_number", "from_address", "to_address", "value")
    receipts, exchanges = _tables(spark, root, "tx_receipts", "exchange_wallets")
    transfers = (A.successful(txs, receipts)
                 .where((F.col("value") > 0) & is_wallet("from_address") & is_wallet("to_address"))
                 .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")))
    return G.hops_to_exchange(transfers, exchanges.where(
        is_wallet("address") & F.col("exchange").isNotNull()))


def reexport_differences(spark, root):
    """What the re-exports of all four tables would add, remove or change."""
    parts = []
    for name, source, again, block, tx, log in [
            ("blocks", "chain_blocks", "block_reexport", "number", None, None),
            ("transactions", "chain_txs", "tx_reexport", "block_number", "hash", None),
            ("receipts", "tx_receipts", "receipt_reexport", "block_number", "transaction_hash", None),
            ("logs", "event_logs", "log_reexport", "block_number", "transaction_hash", "log_index")]:
        parts.append(K.reexport_differences(*_tables(spark, root, source, again), name, block,
                                            {"hash": tx, "log_index": log}))
    return reduce(DataFrame.unionByName, parts)


def token_balance_changes(spark, root):
    """Tokens received, sent and net per (token contract, holder)."""
    return E.token_balance_changes(_tables(spark, root, "event_logs"))


def leader_handoff_misses(spark, root):
    """Per validator named as next leader: hand-offs and those it missed."""
    return B.leader_handoff_misses(_tables(spark, root, "chain_blocks"))
