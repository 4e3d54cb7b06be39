"""Table layouts: raw export text, typed loaded tables, keys and file layouts."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D38 = T.DecimalType(38, 0)


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Transaction columns in export order.  Amounts, timestamps and ids are still
# text in an export; ``clean_transactions`` types them.
TX_RAW_COLUMNS = [
    ("version", S), ("from_address", S), ("to_address", S), ("value", S),
    ("step_limit", S), ("timestamp", S), ("nid", S), ("nonce", S), ("hash", S),
    ("transaction_index", L), ("block_hash", S), ("block_number", L), ("fee", S),
    ("signature", S), ("data_type", S), ("data", S),
]
TX_RAW = _struct(TX_RAW_COLUMNS + [("block_date", T.DateType())])

TX_TYPED_COLUMNS = [
    ("version", S), ("from_address", S), ("to_address", S), ("value", D38),
    ("step_limit", D38), ("timestamp", L), ("nid", T.IntegerType()), ("nonce", S),
    ("hash", S), ("transaction_index", L), ("block_hash", S), ("block_number", L),
    ("fee", D38), ("signature", S), ("data_type", S), ("data", S),
]
TX_TYPED = _struct(TX_TYPED_COLUMNS + [("block_date", T.DateType())])

# Text columns of a transaction: whitespace-only values may be stored as NULL.
TX_TEXT_COLUMNS = ["version", "from_address", "to_address", "nonce", "signature",
                   "data_type", "data"]

BLOCK_COLUMNS = [
    ("number", L), ("hash", S), ("parent_hash", S), ("merkle_root_hash", S),
    ("timestamp", L), ("version", S), ("peer_id", S), ("signature", S), ("next_leader", S),
]
BLOCK_RAW = _struct(BLOCK_COLUMNS + [("block_date", T.DateType())])

# Receipt layouts: the declared nine columns, and the eight-column export
# that has no step_price.
RECEIPT_COLUMNS_9 = ["transaction_hash", "transaction_index", "block_hash", "block_number",
                     "cumulative_step_used", "step_used", "step_price", "score_address", "status"]
RECEIPT_COLUMNS_8 = [c for c in RECEIPT_COLUMNS_9 if c != "step_price"]
RECEIPT_RAW = _struct([(c, L if c in ("transaction_index", "block_number") else S)
                       for c in RECEIPT_COLUMNS_9] + [("block_date", T.DateType())])
RECEIPT_TYPED = _struct([
    ("transaction_hash", S), ("transaction_index", L), ("block_hash", S), ("block_number", L),
    ("cumulative_step_used", D38), ("step_used", D38), ("step_price", D38),
    ("score_address", S), ("status", S), ("block_date", T.DateType()),
])

LOG_COLUMNS = [
    ("log_index", L), ("transaction_hash", S), ("transaction_index", L), ("block_hash", S),
    ("block_number", L), ("address", S), ("data", S), ("indexed", S),
]
LOG_RAW = _struct(LOG_COLUMNS + [("block_date", T.DateType())])

# Natural keys of the loaded tables.
KEYS = {
    "chain_blocks": ["number"],
    "chain_txs": ["hash"],
    "tx_receipts": ["transaction_hash", "transaction_index"],
    "event_logs": ["log_index", "transaction_hash", "transaction_index"],
}

# Columns a loaded row cannot lack: keys and the block reference.
REQUIRED = {
    "chain_blocks": ["number", "hash", "timestamp"],
    "chain_txs": ["hash", "transaction_index", "block_hash", "block_number"],
    "tx_receipts": ["transaction_hash", "transaction_index", "block_hash", "block_number"],
    "event_logs": ["log_index", "transaction_hash", "transaction_index", "block_hash",
                   "block_number"],
}

EXPORT_TABLES = ["chain_blocks", "chain_txs", "tx_receipts", "event_logs"]

# The widest text a loaded column holds, in UTF-8 bytes.
TEXT_COLUMN_BYTES = 65535


def text_layout(columns) -> T.StructType:
    """Every column as text: the layout of a CSV export file."""
    return _struct([(c, S) for c in columns])
