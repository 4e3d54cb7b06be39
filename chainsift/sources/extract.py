"""Extraction from chain nodes, run on executors.

A node is reached through a caller-supplied ``fetch(provider_uri, keys)``
that returns one nested record per key: a block with its transactions, or a
receipt with its logs, using this library's column names.  Requests leave
from executors: the keys are a Spark range (block numbers) or DataFrame
(transaction hashes) split into ``workers`` partitions, and each task asks
for ``batch_size`` keys at a time.  Providers are tried in order per batch;
the first that answers wins and, if none does, the last error is raised so
Spark's task retry takes over.

Responses are written once (Parquet under a work folder) before being split
into parent and child tables, so the two outputs never fetch twice.
"""

from __future__ import annotations

import sys
from typing import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainsift.schemas import BLOCK_COLUMNS, LOG_COLUMNS, RECEIPT_COLUMNS_9, TX_RAW_COLUMNS

# The fetch loop runs in Python workers; shipping this module by value means
# executors need only pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TX_FIELDS = [(n, t) for n, t in TX_RAW_COLUMNS if n not in ("block_hash", "block_number")]
_LOG_FIELDS = [(n, t) for n, t in LOG_COLUMNS
               if n not in ("transaction_hash", "transaction_index", "block_hash",
                            "block_number")]

BLOCK_RESPONSE = T.StructType(
    [T.StructField(n, t) for n, t in BLOCK_COLUMNS]
    + [T.StructField("transactions", T.ArrayType(T.StructType(
        [T.StructField(n, t) for n, t in _TX_FIELDS])))])

RECEIPT_RESPONSE = T.StructType(
    [T.StructField(c, T.LongType() if c in ("transaction_index", "block_number")
                   else T.StringType()) for c in RECEIPT_COLUMNS_9]
    + [T.StructField("logs", T.ArrayType(T.StructType(
        [T.StructField(n, t) for n, t in _LOG_FIELDS])))])


def with_failover(providers: Sequence[str], call: Callable[[str], object]):
    """``call(provider)`` for each provider in order; the first result wins.
    Raises the last provider's error when every provider fails."""
    if not providers:
        raise ValueError("no providers given")
    last = None
    for uri in providers:
        try:
            return call(uri)
        except Exception as err:
            last = err
    raise last


def _fetcher(fetch, providers, key_col: str, record_key: str, schema: T.StructType,
             batch_size: int, carry=()):
    """The per-partition fetch loop.  ``carry`` names key-table columns
    copied onto each record whose ``record_key`` equals the key, so the
    responses never need a join back to the keys."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            keys = batch.column(key_col).to_pylist()
            extra = {c: batch.column(c).to_pylist() for c in carry}
            for i in range(0, len(keys), batch_size):
                chunk = keys[i:i + batch_size]
                records = [dict(r) for r in with_failover(providers,
                                                          lambda uri: fetch(uri, chunk))]
                if carry:
                    by_key = {k: {c: extra[c][i + j] for c in carry}
                              for j, k in enumerate(chunk)}
                    for r in records:
                        r.update(by_key.get(r.get(record_key), {}))
                if records:
                    yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return run


def _with_fields(schema: T.StructType, keys: DataFrame, carry) -> T.StructType:
    return T.StructType(list(schema.fields) + [keys.schema[c] for c in carry])


def block_numbers(ranges: DataFrame, day_col: str = "block_day") -> DataFrame:
    """(number, block_date) for every height of each day's [start, end]; a range
    listed under several days counts for the first of them."""
    return (ranges.groupBy("start_block", "end_block").agg(F.min(day_col).alias("block_date"))
            .select("block_date", F.explode(F.sequence("start_block", "end_block")).alias("number")))


def _keys(df: DataFrame, key: str, carry, workers: int) -> DataFrame:
    """One row per key (the smallest carried values win), spread over
    ``workers`` partitions in order, so that a request asks for neighbouring
    keys, which a node finds together."""
    if carry:
        once = (df.groupBy(key).agg(F.min(F.struct(*carry)).alias("_c"))
                .select(key, *[F.col(f"_c.{c}").alias(c) for c in carry]))
    else:
        once = df.select(key).distinct()
    return once.repartitionByRange(workers, key).sortWithinPartitions(key)


def extract_blocks(numbers: DataFrame, fetch, providers: Sequence[str],
                   workers: int = 10, batch_size: int = 10, carry=()) -> DataFrame:
    """Blocks with their transactions for every ``number`` of ``numbers``;
    columns named in ``carry`` (e.g. block_date) are copied onto each block."""
    keys = _keys(numbers, "number", list(carry), workers)
    schema = _with_fields(BLOCK_RESPONSE, keys, carry)
    return keys.mapInArrow(_fetcher(fetch, list(providers), "number", "number", schema,
                                    batch_size, list(carry)), schema)


def extract_receipts(hashes: DataFrame, fetch, providers: Sequence[str], workers: int = 10,
                     batch_size: int = 10, carry=()) -> DataFrame:
    """Receipts with their logs for every transaction hash in ``hashes``;
    columns named in ``carry`` are copied onto each receipt."""
    keys = _keys(hashes, "hash", list(carry), workers)
    schema = _with_fields(RECEIPT_RESPONSE, keys, carry)
    return keys.mapInArrow(_fetcher(fetch, list(providers), "hash", "transaction_hash",
                                    schema, batch_size, list(carry)), schema)


def split_blocks(nested: DataFrame, block_date) -> tuple[DataFrame, DataFrame]:
    """(blocks, transactions).  Transactions carry their block's hash and
    number; a missing index is the position in the block.  ``block_date``
    is a Column naming each block's export date."""
    blocks = nested.select(*[n for n, _ in BLOCK_COLUMNS], block_date.alias("block_date"))
    txs = (nested.select(F.col("hash").alias("block_hash"), F.col("number").alias("block_number"),
                         block_date.alias("block_date"),
                         F.posexplode("transactions").alias("pos", "tx"))
           .select(*[F.coalesce(F.col("tx.transaction_index"), F.col("pos").cast("bigint"))
                     .alias(n) if n == "transaction_index" else F.col(f"tx.{n}").alias(n)
                     for n, _ in _TX_FIELDS],
                   "block_hash", "block_number", "block_date")
           .select(*[n for n, _ in TX_RAW_COLUMNS], "block_date"))
    return blocks, txs


def split_receipts(nested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(receipts, logs) from responses carrying ``block_date``.  A missing
    log index is the position in the receipt."""
    receipts = nested.select(*RECEIPT_COLUMNS_9, "block_date")
    logs = (nested.select("transaction_hash", "transaction_index", "block_hash", "block_number",
                         "block_date", F.posexplode("logs").alias("pos", "lg"))
            .select(F.coalesce(F.col("lg.log_index"), F.col("pos").cast("bigint"))
                    .alias("log_index"),
                    "transaction_hash", "transaction_index", "block_hash", "block_number",
                    F.col("lg.address").alias("address"), F.col("lg.data").alias("data"),
                    F.col("lg.indexed").alias("indexed"), "block_date"))
    return receipts, logs
