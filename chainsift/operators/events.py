"""Event-log decoding and contract event analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import exact_sum, hex_to_decimal
from chainsift.operators.dedup import distinct_rows

# Signature of a token transfer event.
TRANSFER_EVENT = "Transfer(Address,Address,int,bytes)"


HEX_AMOUNT = r"^0[xX][0-9a-fA-F]+\z"


def json_texts(name: str) -> Column:
    """The elements of a JSON array in column ``name`` as strings; NULL for
    any other text.

    The text is read as the value of a one-key object, so text that closes the
    array early and goes on is seen as more keys or a wrong ending.
    """
    wrapped = F.concat(F.lit('{"v":'), F.col(name), F.lit("}"))
    read = F.from_json(wrapped, "struct<v:array<string>>", {"allowSingleQuotes": "false"})["v"]
    return F.when((F.size(F.json_object_keys(wrapped)) == 1) & F.col(name).rlike(r"\]\s*\z"), read)


def parse_log_events(logs: DataFrame) -> DataFrame:
    """Split each log's JSON text into event signature, indexed and data values.

    ``indexed`` is a JSON array whose first element is the signature; text
    that is not a JSON array yields NULL for that field's columns.  Parsing
    is Spark's native JSON reader, so strings come back unescaped.
    """
    idx = json_texts("indexed")
    data = json_texts("data")
    return logs.select(
        "log_index", "transaction_hash", "block_number", "address",
        F.try_element_at(idx, F.lit(1)).alias("event"),
        F.when(idx.isNotNull(), F.slice(idx, 2, F.greatest(F.size(idx) - 1, F.lit(0))))
        .alias("indexed_values"),
        data.alias("data_values"))


def _distinct_logs(logs: DataFrame) -> DataFrame:
    return distinct_rows(logs)


def event_counts_by_contract(logs: DataFrame) -> DataFrame:
    """Events and emitting transactions per (address, event signature)."""
    parsed = _distinct_logs(logs).select(
        "address", "transaction_hash",
        F.try_element_at(json_texts("indexed"), F.lit(1)).alias("event"))
    return (parsed.groupBy("address", "event")
            .agg(F.count(F.lit(1)).alias("log_count"),
                 F.count_distinct("transaction_hash").alias("tx_count")))


def token_transfer_volume(logs: DataFrame) -> DataFrame:
    """Daily Transfer events per token contract: count, amount, senders.

    The amount is the first data value read as hexadecimal; events without
    such a value are left out.
    """
    d = _distinct_logs(logs)
    idx = json_texts("indexed")
    data = json_texts("data")
    transfers = (d.select("address", "block_date", idx.alias("idx"), data.alias("dv"))
                 .where(F.try_element_at("idx", F.lit(1)) == TRANSFER_EVENT)
                 .select("address", "block_date",
                         F.try_element_at("idx", F.lit(2)).alias("sender"),
                         F.try_element_at("dv", F.lit(1)).alias("text"))
                 .where(F.col("text").rlike(HEX_AMOUNT))
                 .withColumn("amount", hex_to_decimal("text")))
    return (transfers.groupBy("address", "block_date")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 exact_sum(F.col("amount")).alias("amount_total"),
                 F.count_distinct("sender").alias("senders")))


def token_balance_changes(logs: DataFrame) -> DataFrame:
    """Net token movement per (token contract, holder) from Transfer events.

    A Transfer names the sender and receiver as its 2nd and 3rd indexed
    values and the amount as its first data value (hex with 0x).  Each event
    is exploded into its two ends and aggregated per (token, holder), so a
    busy token spreads over many tasks.  Exact repeated logs count once;
    events without a readable amount are left out; a transfer to oneself
    counts both ways.
    """
    d = _distinct_logs(logs)
    idx = json_texts("indexed")
    data = json_texts("data")
    transfers = (d.select(F.col("address").alias("token"), idx.alias("idx"), data.alias("dv"))
                 .where(F.try_element_at("idx", F.lit(1)) == TRANSFER_EVENT)
                 .select("token",
                         F.try_element_at("idx", F.lit(2)).alias("sender"),
                         F.try_element_at("idx", F.lit(3)).alias("receiver"),
                         F.try_element_at("dv", F.lit(1)).alias("text"))
                 .where(F.col("text").rlike(HEX_AMOUNT))
                 .withColumn("amount", hex_to_decimal("text")))
    ends = transfers.select("token", "amount", F.explode(F.array(
        F.struct(F.col("receiver").alias("holder"), F.lit(True).alias("inbound")),
        F.struct(F.col("sender").alias("holder"), F.lit(False).alias("inbound")))).alias("e")
    ).select("token", "amount", "e.holder", "e.inbound").where(F.col("holder").isNotNull())
    per = ends.groupBy("token", "holder").agg(
        F.sum(F.when(F.col("inbound"), 1).otherwise(0)).cast("bigint").alias("transfers_in"),
        exact_sum(F.col("amount"), F.col("inbound")).alias("received"),
        F.sum(F.when(~F.col("inbound"), 1).otherwise(0)).cast("bigint").alias("transfers_out"),
        exact_sum(F.col("amount"), ~F.col("inbound")).alias("sent"))
    return per.withColumn("net", F.try_subtract("received", "sent").cast("decimal(38,0)"))
