"""Validation and typing of raw export rows.

Each raw row is checked column by column in a single projection that yields
both the typed values and ``reasons``: the names of every column that breaks
its rule.  Clean rows are those with no reason; the load rejects the rest,
which go to a quarantine table.  Text columns are never trimmed or
case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import blank_to_null, decimal_text, hex_epoch, truncate_utf8
from chainsift.schemas import REQUIRED, TX_RAW_COLUMNS, TX_TEXT_COLUMNS, TX_TYPED

# Order in which broken columns are named: the table's column order.
TX_RULE_ORDER = ["value", "step_limit", "timestamp", "nid", "nonce", "hash",
                 "transaction_index", "block_hash", "block_number", "fee"]

RECEIPT_RULE_ORDER = ["transaction_hash", "transaction_index", "block_hash", "block_number",
                      "cumulative_step_used", "step_used", "step_price", "status"]


def _optional_decimal(c: Column):
    ok_digits, value = decimal_text(c)
    absent = c.isNull() | (c == "")
    return absent | ok_digits, F.when(~absent, value)


def _reasons(bad: dict, order) -> Column:
    """Names of the broken rules, in ``order``.  Built with code-generated
    string functions (no lambda), since it runs on every rejected row."""
    joined = F.concat_ws(",", *[F.when(bad[name], F.lit(name)) for name in order])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def _passes(bad: dict) -> Column:
    """True when no rule is broken."""
    any_bad = None
    for flag in bad.values():
        any_bad = flag if any_bad is None else (any_bad | flag)
    return ~any_bad


def _transaction_rules(bare: str = "hex"):
    """(typed column expressions, broken-rule flags) for a raw transaction."""
    c = F.col
    value_ok, value = decimal_text(c("value"))
    step_ok, step_limit = _optional_decimal(c("step_limit"))
    fee_ok, fee = _optional_decimal(c("fee"))
    ts, ts_ok = hex_epoch(c("timestamp"), bare)
    nid_absent = c("nid").isNull() | (c("nid") == "")
    nid_int = F.when(c("nid").rlike(r"^[0-9]+\z"),
                     F.regexp_replace(c("nid"), r"^0+(?=.)", "").try_cast("int"))
    nid_ok = nid_absent | nid_int.isNotNull()
    nonce_absent = c("nonce").isNull() | (c("nonce") == "")
    nonce_ok = nonce_absent | F.coalesce(c("nonce").rlike(r"^[0-9]+\z"), F.lit(False))
    typed = {
        "value": value,
        "step_limit": step_limit,
        "timestamp": ts,
        "nid": F.when(~nid_absent, nid_int),
        "nonce": F.when(~nonce_absent, c("nonce")),
        "fee": fee,
    }
    bad = {
        "value": ~value_ok,
        "step_limit": ~step_ok,
        "timestamp": ~ts_ok,
        "nid": ~nid_ok,
        "nonce": ~nonce_ok,
        "hash": c("hash").isNull(),
        "transaction_index": c("transaction_index").isNull(),
        "block_hash": c("block_hash").isNull(),
        "block_number": c("block_number").isNull(),
        "fee": ~fee_ok,
    }
    return typed, bad


def _typed_transaction_columns(typed: dict, blanks_as_null: bool):
    cols = []
    for field in TX_TYPED.fields:
        name, dtype = field.name, field.dataType
        expr = typed[name] if name in typed else F.col(name)
        if blanks_as_null and name in TX_TEXT_COLUMNS:
            expr = blank_to_null(expr)
        cols.append(expr.cast(dtype).alias(name))
    return cols


def validate_transactions(raw: DataFrame, blanks_as_null: bool = False,
                          bare: str = "hex") -> DataFrame:
    """Typed transaction columns plus ``reasons`` (empty for a clean row).

    ``blanks_as_null`` stores '' and white-space-only text as NULL, as a
    loader with blank-as-null semantics does; by default '' stays ''.
    """
    typed, bad = _transaction_rules(bare)
    return raw.select(*_typed_transaction_columns(typed, blanks_as_null),
                      _reasons(bad, TX_RULE_ORDER).alias("reasons"))


def clean_transactions(raw: DataFrame, blanks_as_null: bool = False,
                       bare: str = "hex", carry=()) -> DataFrame:
    """Rows that pass every rule, with the declared types; repeats stay.
    Columns named in ``carry`` are kept as they are."""
    typed, bad = _transaction_rules(bare)
    return raw.where(_passes(bad)).select(*_typed_transaction_columns(typed, blanks_as_null), *carry)


def rejected_transactions(raw: DataFrame, bare: str = "hex") -> DataFrame:
    """Raw rows the load must reject, unchanged, with their ``reasons``."""
    _, bad = _transaction_rules(bare)
    names = [n for n, _ in TX_RAW_COLUMNS] + ["block_date"]
    return (raw.where(~_passes(bad))
            .select(*names, _reasons(bad, TX_RULE_ORDER).alias("reasons")))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Rejected transactions: hash, block_number, transaction_index, block_date, reasons."""
    return rejected_transactions(raw).select(
        "hash", "block_number", "transaction_index", "block_date", "reasons")


def _receipt_rules():
    c = F.col
    cum_ok, cum = decimal_text(c("cumulative_step_used"))
    used_ok, used = decimal_text(c("step_used"))
    price_ok, price = _optional_decimal(c("step_price"))
    st = c("status")
    status = (F.when(st.isin("1", "0x1"), F.lit("1"))
              .when(st.isin("0", "0x0"), F.lit("0")))
    status_ok = st.isNull() | (st == "") | status.isNotNull()
    typed = {"cumulative_step_used": cum, "step_used": used, "step_price": price,
             "status": status}
    bad = {
        "transaction_hash": c("transaction_hash").isNull(),
        "transaction_index": c("transaction_index").isNull(),
        "block_hash": c("block_hash").isNull(),
        "block_number": c("block_number").isNull(),
        "cumulative_step_used": ~cum_ok,
        "step_used": ~used_ok,
        "step_price": ~price_ok,
        "status": ~status_ok,
    }
    return typed, bad


RECEIPT_OUTPUT = ["transaction_hash", "transaction_index", "block_hash", "block_number",
                  "cumulative_step_used", "step_used", "step_price", "score_address",
                  "status", "block_date"]


def validate_receipts(raw: DataFrame) -> DataFrame:
    typed, bad = _receipt_rules()
    cols = [(typed[n] if n in typed else F.col(n)).alias(n) for n in RECEIPT_OUTPUT]
    return raw.select(*cols, _reasons(bad, RECEIPT_RULE_ORDER).alias("reasons"))


def clean_receipts(raw: DataFrame, carry=()) -> DataFrame:
    """Receipts with exact decimal step amounts and status '1', '0' or NULL.
    Columns named in ``carry`` are kept as they are."""
    typed, bad = _receipt_rules()
    cols = [(typed[n] if n in typed else F.col(n)).alias(n) for n in RECEIPT_OUTPUT]
    return raw.where(_passes(bad)).select(*cols, *carry)


def rejected_receipts(raw: DataFrame) -> DataFrame:
    _, bad = _receipt_rules()
    return (raw.where(~_passes(bad))
            .select(*raw.columns, _reasons(bad, RECEIPT_RULE_ORDER).alias("reasons")))


def loadable_text(df: DataFrame) -> DataFrame:
    """Blank text becomes NULL, and text too long for a loaded column is cut."""
    return df.select(*[truncate_utf8(blank_to_null(n)).alias(n) if t == "string" else F.col(n)
                       for n, t in df.dtypes])


def lacks_any(columns) -> Column:
    """True where a column that a loaded row needs is NULL."""
    return F.greatest(*[F.col(c).isNull() for c in columns])


def loadable_rows(raw: DataFrame, table: str, carry=()) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows of an export of ``table`` that may be loaded, and those left out.

    Transactions and receipts are typed first; blank text becomes NULL and
    long text is cut.  Left out are ``unreadable`` rows, whose values break a
    rule, and ``incomplete`` ones, which then lack a required value.
    """
    left_out = {}
    rows = raw
    if table == "chain_txs":
        left_out["unreadable"] = rejected_transactions(raw)
        rows = clean_transactions(raw, carry=carry)
    elif table == "tx_receipts":
        left_out["unreadable"] = rejected_receipts(raw)
        rows = clean_receipts(raw, carry)
    rows = loadable_text(rows)
    lacking = lacks_any(REQUIRED[table])
    left_out["incomplete"] = rows.where(lacking)
    return rows.where(~lacking), left_out
