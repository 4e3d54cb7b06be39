"""Scalar column expressions.

Everything here returns a native ``Column`` so it stays inside whole-stage
code generation; nothing evaluates Python per row.  Regular expressions end
with ``\\z`` rather than ``$`` because Java's ``$`` also matches before a final
line break, which would let ``"12\\n"`` pass as digits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainsift.schemas import TEXT_COLUMN_BYTES


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_to_null(col) -> Column:
    """'' becomes NULL; any other value, NULL included, passes unchanged."""
    c = _c(col)
    return F.when(c != "", c)


def blank_to_null(col) -> Column:
    """NULL for '' and for text made only of white space (Unicode included)."""
    c = _c(col)
    return F.when(c.rlike(r"(?U)\S"), c)


def decimal_text(col, max_digits: int = 38):
    """Validate decimal-integer text: (is_valid, value as decimal(38,0)).

    Only 1 to ``max_digits`` ASCII digits pass; signs, fractions, spaces and
    exponents are rejected rather than rounded.
    """
    c = _c(col)
    ok = c.rlike(r"^[0-9]{1,%d}\z" % max_digits)
    return F.coalesce(ok, F.lit(False)), F.when(ok, c.cast("decimal(38,0)"))


def hex_epoch(col, bare: str = "hex"):
    """Decode an epoch written as hex text: (decoded bigint, valid boolean).

    NULL and '' decode to 0.  ``0x``/``0X`` followed by 1 to 16 hex digits is
    read as hexadecimal.  Text without the prefix is hexadecimal when
    ``bare='hex'`` and 1 to 19 decimal digits when ``bare='decimal'``.  The
    value must fit a signed 64-bit integer; anything else gives NULL and
    valid false.  The epoch keeps its own resolution.
    """
    if bare not in ("hex", "decimal"):
        raise ValueError("bare must be 'hex' or 'decimal'")
    c = _c(col)
    empty = c.isNull() | (c == "")
    if bare == "hex":
        digits = F.regexp_extract(c, r"^(?:0[xX])?([0-9a-fA-F]{1,16})\z", 1)
        decoded = F.when(digits != "", F.conv(digits, 16, 10).try_cast("bigint"))
    else:
        prefixed = F.regexp_extract(c, r"^0[xX]([0-9a-fA-F]{1,16})\z", 1)
        plain = F.regexp_extract(c, r"^([0-9]{1,19})\z", 1)
        decoded = (F.when(prefixed != "", F.conv(prefixed, 16, 10).try_cast("bigint"))
                   .when(plain != "", plain.try_cast("bigint")))
    decoded = F.when(empty, F.lit(0).cast("bigint")).otherwise(decoded)
    valid = empty | decoded.isNotNull()
    return decoded, valid


def epoch_seconds(col) -> Column:
    """Whole seconds from an epoch of unknown resolution.

    The first ten characters of the decimal text are read as seconds, so
    second, millisecond, microsecond and nanosecond epochs of the years 2001
    to 2286 all give the same second.  Shorter text is used whole.
    """
    return F.left(_c(col).cast("string"), F.lit(10)).cast("bigint")


def event_time(col) -> Column:
    """A UTC timestamp from an epoch of unknown resolution."""
    return F.timestamp_seconds(epoch_seconds(col))


def utf8_bytes(col) -> Column:
    return F.octet_length(_c(col)).cast("bigint")


def _is_continuation(binary: Column, pos: int) -> Column:
    byte = F.conv(F.hex(F.substring(binary, pos, 1)), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(0xC0) == 0x80, F.lit(False))


def truncate_utf8(col, max_bytes: int = TEXT_COLUMN_BYTES) -> Column:
    """The longest prefix, in whole characters, of at most ``max_bytes`` bytes.

    A UTF-8 character spans at most four bytes, so the cut point is found by
    looking at the bytes just past the limit for a character start.
    """
    c = _c(col)
    b = F.encode(c, "UTF-8")
    cut = (F.when(~_is_continuation(b, max_bytes + 1), F.lit(max_bytes))
           .when(~_is_continuation(b, max_bytes), F.lit(max_bytes - 1))
           .when(~_is_continuation(b, max_bytes - 1), F.lit(max_bytes - 2))
           .otherwise(F.lit(max_bytes - 3)))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(
        F.decode(F.substring(b, F.lit(1), cut), "UTF-8"))


def integer_ratio(numerator: str, denominator: str) -> Column:
    """Integer division that drops the fraction; NULL when dividing by zero."""
    return F.expr(f"`{numerator}` div nullif(`{denominator}`, 0)")


def is_wallet(col) -> Column:
    """Wallet addresses start with lower-case 'hx'; NULL is not a wallet."""
    return F.coalesce(_c(col).startswith("hx"), F.lit(False))


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.strftime("%Y-%m-%d")
    return F.lit(as_of).cast("date")


def period_start(as_of, days: int) -> Column:
    """Midnight UTC ``days`` days before ``as_of`` (a date, text or Column)."""
    return F.date_sub(_as_date(as_of), days).cast("timestamp")


def partition_date(col) -> Column:
    """The ``yyyy-MM-dd`` text that names a dated partition."""
    return F.date_format(_c(col), "yyyy-MM-dd")


# 2**60: the weight of the upper part when a long hex number is split into
# a high part and its last 15 digits.
_TWO_POW_60 = 1152921504606846976


def hex_to_decimal(col) -> Column:
    """Hex text with a ``0x``/``0X`` prefix as decimal(38,0); NULL otherwise.

    Leading zeros are ignored.  Up to 31 significant digits (124 bits, below
    10**38) are exact: 16 digits go through ``conv``; longer numbers are split
    into a high part and their last 15 digits.  Values from 10^38 on give NULL.
    """
    digits = F.regexp_extract(_c(col), r"^0[xX]([0-9a-fA-F]+)\z", 1)
    return _hex_to_decimal(digits)


def _hex_to_decimal(digits: Column) -> Column:
    """Read in three parts of 15 digits; values from 10^38 on give NULL."""
    sig = F.regexp_replace(digits, r"^0+", "")
    padded = F.lpad(sig, 45, "0")
    value = F.lit(0).cast("decimal(38,0)")
    for start in (1, 16, 31):
        part = F.conv(F.substring(padded, start, 15), 16, 10).cast("decimal(38,0)")
        value = F.try_add(F.try_multiply(value, F.lit(_TWO_POW_60).cast("decimal(19,0)")), part)
    return F.when((digits != "") & (F.length(sig) <= 32), value.cast("decimal(38,0)"))


def exact_sum(amount: Column, counted: Column | None = None) -> Column:
    """Sum of ``amount`` over the counted rows: 0 for none, and NULL, never a
    short sum, if an amount or the total needs more than 38 digits."""
    counted = F.lit(True) if counted is None else counted
    zero = F.lit(0).cast("decimal(38,0)")
    total = F.try_sum(F.when(counted & amount.isNotNull(), amount).otherwise(zero))
    return F.when(F.count_if(counted & amount.isNull()) == 0, total).cast("decimal(38,0)")
