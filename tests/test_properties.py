"""Property tests: scalar expressions against plain-Python versions.

Each generated batch of inputs is evaluated in a single Spark job."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsift.functions import scalar as S

HEXISH = st.text(alphabet="0123456789abcdefABCDEFxX -+zZ\n", min_size=0, max_size=20)
PREFIXED = st.builds(lambda p, d: p + d, st.sampled_from(["0x", "0X", ""]),
                     st.text(alphabet="0123456789abcdefABCDEF", min_size=0, max_size=18))


def _py_hex(text, bare):
    if text is None or text == "":
        return 0
    m = re.fullmatch(r"0[xX]([0-9a-fA-F]{1,16})", text)
    if m:
        v = int(m.group(1), 16)
    elif bare == "hex" and re.fullmatch(r"[0-9a-fA-F]{1,16}", text):
        v = int(text, 16)
    elif bare == "decimal" and re.fullmatch(r"[0-9]{1,19}", text):
        v = int(text)
    else:
        return None
    return v if v <= 2 ** 63 - 1 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(HEXISH, PREFIXED, st.none()), min_size=1, max_size=60),
       st.sampled_from(["hex", "decimal"]))
def test_hex_epoch_matches_python(spark, values, bare):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    decoded, valid = S.hex_epoch("v", bare)
    got = {r.i: (r.d, r.ok) for r in df.select("i", decoded.alias("d"), valid.alias("ok"))
           .collect()}
    for i, v in enumerate(values):
        want = _py_hex(v, bare)
        assert got[i] == (want, want is not None), v


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40),
       st.integers(min_value=4, max_value=20))
def test_truncate_utf8_matches_python(spark, values, limit):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", S.truncate_utf8("v", limit).alias("c")).collect()}
    for i, v in enumerate(values):
        b = v.encode("utf-8")
        want = v if len(b) <= limit else b[:limit].decode("utf-8", "ignore")
        assert got[i] == want, (v, limit)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 63 - 1), min_size=1, max_size=50))
def test_epoch_seconds_is_first_ten_digits(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = {r.i: r.s for r in df.select("i", S.epoch_seconds("v").alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == int(str(v)[:10])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789abcdefABCDEFxX", min_size=0, max_size=34),
                min_size=1, max_size=50))
def test_hex_to_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", S.hex_to_decimal("v").alias("x")).collect()}
    for i, v in enumerate(values):
        m = re.fullmatch(r"0[xX]([0-9a-fA-F]+)", v)
        want = None
        if m:
            n = int(m.group(1), 16)
            if n < 10 ** 38:
                want = n
        assert (None if got[i] is None else int(got[i])) == want, v
