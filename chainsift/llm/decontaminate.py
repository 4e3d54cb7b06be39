"""Benchmark decontamination with suffix arrays over the training text.

Every task sorts the word suffixes of its share of the documents into a suffix
array and binary-searches each benchmark suffix in it.  A document word is hit
if it lies in a verbatim copy of ``WINDOW`` consecutive benchmark words (of the
whole item, if that is shorter); overlapping matches join into one span.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.

Edge cases: a null text has no words; items without words match nothing;
repeated items count once; repeated documents are each judged; empty tables
give empty or clean results; the result columns replace columns of the same
name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Words in one suffix array; a longer document has an array of its own.
SHARD_WORDS = 1 << 21
# Benchmark text sent to the tasks at once; a larger benchmark goes in several blocks.
BLOCK_BYTES = 16 << 20

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))
LAST = np.int32(2 ** 31 - 1)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class TestSuffixes(NamedTuple):
    """The suffixes of a block of benchmark items, cut to the window length."""

    items: np.ndarray     # item id of each suffix, as text
    lengths: np.ndarray   # words that must match
    low: np.ndarray       # the suffix as word numbers, padded with the lowest number
    high: np.ndarray      # and with the highest
    numbers: dict[bytes, int]  # word -> number from 1; 0 is any other word


def suffixes_of(items: list[tuple[str, bytes]], window: int) -> TestSuffixes:
    numbers: dict[bytes, int] = {}
    names, lengths, rows = [], [], []
    for name, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        length = min(window, len(ids))
        for at in range(len(ids) - length + 1 if ids else 0):
            names.append(name)
            lengths.append(length)
            rows.append(ids[at:at + length] + [0] * (window - length))
    low = np.array(rows, np.int32).reshape(-1, window)
    lengths = np.array(lengths, np.int64)
    high = np.where(np.arange(window) < lengths[:, None], low, LAST)
    return TestSuffixes(np.array(names, object), lengths, low, high, numbers)


def sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as fixed-width strings, which NumPy orders by
    their first difference."""
    return np.ascontiguousarray(rows, np.int32).view(f"U{rows.shape[1]}").ravel()


def shard_matches(words: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """(position, suffix) of every place in ``words`` where a test suffix occurs."""
    window = tests.low.shape[1]
    padded = np.append(words, np.zeros(window, np.int32))
    # Only suffixes that begin like some test suffix can match; the rest of
    # the shard's suffix array would never be read.
    pair = padded[:len(words)].astype(np.int64) << 32 | padded[1:len(words) + 1]
    single = tests.lengths == 1
    begins = tests.low[~single].astype(np.int64)
    start = np.zeros(len(words), bool)
    if len(begins):
        wanted = np.unique(begins[:, 0] << 32 | begins[:, 1])
        known = np.flatnonzero((padded[:len(words)] > 0) & (padded[1:len(words) + 1] > 0))
        at = np.minimum(np.searchsorted(wanted, pair[known]), len(wanted) - 1)
        start[known] = wanted[at] == pair[known]
    if single.any():
        start |= np.isin(words, tests.low[single, 0])
    suffix = np.flatnonzero(start)
    keys = sortable(np.lib.stride_tricks.sliding_window_view(padded, window)[suffix])
    order = np.argsort(keys, kind="stable")
    suffix, keys = suffix[order], keys[order]
    first = np.searchsorted(keys, sortable(tests.low), "left")
    count = np.searchsorted(keys, sortable(tests.high), "right") - first
    which = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return suffix[first[which] + within], which


def document_matches(texts: list[list[bytes]] | list[np.ndarray], tests: TestSuffixes) -> list[tuple]:
    """(n_words, span starts, span ends, items) for each document of a shard."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1  # one unknown word between documents
    words = np.concatenate([np.append(t, np.int32(0)) for t in texts]).astype(np.int32)
    at, which = shard_matches(words, tests)
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + tests.lengths[which], -1)
    covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
    doc = np.searchsorted(begins, starts, "right") - 1
    found: list[tuple] = [(int(n), [], [], []) for n in sizes]
    for d, a, b in zip(doc.tolist(), (starts - begins[doc]).tolist(), (ends - begins[doc]).tolist()):
        found[d][1].append(a)
        found[d][2].append(b)
    owner = np.searchsorted(begins, at, "right") - 1
    pairs = pd.DataFrame({"doc": owner, "item": tests.items[which]}).drop_duplicates()
    for d, item in zip(pairs["doc"], pairs["item"]):
        found[d][3].append(item)
    return found


def match_block(text: Column, tests) -> Column:
    """struct(n_words, starts, ends, items) of each text; ``tests`` is a
    broadcast block of test suffixes."""
    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<string>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        block: TestSuffixes = tests.value
        number = block.numbers.get
        for texts in batches:
            out: list[tuple] = []
            shard: list[np.ndarray] = []
            held = 0
            for text in texts:
                words = words_of(text)
                shard.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    out += document_matches(shard, block)
                    shard, held = [], 0
            if shard:
                out += document_matches(shard, block)
            yield pd.DataFrame(out, columns=["n_words", "starts", "ends", "items"])

    return match(text.cast("binary"))


def benchmark_blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of at most ``BLOCK_BYTES`` (or one item)."""
    held, size = [], 0
    rows = items.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    for name, content in rows.distinct().toLocalIterator():
        if held and size + len(content) > BLOCK_BYTES:
            yield suffixes_of(held, window)
            held, size = [], 0
        held.append((name, bytes(content)))
        size += len(content)
    yield suffixes_of(held, window)


def benchmark_overlap(docs: DataFrame, items: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (array of start and end word of
    each verbatim match), ``n_hit`` (words inside them), ``items`` (sorted ids
    of the benchmark items found) and ``contaminated`` (at least a twentieth
    of the words are hit)."""
    context = docs.sparkSession.sparkContext
    blocks = [match_block(F.col(text), context.broadcast(tests))
              for tests in benchmark_blocks(items, item_id, item_text, window)]
    found = docs.withColumn("_found", F.array(*blocks))
    spans = F.array_sort(F.flatten(F.transform(
        "_found", lambda b: F.arrays_zip(b["starts"].alias("start"), b["ends"].alias("end")))))
    union = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"])))
            .alias("n")),
        lambda done: done["n"])
    return (found.withColumns({
                "n_words": F.col("_found")[0]["n_words"],
                "spans": spans.cast("array<struct<start:int,end:int>>"),
                "items": F.array_sort(F.array_distinct(F.flatten(F.col("_found.items"))))})
            .withColumn("n_hit", union)
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (20 * F.col("n_hit") >= F.col("n_words")))
            .drop("_found"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    judged = benchmark_overlap(docs.withColumn("_row", F.struct(*docs.columns)), items)
    return judged.where(~F.col("contaminated")).select("_row.*")
