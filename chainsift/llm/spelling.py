"""Grouping of spelling variants: misspelt words and the form they stand for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that one is much
more frequent; following forms to the last gives the root of a variant.

Near words come from Gram matrices of letter counts.  One edit changes a
word's squared letter-count distance by at most two, so a NumPy product of two
blocks of count vectors finds every candidate among words of equal or adjacent
length, and comparing the letters settles it.  Words meet in blocks: the
alphabet is dealt into ``CLASSES`` classes, one edit touches two at most, so
near words hold the same letters of some two classes.

Edge cases: a null text or one without letters has no words; repeated rows
count again; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.session import ensure_checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
CLASSES = 4
# Words compared with each other in one task; larger blocks are dealt out.
BLOCK = 4096
# Distances computed at once: bounds a task's memory.
TOGETHER = 1 << 20


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6,
                min_count: int = 5) -> DataFrame:
    """(word, n): runs of letters with A-Z in lower case, of at least
    ``min_length`` letters and found at least ``min_count`` times."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def block_keys(word: Column) -> Column:
    """One key for every two letter classes: the word's letters in them."""
    @F.pandas_udf("array<string>")
    def keys(words: pd.Series) -> pd.Series:
        out = []
        for w in words:
            classes: list[list[str]] = [[] for _ in range(CLASSES)]
            for letter in sorted(w):
                classes[ord(letter) % CLASSES].append(letter)
            joined = ["".join(c) for c in classes]
            out.append([f"{a}{b} {joined[a]} {joined[b]}" for a, b in combinations(range(CLASSES), 2)])
        return pd.Series(out)

    return F.transform(keys(word), lambda k: F.xxhash64(k))


def one_edit(short: str, long: str) -> bool:
    """Whether one edit turns one of two different words into the other;
    ``long`` has as many letters as ``short`` or one more."""
    for at, (a, b) in enumerate(zip(short, long)):
        if a != b:
            return short[at + (len(short) == len(long)):] == long[at + 1:]
    return True


def numbered(parts: Iterable[str]) -> np.ndarray:
    """A number for each text, the same for equal texts."""
    seen: dict[str, int] = {}
    return np.array([seen.setdefault(p, len(seen)) for p in parts])


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """All near pairs among distinct words sorted by length."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(letters, return_inverse=True)
    counts = np.bincount(np.repeat(np.arange(len(words)) * len(alphabet), length) + letters,
                         minlength=len(words) * len(alphabet))
    counts = counts.reshape(len(words), -1).astype(np.float32)
    norms = (counts ** 2).sum(axis=1)
    adjacent = np.searchsorted(length, length + 1, "right")
    # An edit leaves the first or the last half of the shorter word alone.
    half = len(words[0]) // 2
    heads = numbered(w[:half] for w in words)
    tails = numbered(w[len(w) - half:] for w in words)
    first = 0
    while first < len(words):
        last = min(len(words), first + max(1, TOGETHER // (len(words) - first)))
        end = adjacent[last - 1]
        distance = (norms[first:last, None] + norms[first:end]
                    - 2 * counts[first:last] @ counts[first:end].T)
        a, b = np.nonzero(distance <= 2)
        a, b = a[a < b] + first, b[a < b] + first
        likely = (heads[a] == heads[b]) | (tails[a] == tails[b])
        for i, j in zip(a[likely].tolist(), b[likely].tolist()):
            if length[j] - length[i] <= 1 and one_edit(words[i], words[j]):
                yield i, j
        first = last


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every word of ``counts`` (word, n) with each of
    its near words, in both directions."""
    keyed = counts.select(F.explode(block_keys(F.col("word"))).alias("key"), "word", "n")
    sizes = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
             .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    blocks = (keyed.join(sizes, "key")
              .select("key", "word", "n", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .groupBy("key", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"))
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.char_length("word").alias("length"), "word", "n"))).alias("members")))

    @F.pandas_udf("array<struct<word:string,near:string,near_n:long>>")
    def pairs(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch_words, batch_counts in batches:
            out = []
            for words, n in zip(batch_words, batch_counts):
                words, n = words.tolist(), n.tolist()
                found = []
                for a, b in near_pairs(words):
                    found += [{"word": words[a], "near": words[b], "near_n": n[b]},
                              {"word": words[b], "near": words[a], "near_n": n[a]}]
                out.append(found)
            yield pd.Series(out, dtype=object)

    return (blocks.select(F.explode(pairs("members.word", "members.n")).alias("p"))
            .select("p.*").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every chain in ``forms`` (word, form).  Each
    round doubles the steps taken, and a form is far more frequent than its
    variant, so a few rounds reach every end."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = reached.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        reached = longer.drop("_next")
        if longer.where("_next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """Every word of ``counts`` (word, n) with its ``form`` and ``form_n`` (null
    unless some near word is at least ``times`` as frequent), the ``root`` that
    its forms lead to, and ``n_near``, its number of near words."""
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")).checkpoint()
    ends = roots(formed.where("form IS NOT NULL"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
