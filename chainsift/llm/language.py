"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (n = 1 to 3, words padded
with a space) in rank order, counted over every training document.  A document
is ranked the same way; for each profile the distances between the ranks of
its n-grams are summed, an n-gram missing from the profile costing the most,
and the nearest profile names the language.

Edge cases: a null text or one without letters is ``und`` with score 0; equal
distances go to the alphabetically first language; rows with a null language
don't train; with no training rows every document is ``und``; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Profiles are sent to every task; more languages than this raise an error.
MAX_LANGUAGES = 2000
# Characters ranked at once and n-grams held before counts are handed to Spark.
CHUNK = 1 << 20
HELD = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of a text's n-grams, one pair of arrays per chunk.

    A code holds up to three code points of 21 bits.  Nothing is yielded for a
    text without letters.
    """
    if not text or not any(map(str.isalpha, text)):
        return
    for at in range(0, len(text), CHUNK):
        words = NOT_LETTERS.sub(" ", text[at:at + CHUNK].lower())
        points = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
        pairs = points[:-1] << 21 | points[1:]
        triples = pairs[:-1] << 21 | points[2:]
        inner = points[1:-1] != 32  # a lone space, or one inside a triple, says nothing
        codes = np.concatenate([points[1:-1][inner], pairs, triples[inner]])
        if not len(codes):  # a chunk without letters in a text that has some
            continue
        codes.sort()
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        yield codes[first], np.diff(np.append(first, len(codes)))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal codes."""
    if len(parts) == 1:
        return parts[0]
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    if len(codes) > size:  # only codes that can still make the list are sorted
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")][:size]


def language_profiles(training: DataFrame, text: str = "text", lang: str = "lang",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, code, place): each language's ``size`` most frequent n-grams over
    all rows of ``training`` with a language, place 0 the most frequent."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        waiting = 0

        def flush() -> Iterator[pd.DataFrame]:
            for name, parts in held.items():
                codes, counts = merged(parts)
                yield pd.DataFrame({"lang": name, "code": codes, "n": counts})
            held.clear()

        for batch in batches:
            for name, content in zip(batch["lang"], batch["text"]):
                for part in ngrams(content):
                    held.setdefault(name, []).append(part)
                    waiting += len(part[0])
                    if waiting > HELD:
                        held.update({k: [merged(v)] for k, v in held.items()})
                        waiting = sum(len(v[0][0]) for v in held.values())
                        if waiting > HELD // 2:
                            yield from flush()
                            waiting = 0
        yield from flush()

    rows = training.where(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = (rows.mapInPandas(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    # The leaders of each piece of a language, then the leaders of those.
    pieces = counts.groupBy("lang", F.pmod(F.xxhash64("code"), F.lit(64)).alias("piece")).agg(
        F.expr(f"slice(array_sort(collect_list(struct(-n AS n, code))), 1, {size})").alias("top"))
    leaders = pieces.select("lang", F.explode("top").alias("t")).groupBy("lang").agg(
        F.expr(f"slice(array_sort(collect_list(t)), 1, {size})").alias("top"))
    return leaders.select("lang", F.posexplode("top").alias("place", "t")).select(
        "lang", F.col("t.code").alias("code"), "place")


def predict_language(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """struct(lang, score) for each whole text.

    The score runs from 0 (no n-gram of the text is in the profile) to 1 (the
    same n-grams in the same order).  ``profiles`` comes from
    :func:`language_profiles` and has at most ``size`` rows per language.
    """
    rows = profiles.limit(MAX_LANGUAGES * size + 1).toPandas()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    names = sorted(set(rows["lang"]))
    known = np.unique(rows["code"].to_numpy(np.int64))
    places = np.full((len(names), len(known) + 1), -1, np.int32)  # last column: unknown n-grams
    places[rows["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(np.int64),
           np.searchsorted(known, rows["code"].to_numpy(np.int64))] = rows["place"].to_numpy()

    def nearest(content: str | None) -> tuple[str, float]:
        parts = list(ngrams(content))
        if not parts or not names:
            return UNDETERMINED, 0.0
        top = ranked(*merged(parts), size)
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        there = places[:, at]
        apart = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (size * len(top))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, training: DataFrame, text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``, learned from the
    texts and languages of ``training``; they replace columns of the same name."""
    guess = predict_language(F.col(text), language_profiles(training, text, lang))
    return (docs.withColumn("_guess", guess)
            .withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")})
            .drop("_guess"))
