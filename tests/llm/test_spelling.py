"""Spelling variants against plain Python that tries every pair of words."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from chainsift.llm import spelling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def near_by_hand(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(counts: dict) -> dict:
    near = {w: [v for v in counts if near_by_hand(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return found


def variants(counts) -> dict:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
            for r in spelling.spelling_variants(counts).collect()}


def test_word_counts(docs, rows):
    by_hand = Counter(w.translate(LOWER) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = dict(spelling.word_counts(docs, min_length=4, min_count=3).collect())
    assert got == {w: n for w, n in by_hand.items() if len(w) >= 4 and n >= 3}


def made_up_counts(letters: str, size: int) -> dict:
    """Words with many edits of each other, some edited twice."""
    rng = random.Random(7)
    words = {"a" * 3000, "a" * 3001, "b" + "a" * 2999}
    while len(words) < size:
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 9)))
        for _ in range(5):
            words.add(word)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                               word[:at] + rng.choice(letters) + word[at + 1:]])
    return {w: rng.choice([5, 5, 7, 25, 130, 700]) for w in sorted(words) if w}


def test_variants_match_every_pair_tried(spark):
    counts = made_up_counts("abcdeé", 700)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants(frame) == variants_by_hand(counts)


def test_large_blocks_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 8)
    monkeypatch.setattr(spelling, "TOGETHER", 50)
    counts = made_up_counts("ae", 150)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants(frame) == variants_by_hand(counts)


def test_no_words(spark):
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "42 !")], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(empty)).count() == 0
