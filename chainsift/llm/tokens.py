"""Byte-pair encoding and decoding with a published vocabulary.

The distinct pre-tokens (short words) of some texts lie side by side in one
contiguous array of parts, with the merge rank of every two neighbouring parts
beside it.  Each word's ranks are scanned for the lowest, that boundary is
deleted, and the ranks next to it are refreshed, until no neighbours can merge.
NumPy takes these steps for all words at once.

Edge cases: a null text is empty and gives no ids; a special token's string in
a text becomes that token; repeated rows are kept; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level vocabularies cut a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_MERGE = np.int32(2 ** 31 - 1)
# Characters of text whose words are encoded together: bounds a worker's memory.
TOGETHER = 1 << 21


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks, ids and special tokens of a byte-level BPE file."""

    def __init__(self, spec: dict) -> None:
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes = {i: t for t, i in ids.items()}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [(raw(a), raw(b)) for a, b in merges]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)  # by rank
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pairs = keys[self.pair_ranks]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbouring parts."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        part = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank = np.full(len(part), NO_MERGE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(part[inside], part[inside + 1])
        whole: list[tuple[np.ndarray, np.ndarray]] = []
        while len(part):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(part))))
            open_ = lowest != NO_MERGE
            whole.append((word[~open_], part[~open_]))
            part, word, rank, lowest = part[open_], word[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            # In a run of equal parts every second pair merges, from the left.
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - run) % 2 == 0]
            part[at] = self.merged[rank[at]]
            left = np.ones(len(part), bool)
            left[at + 1] = False
            part, word, rank = part[left], word[left], rank[left]
            at -= np.arange(len(at))
            for near in (at, at[at > 0] - 1):
                next_ = np.minimum(near + 1, len(part) - 1)
                same = (word[near] == word[next_]) & (near != next_)
                rank[near] = np.where(same, self.ranks(part[near], part[next_]), NO_MERGE)
        word, part = (np.concatenate([w[i] for w in whole]) for i in (0, 1)) if whole else (word, part)
        return part[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts."""
        numbers: dict[str, int] = {}
        rows = []
        for text in texts:
            row: list[int] = []
            at = 0
            for special in [*self.split.finditer(text or ""), None]:
                plain = (text or "")[at:special.start() if special else None]
                row += [numbers.setdefault(w, len(numbers)) for w in PRE_TOKEN.findall(plain)]
                if special:
                    row.append(-self.special[special.group()] - 1)
                    at = special.end()
            rows.append(np.array(row, np.int64))
        ids, sizes = self.encode_words([w.encode() for w in numbers])
        # Special tokens follow as words of one id each.
        own = np.array(sorted(self.special.values()), np.int32)
        ids, sizes = np.append(ids, own), np.append(sizes, np.ones(len(own), np.int64))
        starts = np.cumsum(sizes) - sizes
        out = []
        for row in rows:
            row = np.where(row < 0, len(numbers) + np.searchsorted(own, -row - 1), row)
            n = sizes[row]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append(ids[np.repeat(starts[row], n) + within])
        return out

    def decode(self, ids) -> str:
        """The text of ``ids``; byte sequences that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """The JSON text of a vocabulary file on the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """Built once per Python worker."""
    return Vocabulary(json.loads(spec))


def together(texts: pd.Series) -> Iterator[list[str | None]]:
    """Texts in lists of about ``TOGETHER`` characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode(text: Column, spec) -> Column:
    """array<int> of token ids; ``spec`` is a broadcast vocabulary text."""
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(spec.value)
        for texts in batches:
            for some in together(texts):
                yield pd.Series(words.encode(some), dtype=object)

    return ids(text)


def decode(ids: Column, spec) -> Column:
    """The text of an array<int> of token ids; null stays null."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(spec.value)
        for arrays in batches:
            yield pd.Series([None if a is None else words.decode(a.tolist()) for a in arrays],
                            dtype=object)

    return texts(ids)


def round_trip(text: Column, spec) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256): digests of a text's ids,
    as little-endian 32-bit integers, and of the text decoded from them."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = vocabulary(spec.value)
        for texts in batches:
            for some in together(texts):
                yield pd.DataFrame([(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                     sha256(words.decode(ids.tolist()).encode()).hexdigest())
                                    for ids in words.encode(some)],
                                   columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
