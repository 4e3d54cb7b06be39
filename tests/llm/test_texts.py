"""Operators on whole texts against plain Python that reads the rules literally."""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from chainsift.llm import decontaminate, jobs, lines, sharding, simhash, substrings, tokens

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_id(frame):
    return {r[0]: r for r in frame.collect()}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_shards(docs, rows):
    got = by_id(sharding.shard_manifest(docs, [1.0] * 5))
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for i, text in rows:
        row = got[i]
        data = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert row["grown_shard"] in (row["shard"], 5)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_weights_and_repeated_rows(spark):
    keys = spark.range(20_000).withColumn("shard", sharding.shard_of(F.col("id"), [1, 3]))
    share = keys.where("shard = 1").count() / 20_000
    assert 0.73 < share < 0.77
    same = spark.range(500).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x").alias("text"))
    slots = [r["slot"] for r in sharding.shard_manifest(same, [1.0] * 3).collect()]
    assert sorted(slots) == list(range(500))


def simhash_by_hand(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints: dict) -> dict:
    left, found = set(prints), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            at = todo.pop()
            if at in left:
                left.discard(at)
                group.add(at)
                todo += [o for o in left if (prints[o] ^ prints[at]).bit_count() <= 3]
        found |= {i: min(group) for i in group}
    return found


def test_simhash_groups(docs, rows):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: simhash_by_hand(t) for i, t in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == components_by_hand(prints)


@pytest.mark.parametrize("block", [3, 1024])
def test_links_of_crowded_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    centre = 0x0123456789ABCDEF
    prints = {centre ^ sum(1 << b for b in {i * 7 % 64, i * 13 % 64, i % 64}) for i in range(150)}
    prints |= {centre ^ 0x3F << s for s in range(0, 58, 5)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()
    whole = {v: p for p, v in signed.items()}
    near = defaultdict(set)
    for a, b in links:
        assert (whole[a] ^ whole[b]).bit_count() <= 3
        near[whole[a]].add(whole[b])
        near[whole[b]].add(whole[a])
    expected = components_by_hand({p: p for p in prints})
    left, got = set(prints), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            at = todo.pop()
            if at not in group:
                group.add(at)
                todo += near[at]
        left -= group
        got |= {i: min(group) for i in group}
    assert got == expected


def removed_by_hand(rows, width=100) -> dict:
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            if data[at:at + width] in seen:
                gone[at:at + width] = b"\x01" * width
            seen.add(data[at:at + width])
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("crowd", [2048, 2])
def test_repeated_text(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    got = by_id(substrings.remove_repeats(docs))
    assert {i: (r["n_bytes"], r["n_removed"], len(r["spans"]), bytes(r["kept"]))
            for i, r in got.items()} == removed_by_hand(rows)


def test_settling_in_small_shares(rows, monkeypatch):
    """A text cut into blocks has the same windows, each in one stretch."""
    monkeypatch.setattr(substrings, "BLOCK", 500)
    import numpy as np

    data = np.frombuffer(dict(rows)[0].encode() * 9, np.uint8)
    _, _, start, end = substrings.stretches(data)
    windows = [w for a, b in zip(start, end) for w in range(a, b - 99)]
    assert windows == list(range(len(data) - 99))


def test_repeated_ids(spark):
    text = "".join(map(chr, range(33, 126))) * 2  # made up
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (1, text + "?")],
                                  "doc_id long, text string")
    got = sorted((r["doc_id"] is None, r["n_bytes"], r["n_removed"])
                 for r in substrings.remove_repeats(frame).collect())
    first = removed_by_hand([(0, text)])[0][1]
    assert got == [(False, 186, 186), (False, 186, 186), (False, 187, 186), (True, 186, first)]


def test_tokens_match_the_tokenizers_library(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = Tokenizer.from_file(path)
    spec = spark.sparkContext.broadcast(tokens.read_vocabulary(path))
    got = by_id(docs.select("doc_id", tokens.encode(F.col("text"), spec).alias("ids"))
                .withColumn("back", tokens.decode(F.col("ids"), spec)))
    for i, text in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["back"] == theirs.decode(ids, skip_special_tokens=False)


def words_by_hand(text) -> list:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlap_by_hand(text, items) -> tuple:
    words, hit, found = words_by_hand(text), set(), set()
    for item, content in items:
        wanted = words_by_hand(content)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return (len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words))


@pytest.mark.parametrize("block_bytes", [16 << 20, 200])
def test_benchmark_overlap(spark, docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    texts = dict(rows)
    items = [(1, texts[5]), (2, texts[9][:200]), (10, "Zoë"), (3, None), (4, "..."), (2, "river stone of"),
             (5, texts[0]), (5, texts[0])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontaminate.benchmark_overlap(docs, bench))
    for i, text in rows:
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == overlap_by_hand(text, items)
    left = {r["doc_id"] for r in decontaminate.remove_contaminated(docs, bench).collect()}
    assert left == {i for i, t in rows if not overlap_by_hand(t, items)[3]}


def lines_by_hand(rows, least) -> dict:
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    split = {i: (t or "").split("\n") for i, t in rows}
    count = Counter(k for ls in split.values() for k in {key(line) for line in ls})
    out = {}
    for i, ls in split.items():
        kept = [line for line in ls if not key(line) or count[key(line)] < least]
        out[i] = (len(ls), len(ls) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches", [1, 6])
def test_shared_lines(docs, rows, batches):
    got = by_id(lines.dedup_lines(docs.withColumn("n_lines", F.lit("mine")), min_docs=10, batches=batches))
    expected = lines_by_hand(rows, 10)
    assert sum(v[1] for v in expected.values()) > 10
    assert {i: (r["n_lines"], r["n_dropped"], r["text"] or "") for i, r in got.items()} == expected


def test_tables(spark, sf001):
    """The jobs over the smallest tables, against the same plain Python."""
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = by_id(jobs.repeated_passages(spark, sf001))
    for i, (n, gone, spans, kept) in removed_by_hand(rows).items():
        assert tuple(got[i]) == (i, n, gone, spans, sha(kept))
    got = by_id(jobs.documents_without_shared_lines(spark, sf001))
    for i, (n, dropped, kept) in lines_by_hand(rows, 10).items():
        assert tuple(got[i]) == (i, n, dropped, sha(kept))
    got = by_id(jobs.contaminated_documents(spark, sf001))
    for i, text in rows:
        n, hit, found, bad = overlap_by_hand(text, items)
        assert tuple(got[i]) == (i, n, hit, len(found), sha(",".join(found)), bad)


@pytest.mark.parametrize("job", [
    lambda d: sharding.shard_manifest(d, [1.0] * 3), simhash.near_duplicate_groups,
    substrings.remove_repeats, lines.dedup_lines,
    lambda d: decontaminate.benchmark_overlap(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).collect() == []
