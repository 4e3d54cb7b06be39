"""Exact removal of repeated text: every byte that lies in a ``WIDTH``-byte
string which also starts earlier in the corpus.

Equal strings must meet without comparing all texts.  Each window of ``WIDTH``
bytes is represented by the ``ANCHOR``-byte piece in it with the smallest
hash, so equal windows share their anchor, and one anchor stands for a stretch
of some dozen windows.

1. Anchors are grouped.  A stretch that is equal as a whole to an earlier one
   is repeated; repeats within one task's documents are settled there, before
   the shuffle, so a passage in every document costs each task one row.
2. Where an anchor has different stretches, as at the edges of copied
   passages, their bytes are fetched and compared window by window.
3. Each document's repeated stretches are cut out of it.

Edge cases: a null text is empty; texts below ``WIDTH`` bytes are kept; rows
that repeat an id are ordered by their text, and exactly equal rows are one
document; a null id comes first; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import ensure_checkpoint_dir, run_dir

WIDTH = 100
ANCHOR = 32
# Bytes of a text hashed at once, and bytes of texts whose repeats a task settles itself.
BLOCK = 1 << 19
SETTLE = 32 << 20
# Stretches of one anchor compared with each other in one group.
CROWD = 2048

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 2 * WIDTH, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`hashes` gets any string's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[:len(data)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings [start, end), whatever their position."""
    h = (sums[end] - sums[start]) * INVERSES[start]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, stretch hash, start, end) of the stretches of a text:
    runs of windows with the same anchor."""
    parts = []
    for at in range(0, len(data) - WIDTH + 1, BLOCK):
        block = data[at:at + BLOCK + WIDTH - 1]
        sums = prefix_hashes(block)
        place = np.arange(len(block) - ANCHOR + 1)
        anchor = hashes(sums, place, place + ANCHOR)
        # The place in the low bits makes the leftmost of equal anchors win.
        least = (anchor & ~np.uint64((1 << 20) - 1)) | place.astype(np.uint64)
        reach, choices = 1, WIDTH - ANCHOR + 1
        while reach < choices:
            step = min(reach, choices - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        end = np.append(start[1:], len(chosen)) - 1 + WIDTH
        parts.append((anchor[chosen[start]], hashes(sums, start, end), start + at, end + at))
    return tuple(map(np.concatenate, zip(*parts)))


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of the same document become one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    _, group = np.unique(doc, return_inverse=True)
    shift = group * (1 << 33)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1])) if len(doc) else np.zeros(0, int)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return doc[first], start[first], (reach - shift)[last]


def settled(held: list[tuple]) -> pa.RecordBatch:
    """Rows for one task's share of stretches: the first of each kind, and the
    spans that these already show to be repeated (stretch hash null)."""
    doc = np.concatenate([np.full(len(s[1]), s[0], np.int64) for s in held])
    anchor, stretch, start, end = (np.concatenate([s[1 + i] for s in held]) for i in range(4))
    order = np.lexsort((start, doc, stretch, anchor))
    a, s = anchor[order], stretch[order]
    new = np.append(True, (a[1:] != a[:-1]) | (s[1:] != s[:-1]))
    first, later = order[new], order[~new]
    d, b, e = joined_spans(doc[later], start[later], end[later])
    none = np.arange(len(first) + len(d)) >= len(first)
    return pa.RecordBatch.from_pydict({
        # Spans only pass through the grouping, so they are spread evenly.
        "anchor": np.concatenate([anchor[first].view(np.int64), d * 1_000_003 + b]),
        "stretch": pa.array(np.concatenate([stretch[first].view(np.int64), d]), mask=none),
        "doc": np.concatenate([doc[first], d]),
        "start": np.concatenate([start[first], b]).astype(np.int32),
        "end": np.concatenate([end[first], e]).astype(np.int32)})


def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc, text) -> the rows of :func:`settled`."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else b""
            if len(data) >= WIDTH:
                held.append((doc, *stretches(data)))
                size += len(data)
            if size >= SETTLE:
                yield settled(held)
                held, size = [], 0
    if held:
        yield settled(held)


def compared(docs: list, starts: list, texts: list) -> list[tuple[int, int, int]]:
    """(doc, start, end) of the repeated spans among stretches of one anchor."""
    lengths = np.array([len(t) for t in texts])
    windows = lengths - WIDTH + 1
    found = []
    keys, which, offset = [], [], []
    for i, text in enumerate(texts):
        at = np.arange(windows[i])
        keys.append(hashes(prefix_hashes(np.frombuffer(text, np.uint8)), at, at + WIDTH))
        which.append(np.full(len(at), i))
        offset.append(at)
    key, which, offset = map(np.concatenate, (keys, which, offset))
    doc, start = np.array(docs, np.int64)[which], np.array(starts, np.int64)[which] + offset
    order = np.lexsort((start, doc, key))
    later = order[np.append(False, key[order][1:] == key[order][:-1])]
    for d, b, e in zip(*joined_spans(doc[later], start[later], start[later] + WIDTH)):
        found.append((int(d), int(b), int(e)))
    return found


def squeezed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts as they travel to a join."""
    codec = pa.Codec("zstd", compression_level=1)
    for texts in batches:
        yield pd.Series([len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True)
                         for t in texts], dtype=object)


def unsqueezed(packed: bytes) -> bytes:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def pieces(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The bytes of a packed text between starts and ends."""
    for packed, starts, ends in batches:
        out = []
        for p, a, b in zip(packed, starts, ends):
            text = unsqueezed(p)
            out.append([text[i:j] for i, j in zip(a.tolist(), b.tolist())])
        yield pd.Series(out, dtype=object)


def repeats(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for docs, starts, texts in batches:
        yield pd.Series([[{"doc": d, "start": a, "end": b} for d, a, b in compared(*group)]
                         for group in zip(docs, starts, texts)], dtype=object)


def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """A packed text without the spans between starts and ends."""
    for packed, starts, ends in batches:
        out = []
        for p, a, b in zip(packed, starts, ends):
            text = unsqueezed(p)
            a, b = ([], []) if a is None else (np.asarray(x, np.int64) for x in (a, b))
            if len(a):
                _, a, b = (x.tolist() for x in joined_spans(np.zeros(len(a), np.int64), a, b))
            kept = b"".join(text[i:j] for i, j in zip([0, *b], [*a, len(text)]))
            out.append((len(text), len(text) - len(kept), a, b, kept))
        yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "starts", "ends", "kept"])


def numbered(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (doc, id, text), and the same with each ``doc`` once.
    ``doc`` orders the documents; it is the id itself if ids are whole numbers
    and unique."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = dict(rows.dtypes)["id"] in ("tinyint", "smallint", "int", "bigint")
    odd = rows.where("id IS NULL").select("id").limit(1).unionByName(
        rows.groupBy("id").count().where("count > 1").select("id").limit(1))
    if whole and odd.isEmpty():
        rows = rows.select(F.col("id").cast("long").alias("doc"), "id", "text")
        return rows, rows
    order = rows.select("id", F.sha2("text", 256).alias("same")).distinct()
    order = (order.repartitionByRange("id", "same").sortWithinPartitions("id", "same")
             .withColumn("doc", F.monotonically_increasing_id()).checkpoint())
    named = rows.withColumn("same", F.sha2("text", 256)).alias("r")
    rows = (named.join(order.alias("o"), F.col("r.id").eqNullSafe(F.col("o.id"))
                       & (F.col("r.same") == F.col("o.same")))
            .select("o.doc", "r.id", "r.text"))
    return rows, rows.dropDuplicates(["doc"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, spans, kept) for every row: the removed byte
    spans of its text and the bytes that are left."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows, once = numbered(docs, key, text)
    same = Window.partitionBy("anchor", "stretch").orderBy("doc", "start")
    group = Window.partitionBy("anchor")
    found = (once.select("doc", F.col("text").cast("binary").alias("text"))
             .mapInArrow(anchored, "anchor long, stretch long, doc long, start int, end int")
             .withColumn("place", F.row_number().over(same))
             .withColumn("kinds", F.sum((F.col("place") == 1).cast("int")).over(group)))
    folder = run_dir(spark, "repeats")
    (found.where("stretch IS NULL OR place > 1 OR kinds > 1")
     .withColumn("repeated", F.expr("stretch IS NULL OR place > 1")).drop("stretch", "place")
     .write.parquet(folder))
    found = spark.read.parquet(folder)

    squeeze = F.pandas_udf(squeezed, "binary")

    def packed(texts: DataFrame) -> DataFrame:
        return texts.select("doc", "id", squeeze(F.col("text").cast("binary")).alias("packed"))

    wanted = (found.where("NOT repeated").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "start", "end", "kinds")).alias("w")))
    deals = F.ceil(F.col("p.w.kinds") / CROWD).cast("int")
    own = F.pmod(F.xxhash64("doc", "p.w.start"), deals).cast("int")
    fetched = (wanted.join(packed(once), "doc")
               .select("doc", F.explode(F.arrays_zip(
                   "w", F.pandas_udf(pieces, "array<binary>")("packed", F.col("w.start"), F.col("w.end")).alias("bytes"))).alias("p"))
               .select("doc", "p.w.anchor", "p.w.start", "p.bytes", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), deals - 1)).alias("other")))
    met = (fetched.groupBy("anchor", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"))
           .agg(F.collect_list(F.struct("doc", "start", "bytes")).alias("m")).where(F.size("m") > 1))
    compare = F.pandas_udf(repeats, "array<struct<doc:long,start:int,end:int>>")
    edges = met.select(F.explode(compare("m.doc", "m.start", "m.bytes")).alias("s")).select("s.*")

    spans = (found.where("repeated").select("doc", "start", "end").unionByName(edges)
             .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("s")))
    cut_out = F.pandas_udf(cut, "n_bytes long, n_removed long, starts array<int>, ends array<int>,"
                                " kept binary")
    left = packed(rows).join(spans, "doc", "left").select(
        F.col("id").alias(key), cut_out("packed", F.col("s.start"), F.col("s.end")).alias("c"))
    return left.select(key, "c.n_bytes", "c.n_removed",
                       F.arrays_zip(F.col("c.starts").alias("start"), F.col("c.ends").alias("end"))
                       .alias("spans"), "c.kept")
