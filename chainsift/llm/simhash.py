"""SimHash near-duplicate groups, found by pigeonring filtering.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form groups.

Candidates come from the pigeonring principle.  Lay the fingerprint's
``SEGMENTS`` segments on a ring: if two fingerprints differ in at most d bits,
some segment starts a chain in which the first l segments together differ in
at most ``l * d / SEGMENTS`` bits, for every l.  The chain's first segments
must therefore agree exactly, and the next ones may hold one difference, so
one half of them agrees too: both together are the join key.  The longer chains
are tested next, and only survivors get the full Hamming check.

Edge cases: a null or blank text has fingerprint 0 and is linked like any
other; a text shorter than one shingle is hashed whole; repeated rows and
null ids are kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.operators.graph import connected_components
from chainsift.session import ensure_checkpoint_dir

SEED = 42
BITS = 64
SEGMENTS = 8
SEGMENT_BITS = BITS // SEGMENTS
# Shingles whose bits are counted at once: bounds memory on very long texts.
CHUNK = 1 << 15
# Fingerprints compared with each other in one group; larger buckets are split.
BLOCK = 1024


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - span], ends[span:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), CHUNK):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`fingerprint_of`."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return compute(text.cast("binary"))


def chain_budgets(max_distance: int) -> list[tuple[int, int]]:
    """(bits from the chain's start, differences allowed there), listed where
    a longer chain would be allowed one more difference."""
    allowed = [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 2)]
    return [(SEGMENT_BITS * (i + 1), allowed[i]) for i in range(SEGMENTS)
            if i == SEGMENTS - 1 or allowed[i + 1] > allowed[i]]


def linked(one: np.uint64, others: np.ndarray, budgets: list[tuple[int, int]]) -> np.ndarray:
    """Which of ``others`` stay within every chain budget against ``one``;
    all are rotated so that the chain starts at the highest bit.  The last
    budget covers all bits: the full Hamming check."""
    differ = others ^ one
    keep = np.ones(len(others), bool)
    for bits, most in budgets:
        keep &= np.bitwise_count(differ >> np.uint64(BITS - bits)) <= most
    return keep


def spanning_links(ring: np.ndarray, budgets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Positions of linked pairs that connect whatever is connected in one
    bucket: fewer links than fingerprints, never all pairs."""
    found, left = [], np.arange(len(ring))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = linked(ring[at], ring[left], budgets)
            if near.any():
                found += [(at, other) for other in left[near]]
                reached += left[near].tolist()
                left = left[~near]
    return found


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints in column
    ``fingerprint`` exactly as all pairs within ``max_distance`` bits would.

    A bucket of more than ``BLOCK`` fingerprints is dealt into blocks, and
    every two blocks meet in a group of their own, so no task holds it whole.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 1}")
    budgets = chain_budgets(max_distance)
    # The chain's first ``exact`` bits agree; up to bit ``wide`` one may differ,
    # before or after ``middle``.
    exact, wide = budgets[0][0], budgets[min(1, len(budgets) - 1)][0]
    middle = (exact + wide) // 2
    near_half = ~(((1 << (middle - exact)) - 1) << (wide - middle))
    value = F.col("fingerprint")
    chains = []
    for start in range(0, BITS, SEGMENT_BITS):
        ring = value if start == 0 else F.shiftleft(value, start).bitwiseOR(
            F.shiftrightunsigned(value, BITS - start))
        for half, head in enumerate((
                F.shiftrightunsigned(ring, BITS - middle),
                F.shiftrightunsigned(ring, BITS - wide).bitwiseAND(F.lit(near_half)))):
            chains.append(F.struct(F.lit(2 * start + half).alias("chain"), head.alias("head"),
                                   ring.alias("ring")))
    keyed = prints.select(F.explode(F.array(*chains)).alias("c")).select("c.*")
    sizes = (keyed.groupBy("chain", "head").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1")
             .select("chain", "head", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("ring"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    buckets = (keyed.join(sizes, ["chain", "head"])
               .select("chain", "head", "ring", own.alias("own"), other.alias("other"))
               .groupBy("chain", "head", F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high"))
               .agg(F.collect_list("ring").alias("rings"))
               .where(F.size("rings") > 1))

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def connect(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for chains, rings in batches:
            out = []
            for start, members in zip(chains // 2, rings):
                ring = np.asarray(members, np.int64).view(np.uint64)
                pairs = spanning_links(ring, budgets)
                turn, back = np.uint64(start), np.uint64((BITS - start) % BITS)
                whole = ((ring >> turn) | (ring << back) if start else ring).view(np.int64)
                out.append([{"src": int(whole[a]), "dst": int(whole[b])} for a, b in pairs])
            yield pd.Series(out)

    return (buckets.select(F.explode(connect("chain", "rings")).alias("link"))
            .select("link.src", "link.dst").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row: the fingerprint as 16
    hex digits and the smallest key of the row's near-duplicate group."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Ids and fingerprints only; stored, since every later step reads them.
    prints = docs.select(F.col(key).alias("id"),
                         fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = fingerprint_links(firsts.select("fingerprint"), max_distance).checkpoint()
    groups = connected_components(links)
    rooted = (firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("component", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
