"""Removal of lines that many documents share.

Line keys live in an index of sorted runs, like a log-structured store: each
batch of documents is counted against the runs already there, and what it adds
becomes a new run of level 0.  When a level holds ``FAN_IN`` runs they are
compacted into one run of the next level, so an index of any age has few runs.

A line's key is the line without white space at its ends and with A-Z in lower
case; keys are stored as 128-bit hashes.  Lines with an empty key are never
dropped.

Edge cases: a null or empty text is one empty line; a line repeated inside a
document counts once for it; repeated rows count as documents of their own; an
empty table gives an empty result; result columns replace columns of the same
name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.session import bounded_broadcast, ensure_checkpoint_dir, run_dir

FAN_IN = 4
BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """array<struct<a, b>>: the 128-bit key of each line, null for blank lines."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"),
                                           F.xxhash64(F.lit(1), bare).alias("b")))

    return F.transform(F.split(lower, "\n", -1), key)


class SharedLines:
    """An index of line keys and the number of documents that have each, as
    sorted runs (a, b, n_docs) under a folder of its own."""

    def __init__(self, spark: SparkSession, min_docs: int) -> None:
        self.spark = spark
        self.min_docs = min_docs
        self.folder = run_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema("a long, b long, n_docs long").parquet(*paths)
                .groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs")))

    def keys(self) -> DataFrame:
        """Keys (a, b) found in at least ``min_docs`` documents so far."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "a long, b long")
        return self._merged(paths).where(F.col("n_docs") >= self.min_docs).select("a", "b")

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Add a batch of documents.

        Lines that the runs already settle as shared are anti-joined away; the
        others are counted into a new run, and full levels are compacted.
        """
        found = (docs.select(F.explode(F.array_distinct(line_keys(F.col(text)))).alias("k"))
                 .where("k IS NOT NULL").groupBy("k.a", "k.b")
                 .agg(F.count(F.lit(1)).alias("n_docs")))
        if self.written:
            found = found.join(self.keys(), ["a", "b"], "left_anti")
        self._write(found, 0)
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` joined again without the sorted positions ``dropped``: the
    stretches between dropped lines are copied, so long texts stay linear."""
    both = F.struct(lines.alias("lines"), F.concat(
        F.array(F.lit(-1)), dropped, F.array(F.size(lines))).alias("cut"))
    # The one-element array binds both values once for the inner function.
    kept = F.transform(F.array(both), lambda t: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(t["cut"]) - 1),
        lambda i: F.slice(t["lines"], F.element_at(t["cut"], i) + 2,
                          F.element_at(t["cut"], i + 1) - F.element_at(t["cut"], i) - 1))))
    return F.array_join(kept[0], "\n")


def drop_shared_lines(docs: DataFrame, shared: DataFrame, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` with every line whose key is in ``shared`` (a, b) removed from
    ``text``, and the columns ``n_lines`` (before) and ``n_dropped``."""
    def row(part: int) -> Column:  # a row is found again by a 128-bit hash
        return F.xxhash64(F.lit(part), F.col(key), F.col(text))

    hits = (docs.select(row(0).alias("_r0"), row(1).alias("_r1"),
                        F.posexplode(line_keys(F.col(text))).alias("pos", "k"))
            .where("k IS NOT NULL")
            .select("_r0", "_r1", "pos", F.col("k.a").alias("a"), F.col("k.b").alias("b"))
            .join(bounded_broadcast(shared), ["a", "b"], "left_semi")
            .groupBy("_r0", "_r1").agg(F.array_sort(F.collect_set("pos")).alias("_dropped")))
    joined = (docs.withColumns({"_r0": row(0), "_r1": row(1)})
              .join(hits.hint("shuffle_hash"), ["_r0", "_r1"], "left"))
    lines = lines_of(F.col(text))
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"),
        text: F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(
            without(lines, F.col("_dropped")))}).drop("_r0", "_r1", "_dropped")


def dedup_lines(docs: DataFrame, min_docs: int = 10, batches: int = 2, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents,
    indexed in ``batches`` batches."""
    index = SharedLines(docs.sparkSession, min_docs)
    for batch in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64(key), F.lit(batches)) == batch), text)
    ensure_checkpoint_dir(docs.sparkSession)
    return drop_shared_lines(docs, index.keys().checkpoint(), key, text)
