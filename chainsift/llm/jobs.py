"""Corpus jobs over a folder of ``<table>.parquet`` tables.

Each job is a function ``(spark, root)`` with production settings; the modules
beside this one hold the operators and their general interfaces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm import (decontaminate, language, lines, neighbours, quality, secrets, sharding,
                           simhash, substrings, tokens)

SHARDS = 40
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(key: str, parts: int, part: int) -> Column:
    """Rows kept from training: ``part`` of ``parts`` by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def text_digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and its shard after growth."""
    return sharding.shard_manifest(table(spark, root, "documents"), [1.0] * SHARDS)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them are held out of training."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"),
                                        docs.where("NOT held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a third of them are held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    out = held_out("doc_id", 3, 1)
    labels = table(spark, root, "labels").where(~out).select("doc_id", "quality")
    model = quality.fit_quality(quality.labelled_sample(docs, labels, "doc_id"))
    return (docs.select("doc_id", out.alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without text that occurs earlier."""
    return substrings.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spec = spark.sparkContext.broadcast(tokens.read_vocabulary(path))
    return (table(spark, root, "documents").select("doc_id", tokens.round_trip(F.col("text"), spec).alias("t"))
            .select("doc_id", "t.*"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items every document repeats, and whether it must go."""
    found = decontaminate.benchmark_overlap(table(spark, root, "documents").select("doc_id", "text"),
                                            table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that ten documents share."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          text_digest("text").alias("kept_sha256"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts by kind and where they stand."""
    found = secrets.find_secrets(table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    written = F.filter("spans", lambda s: s["kind"] != "bare")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(secrets.listed(written), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"))
