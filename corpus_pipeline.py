"""The corpus pipeline: raw documents to token ids, stage by stage.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes each result as Parquet and hands it, read again, to the next stage, so
a stage that fails can be repeated alone.

All stages but the last return the columns they were given, and change only
``text``, ``lang`` and ``n_chars``; columns named like an operator's own results
are kept as they are.  Null and repeated ids, null texts and empty tables are
handled; what happens to them is up to each operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm import decontaminate, language, lines, simhash, tokens
from chainsift.llm.jobs import VOCABULARY
from chainsift.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters; name the language where it is missing.

    With no language to learn from, documents stay and are named undetermined.
    """
    guess = language.predict_language(F.col("text"), language.language_profiles(docs))
    return (docs.withColumn("_guess", guess)
            .where((F.col("_guess.lang") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", "_guess.lang")).select(*docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that ten documents share."""
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("n_lines", "n_dropped")}
    return (lines.dedup_lines(docs.withColumnsRenamed(aside))
            .withColumn("n_chars", F.length("text").cast("long"))
            .select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a stored number.
    """
    path = run_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicate_groups(rows.withColumn("_place", place), "_place")
    first = groups.where("_place = component_id").select("_place._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spec = spark.sparkContext.broadcast(tokens.read_vocabulary(path))
    return docs.select("doc_id", "lang", "source", tokens.encode(F.col("text"), spec).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last stage's table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
