"""The whole pipeline over the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from chainsift.llm import jobs


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = corpus_pipeline.run(spark, sf001).collect()
    ids = [r["doc_id"] for r in left]
    assert 0.5 * docs.count() < len(ids) == len(set(ids))
    assert all(len(r["ids"]) > 0 for r in left)
    bad = {r["doc_id"] for r in jobs.contaminated_documents(spark, sf001).where("contaminated").collect()}
    assert len(bad) > 0 and not bad & set(ids)


def test_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).dtypes == docs.dtypes, name


def test_documents_stay_when_no_language_is_named(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, unnamed, "").collect()
    assert {r["doc_id"] for r in left} == {r["doc_id"] for r in docs.collect()
                                           if any(map(str.isalpha, r["text"] or ""))}
    assert {r["lang"] for r in left} == {"und"}


def test_one_document_stays_of_every_group(spark):
    """Ids that are missing or repeated, and rows that are, made up for the test."""
    one, two, three = ("the river and the stone " * 9, "wind again in the morning " * 9, "blue green x 42 " * 9)
    rows = [(None, one), (None, two), (None, two), (1, three), (1, three), (1, "a b c d e f"), (2, three)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(
        [(None, one), (None, two), (1, three), (1, "a b c d e f")], key=str)


CLASHING = ["score", "lang_pred", "n_lines", "n_dropped", "fingerprint", "component_id", "contaminated", "items"]


def test_stages_keep_columns_named_like_results(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 40")
    docs = docs.withColumns({c: F.concat(F.lit("own "), "doc_id") for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns, name
        assert left.count() > 0 and all(r[c] == f"own {r['doc_id']}" for r in left.collect() for c in CLASHING), name


def test_stages_on_null_texts_and_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 3")
    for name, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, docs.withColumn("text", F.lit(None).cast("string")), sf001)
        assert nothing.count() == {"language": 0, "near duplicates": 1}.get(name, 3), name
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
