"""Trained models on held-out rows, nearest neighbours against all pairs, and
chat layouts."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainsift.llm import chat, jobs, language, neighbours, quality


def test_languages_of_held_out_rows(spark, sf01):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, sf01).collect()
    out = [r for r in rows if r["held_out"]]
    assert len(rows) == len(truth) and len(out) > 100
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in out) > 0.97 * len(out)


def test_language_edges(spark, docs):
    training = spark.createDataFrame([("the wind and the river", "en"), ("der Wind und der Fluss", "de"),
                                      ("x", None), (None, "fr")], "text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, training).collect()}
    assert got[0]["lang_pred"] in ("en", "de")
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
               for r in got.values())
    none = language.identify_languages(docs, training.where("lang IS NULL")).collect()
    assert {r["lang_pred"] for r in none} == {"und"}


def test_language_of_a_long_text_with_chunks_without_letters(spark):
    words = "the wind and the river " * 10
    texts = [words + "1 " * language.CHUNK + ".", "7" * language.CHUNK + words, words]
    frame = spark.createDataFrame([(t, "en") for t in texts] + [("der Wind und der Fluss", "de")],
                                  "text string, lang string")
    assert [r["lang_pred"] for r in language.identify_languages(frame, frame).collect()] == ["en"] * 3 + ["de"]


def test_quality_of_held_out_rows(spark, sf01):
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = jobs.document_quality(spark, sf01).collect()
    out = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    good = [r["score"] for r in out if truth[r["doc_id"]] == 1]
    bad = [r["score"] for r in out if truth[r["doc_id"]] == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_quality_gradients():
    """The hand-written gradients against finite differences."""
    rng = np.random.default_rng(0)
    model = quality.AttentionModel(np.zeros(5), np.ones(5))
    model.weights = {k: rng.normal(size=v.shape) for k, v in model.weights.items()}
    x, starts, y = rng.normal(size=(7, 5)), np.array([0, 2, 6]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = model.forward(x, starts)["p"]
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for name, gradient in model.gradients(x, starts, y).items():
        weight = model.weights[name]
        for at in list(np.ndindex(weight.shape))[:6]:
            before = weight[at]
            weight[at] = before + 1e-6
            high = loss()
            weight[at] = before - 1e-6
            low = loss()
            weight[at] = before
            assert abs((high - low) / 2e-6 - gradient[at]) < 1e-5


def test_labelled_sample_fetches_the_chosen_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 7)],
                                   "doc_id long, quality int")
    rows = quality.labelled_sample(docs, labels, "doc_id").collect()
    assert sorted(map(tuple, rows), key=str) == [("a", 1), ("a", 1), (None, 0)]
    assert quality.labelled_sample(docs.limit(0), labels, "doc_id").count() == 0


def test_copies_do_not_fill_the_labelled_sample(spark):
    texts = spark.range(300).select(F.concat(F.lit("text "), "id").alias("text"))
    lowest, *others = [r["text"] for r in texts.orderBy(F.xxhash64("text")).collect()]
    rows = [(i, lowest, 1) for i in range(150)] + [(150 + i, t, i % 2) for i, t in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for labelled in (docs, quality.labelled_sample(docs.drop("quality"), docs.drop("text"), "doc_id", sample=50)):
        assert isinstance(quality.fit_quality(labelled, sample=50), quality.AttentionModel)


def test_quality_edges(spark, docs):
    labelled = docs.select("text", F.lit(1).alias("quality"))
    assert quality.fit_quality(labelled) == 1.0
    assert quality.fit_quality(labelled.limit(0)) == 0.5
    model = quality.fit_quality(docs.select("text", (F.col("doc_id") % 2).alias("quality")))
    scores = docs.select(quality.quality_score(F.col("text"), model)).collect()
    assert all(0 <= s[0] <= 1 for s in scores)


def neighbours_by_hand(vectors: dict, query: int, k: int) -> list:
    scores = {i: sum(a * b for a, b in zip(vectors[query], v)) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def recall(found, vectors: dict, k: int) -> float:
    lists: dict = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(r["query_id"], []).append(r["vec_id"])
    same = [len(set(ids) & set(neighbours_by_hand(vectors, q, k))) / len(ids) for q, ids in lists.items()]
    return float(np.mean(same))


def test_neighbours(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    vectors = {r["vec_id"]: [float(x) for x in r["embedding"]] for r in table.collect()}
    found = jobs.nearest_embeddings(spark, sf01).collect()
    assert len(found) == 20 * sum(i % 20 == 0 for i in vectors)
    assert recall(found, vectors, 20) >= 0.95


def test_neighbours_when_few_of_them_start_in_one_part(spark, monkeypatch):
    """Small parts stand for a large table: the rounds of descent must find the rest."""
    monkeypatch.setattr(neighbours, "LEAF", 8)
    x = np.random.default_rng(5).normal(size=(8000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}))
    found = neighbours.nearest(frame, F.col("vec_id") % 40 == 0).toPandas().groupby("query_id")["vec_id"]
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    same = [len(set(ids) & set(np.argsort(-scores[q])[:20])) / 20 for q, ids in found]
    assert len(same) == 200 and np.mean(same) >= 0.95, np.mean(same)


def test_neighbours_beside_a_much_longer_vector(spark):
    x = np.random.default_rng(6).normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[17] *= 100_000
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}))
    found = neighbours.nearest(frame, F.col("vec_id") % 30 == 0).toPandas().groupby("query_id")["vec_id"]
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    same = [len(set(ids) & set(np.argsort(-scores[q])[:20])) / 20 for q, ids in found]
    assert len(same) == 100 and np.mean(same) >= 0.95, np.mean(same)


def test_neighbours_of_odd_vectors(spark):
    rng = random.Random(1)
    vectors = {i: [rng.gauss(0, 1) * (1 + i % 3) for _ in range(4)] for i in range(9)}
    vectors |= {i: vectors[0] for i in range(20, 60)}  # one vector many times
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan")] * 4),
           (104, [float("inf"), 0.0, 0.0, 0.0]), (105, [1.0]), (None, [1.0] * 4), (3, vectors[3])]
    frame = spark.createDataFrame(list(vectors.items()) + odd, "vec_id long, embedding array<double>")
    for k in (5, 100):
        found = neighbours.nearest(frame, F.col("vec_id") < 30, k).collect()
        for query in (i for i in vectors if i < 30):
            got = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
            assert got == neighbours_by_hand(vectors, query, k)
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") < 30).collect() == []


@pytest.mark.parametrize("record, turns", [
    ({"prompt": "p", "completion": "c", "id": 3}, [("user", "p"), ("assistant", "c")]),
    ({"instruction": "i", "input": "", "output": None}, [("user", "i"), ("assistant", "")]),
    ({"instruction": "i", "input": "n", "output": "o"}, [("user", "i\n\nn"), ("assistant", "o")]),
    ({"messages": [{"role": "system", "content": "s", "name": "x"}, {"role": "user", "content": None}],
      "meta": {"a": [1]}}, [("system", "s"), ("user", "")]),
    ({"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]},
     [("user", "h"), ("assistant", "g")]),
    ({"messages": []}, []), ({"speech": "?"}, None), ({}, None)])
def test_layouts(spark, record, turns):
    """Records made up for the tests."""
    frame = spark.createDataFrame([(json.dumps(record),)], "j string")
    got = frame.select(F.parse_json("j").alias("record"), chat.flat_texts([])).select(chat.record_turns().alias("t")).first()["t"]
    assert (None if got is None else [tuple(t) for t in got]) == turns


def test_chats_are_read_back(spark):
    """Turns made up for the tests, control strings among them."""
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>\\", "<", "|>", "", None, "a\n\nb", "<\\\\|body|><s>", "é\U0001f600"]
    rows = [(c, t, r, texts[(c * 5 + t) % len(texts)]) for c in range(9)
            for t, r in enumerate(["user", "assistant", "us<|end|>er", None, "assistant"])]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formats = {r["conv_id"]: r["formatted"] for r in chat.format_conversations(frame).collect()}
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame.repartition(7)).collect()}
    for c in range(9):
        turns = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        loss = "".join(t for r, t in turns if r == "assistant")
        told = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert tuple(got[c]) == (c, 5, hashlib.sha256(told.encode()).hexdigest(), len(loss),
                                 hashlib.sha256(loss.encode()).hexdigest(), len(formats[c]))
        assert formats[c].count("<|end|>") == 5 and "[INST]" not in formats[c]
    assert chat.conversation_digests(frame.limit(0)).collect() == []


def test_texts_stay_out_of_the_variant(spark):
    # Made-up turns: a long one, one empty, one null.
    rows = spark.range(3).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
        F.when(F.col("id") == 0, F.repeat(F.lit("long"), 500_000)).when(F.col("id") == 1, "").alias("text"))
    records = chat.read_records(rows, "conv_id", "turn")
    assert max(len(r[0]) for r in records.select(F.to_json("record")).collect()) < 40
    got = chat.conversations(rows, "conv_id", "turn").select(F.transform("turns", lambda t: F.length(t["text"])))
    assert got.first()[0] == [2_000_000, 0, 0]
