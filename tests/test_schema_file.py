"""REQUIRED fields of a field list, at every level of nested documents."""

from __future__ import annotations

import json

from chainsift.session import run_dir
from chainsift.sources.schema_file import load_documents

FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "note"},
    {"name": "result", "type": "RECORD", "mode": "REQUIRED", "fields": [
        {"name": "price", "mode": "REQUIRED"},
        {"name": "payer", "type": "RECORD", "fields": [{"name": "name", "mode": "REQUIRED"}]}]},
    {"name": "logs", "type": "RECORD", "mode": "REPEATED", "fields": [
        {"name": "data", "mode": "REQUIRED"},
        {"name": "parts", "type": "RECORD", "mode": "REPEATED", "fields": [
            {"name": "key", "mode": "REQUIRED"}, {"name": "value"}]}]},
]

# (document, what it lacks): made up to lack fields at each level.
DOCUMENTS = [
    ({"id": 1, "result": {"price": ""}, "logs": []}, []),
    ({"id": 2, "note": "x", "result": {"price": "1", "payer": {"name": "a"}},
      "logs": [{"data": "d", "parts": [{"key": "k"}]}]}, []),
    ({"result": {"price": "1"}}, ["id"]),
    ({"id": "none", "result": {"price": "1"}}, ["id"]),
    ({"id": 5}, ["result"]),
    ({"id": 6, "result": {}}, ["result.price"]),
    ({"id": 7, "result": {"price": None, "payer": {}}}, ["result.price", "result.payer.name"]),
    ({"id": 8, "result": {"price": "1"}, "logs": [{"data": "d"}, {}, {"data": None}]}, ["logs.data"]),
    ({"id": 9, "result": {"price": "1"},
      "logs": [{"data": "d", "parts": [{"key": "k"}, {"value": "v"}]}, {"parts": [{}]}]},
     ["logs.data", "logs.parts.key"]),
    ({}, ["id", "result"]),
]


def _load(spark, documents):
    root = run_dir(spark, "schema-file-test")
    lines = [(json.dumps(d),) for d in documents]
    spark.createDataFrame(lines, "value string").write.text(f"{root}/in")
    spark.createDataFrame([(json.dumps(FIELDS, indent=1),)], "value string").coalesce(1) \
        .write.text(f"{root}/fields.json")
    return load_documents(spark, f"{root}/in", f"{root}/fields.json", f"{root}/out")


def test_documents_that_lack_fields_are_quarantined(spark):
    table, quarantine = _load(spark, [d for d, _ in DOCUMENTS])
    assert sorted(r["id"] for r in table.collect()) == [1, 2]
    got = sorted((r["id"] or 0, r["missing"]) for r in quarantine.collect())
    assert got == sorted((d.get("id") if isinstance(d.get("id"), int) else 0, lacks)
                         for d, lacks in DOCUMENTS if lacks)
    assert "missing" not in table.columns


def test_no_documents(spark):
    table, quarantine = _load(spark, [])
    assert table.count() == quarantine.count() == 0
