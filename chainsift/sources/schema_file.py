"""Schemas given as a JSON field list.

Each field is an object with ``name`` and optionally ``type`` (default
STRING), ``mode`` (NULLABLE, REQUIRED or REPEATED; default NULLABLE),
``description`` and, for RECORD/STRUCT, nested ``fields``.  A description
is kept in the field's metadata; REPEATED becomes an array and REQUIRED a
field that cannot be null.

Spark reads files without regard to fields that cannot be null, so
``missing_fields`` checks them at every level, and ``load_documents`` keeps
documents that lack one out of the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field-list type names and the Spark types they read as.
TYPE_NAMES = {
    "STRING": T.StringType(),
    "BYTES": T.BinaryType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "BIGNUMERIC": T.DecimalType(38, 0),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "DATETIME": T.TimestampNTZType(),
    "TIME": T.StringType(),
    "JSON": T.StringType(),
}


def field_from_json(spec: dict) -> T.StructField:
    name = spec["name"]
    kind = str(spec.get("type") or "STRING").upper()
    mode = str(spec.get("mode") or "NULLABLE").upper()
    if kind in ("RECORD", "STRUCT"):
        dtype = struct_from_json(spec.get("fields") or [])
    elif kind in TYPE_NAMES:
        dtype = TYPE_NAMES[kind]
    else:
        raise ValueError(f"field {name}: unknown type {kind}")
    if mode == "REPEATED":
        dtype = T.ArrayType(dtype, True)
    elif mode not in ("NULLABLE", "REQUIRED"):
        raise ValueError(f"field {name}: unknown mode {mode}")
    meta = {"comment": spec["description"]} if spec.get("description") else {}
    return T.StructField(name, dtype, mode != "REQUIRED", meta)


def struct_from_json(fields) -> T.StructType:
    return T.StructType([field_from_json(f) for f in fields])


def schema_from_text(text: str) -> T.StructType:
    return struct_from_json(json.loads(text))


def read_schema_file(spark: SparkSession, path: str) -> T.StructType:
    """Read a field-list file through Spark's file system (any URI)."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return schema_from_text(text)


def read_with_schema_file(spark: SparkSession, path: str, schema_path: str,
                          fmt: str = "json", **options) -> DataFrame:
    """Read files under the schema of a field-list file."""
    schema = read_schema_file(spark, schema_path)
    return spark.read.schema(schema).format(fmt).options(**options).load(path)


Test = Callable[[Column], Column]


def _lacks(name: str) -> Test:
    return lambda record: record[name].isNull()


def _record_fails(name: str, test: Test) -> Test:
    return lambda record: record[name].isNotNull() & test(record[name])


def _any_fails(name: str, test: Test) -> Test:
    return lambda record: F.coalesce(F.exists(record[name], test), F.lit(False))


def _required(fields: T.StructType) -> list[tuple[str, Test]]:
    """Dotted path of every REQUIRED field, in order, with its test: whether a
    record of these fields lacks it."""
    tests = []
    for field in fields:
        name, kind = field.name, field.dataType
        if not field.nullable:
            tests.append((name, _lacks(name)))
        if isinstance(kind, T.StructType):
            tests += [(f"{name}.{path}", _record_fails(name, t)) for path, t in _required(kind)]
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            tests += [(f"{name}.{path}", _any_fails(name, t)) for path, t in _required(kind.elementType)]
    return tests


def missing_fields(schema: T.StructType) -> Column:
    """array<string>: dotted paths of the REQUIRED fields that a row lacks, in
    the field list's order.

    A path is named once, however many records of a list lack the field.  A
    record that is absent itself lacks nothing below it; an empty text is a
    value; a value that does not read as its type is null, so it is missing.
    """
    row = F.struct(*[F.col(f"`{f.name}`") for f in schema])
    return F.array_compact(F.array(*[F.when(lacks(row), F.lit(path))
                                     for path, lacks in _required(schema)]).cast("array<string>"))


def load_documents(spark: SparkSession, path: str, schema_path: str, out: str,
                   fmt: str = "json", **options) -> tuple[DataFrame, DataFrame]:
    """Load files under a field list into a table below ``out``.

    Documents that lack a REQUIRED field go to a quarantine table beside it,
    with the column ``missing``.  The files are read once.  Returns (table,
    quarantine).
    """
    schema = read_schema_file(spark, schema_path)
    rows = spark.read.schema(schema).format(fmt).options(**options).load(path)
    rows = rows.withColumn("missing", missing_fields(schema))
    (rows.withColumn("complete", F.size("missing") == 0)
     .write.partitionBy("complete").parquet(out))
    stored = spark.read.schema(rows.schema.add("complete", "boolean")).parquet(out)
    return (stored.where("complete").drop("complete", "missing"),
            stored.where("NOT complete").drop("complete"))
