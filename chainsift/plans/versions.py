"""Versions of loaded tables: new files beside the old ones, shown by one rename.

A folder holds one or more tables.  Their rows lie in
``<root>/<table>/load=<id>/file=<n>/<date column>=<date>``, and files are never
changed once written.  ``<root>/_versions/<number>.json`` lists the folders that make
up every table at that version, so a version is a small file, and renaming it
into place is the only step that readers see: they find all tables as they
were or all as they are now.  A stop before it leaves unlisted folders, which
no reader opens.  Earlier versions stay readable, and ``restore`` makes one
current again as a new version.

Tables have a single writer; a second one that publishes the same number fails.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainsift.session import hadoop_fs

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null value


class Version(NamedTuple):
    """``tables``: folders of each table below the root.  ``feeds``: the last
    batch merged from each feed.  ``changes``: rows each table lost and gained."""

    number: int
    tables: dict[str, list[str]]
    feeds: dict[str, int]
    changes: dict[str, list[int]]


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = hadoop_fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def version_of(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """A version of the tables below ``root``: the current one by default,
    number -1 without tables where nothing was published yet."""
    if number is None:
        known = [n for n in _names(spark, f"{root}/_versions") if n[0].isdigit()]
        if not known:
            return Version(-1, {}, {}, {})
        number = int(known[-1].split(".")[0])
    fs, path = hadoop_fs(spark, f"{root}/_versions/{number:09d}.json")
    stream = fs.open(path)
    try:
        return Version(**json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, version: Version) -> Version:
    """Make ``version`` current; fails if another writer took its number."""
    fs, draft = hadoop_fs(spark, f"{root}/_versions/.draft-{uuid.uuid4().hex}")
    _, target = hadoop_fs(spark, f"{root}/_versions/{version.number:09d}.json")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(version._asdict()).encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE  # an existing file is not replaced
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()) \
        .rename(fs.makeQualified(draft), fs.makeQualified(target), options)
    return version


def restore(spark: SparkSession, root: str, number: int) -> Version:
    """Make an earlier version current again, as a new version."""
    now, earlier = version_of(spark, root), version_of(spark, root, number)
    return publish(spark, root, Version(now.number + 1, earlier.tables, now.feeds, {}))


def date_of(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def file_of(folder: str) -> int:
    return int(folder.split("/")[1].removeprefix("file="))


def read_folders(spark: SparkSession, root: str, table: str, schema: StructType,
                 folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{root}/{table}")
            .parquet(*[f"{root}/{table}/{f}" for f in folders]).select(*schema.names))


def write_folders(rows: DataFrame, root: str, table: str, by_file: bool = False,
                  date: str = "block_date") -> list[str]:
    """Add files that no version lists yet, and return their folders: one for
    each value of the column ``date``, or with ``by_file`` for each value of the
    column ``file`` and date."""
    spark, load = rows.sparkSession, f"load={uuid.uuid4().hex[:12]}"
    if by_file:
        rows.write.partitionBy("file", date).parquet(f"{root}/{table}/{load}")
    else:
        rows.write.partitionBy(date).parquet(f"{root}/{table}/{load}/file=0")
    return [f"{load}/{f}/{d}" for f in _names(spark, f"{root}/{table}/{load}") if f.startswith("file=")
            for d in _names(spark, f"{root}/{table}/{load}/{f}") if d.startswith(f"{date}=")]
