"""The transactions that count, one per hash, stored and kept up with their export files.

Exports repeat hashes, so every analysis first needs the row that counts for
each (``operators.dedup``).  That choice is made once per arriving file and
stored, split by the date of event time: reports read the dates of their period
and nothing else, and no analysis works through repeated rows again.

``follow`` compares the files of the source with those taken in before:

* none arrived: the table is current, and nothing runs;
* some arrived: only they are read.  A folder of the table is written anew only
  if one of its rows lost to an arrived one; all others stay as they are;
* some changed or vanished: the table is built again from all of them.

Each change is one version (``versions``), which also names the files taken in,
so a stop at any point leaves the table as it was and the next call repeats it.
"""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from chainsift.functions.scalar import event_time
from chainsift.operators.clean import clean_transactions
from chainsift.operators.dedup import latest_per_hash
from chainsift.plans import versions as V
from chainsift.plans.views import by_date
from chainsift.schemas import TX_TYPED
from chainsift.session import bounded_broadcast, ensure_checkpoint_dir, hadoop_fs, shared_dir

COLUMNS = ["hash", "block_number", "transaction_index", "timestamp", "from_address", "to_address",
           "value", "step_limit", "data_type", "data", "block_date"]
KEPT = StructType([TX_TYPED[c] for c in COLUMNS]).add("tx_date", DateType())
TABLE = "rows"


def _files(spark: SparkSession, source: str) -> dict[str, str]:
    """Data files of a Parquet file or folder, by path, size and time of change."""
    fs, path = hadoop_fs(spark, source)
    found, listing = {}, fs.listFiles(path, True)
    while listing.hasNext():
        f = listing.next()
        if not f.getPath().getName().startswith(("_", ".")):
            name = f.getPath().toString()
            found[f"{name} {f.getLen()} {f.getModificationTime()}"] = name
    return found


def _dated(rows: DataFrame) -> DataFrame:
    return rows.select(*COLUMNS, F.to_date(event_time("timestamp")).alias("tx_date"))


def _write(rows: DataFrame, path: str) -> list[str]:
    return V.write_folders(by_date(rows), path, TABLE, date="tx_date")


def take_in(spark: SparkSession, path: str, folders: list[str], arrived: DataFrame) -> list[str]:
    """The table's folders once clean rows have arrived.

    Kept rows are looked up by the arrived hashes on the hash column alone; whole
    rows are read only from dates that hold one of them.
    """
    best = latest_per_hash(arrived, COLUMNS)
    if not folders:
        return _write(_dated(best), path)
    best = _dated(best).checkpoint()
    hashes = bounded_broadcast(best.select("hash"))
    held = V.read_folders(spark, path, TABLE, KEPT, folders)
    dates = {str(r[0]) for r in held.select("hash", "tx_date").join(hashes, "hash", "left_semi")
             .select("tx_date").distinct().collect()}
    rivals = (V.read_folders(spark, path, TABLE, KEPT, [f for f in folders if V.date_of(f) in dates])
              .join(hashes, "hash", "left_semi").checkpoint())
    winners = _dated(latest_per_hash(rivals.unionByName(best), COLUMNS)).checkpoint()
    lost = rivals.exceptAll(winners).select("hash", "tx_date").checkpoint()
    stale = {str(r[0]) for r in lost.select("tx_date").distinct().collect()}
    replaced = [f for f in folders if V.date_of(f) in stale]
    stay = (V.read_folders(spark, path, TABLE, KEPT, replaced)
            .join(bounded_broadcast(lost.select("hash")), "hash", "left_anti"))
    return ([f for f in folders if f not in replaced]
            + _write(stay.unionByName(winners.exceptAll(rivals)), path))


def follow(spark: SparkSession, source: str, path: str | None = None) -> str:
    """Bring the table of the transactions at ``source`` up to date; returns its folder.

    By default it lies below the cluster's shared folder, one for each source and
    set of columns.
    """
    ensure_checkpoint_dir(spark)
    if path is None:
        name = hashlib.sha256(" ".join([source, *COLUMNS]).encode()).hexdigest()[:16]
        path = f"{shared_dir(spark)}/chainsift/kept-transactions/{name}"
    files, now = _files(spark, source), V.version_of(spark, path)
    if now.number >= 0 and now.feeds.keys() == files.keys():
        return path
    grown = now.number >= 0 and now.feeds.keys() <= files.keys()
    if grown:
        arrived = spark.read.option("basePath", source).parquet(
            *[name for file, name in files.items() if file not in now.feeds])
    else:
        arrived = spark.read.parquet(source)
    folders = take_in(spark, path, now.tables[TABLE] if grown else [], clean_transactions(arrived))
    try:
        V.publish(spark, path, V.Version(now.number + 1, {TABLE: folders}, dict.fromkeys(files, 0), {}))
    except Py4JJavaError:
        # Another session may have taken in the same files meanwhile.
        if V.version_of(spark, path).feeds.keys() != files.keys():
            raise
    return path


def read_kept(spark: SparkSession, path: str, columns, version: int | None = None) -> DataFrame:
    """``columns`` of the table, with ``timestamp`` as event time; ``tx_date`` is
    the date it is split by."""
    rows = V.read_folders(spark, path, TABLE, KEPT, V.version_of(spark, path, version).tables[TABLE])
    return rows.withColumn("timestamp", event_time("timestamp")).select(*columns)
