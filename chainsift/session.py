"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have before it is joined by shuffle
# instead of broadcast.  A million short label rows is a few tens of MB.
BROADCAST_ROW_LIMIT = 1_000_000


def use_library_settings(spark: SparkSession) -> None:
    """What results rely on: all day boundaries are UTC midnights, and of a JSON
    object's repeated keys the last one counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below it, so every executor
    can read what another wrote.  Raises when the setting is absent: a
    machine-local fallback would break on a cluster.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; chainsift needs a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/chainsift/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small.

    The count stops after ``max_rows + 1`` rows, so proving the bound never
    scans a large input in full; above the bound the DataFrame is returned
    unchanged and Spark picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem for ``path`` and the path object."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p
