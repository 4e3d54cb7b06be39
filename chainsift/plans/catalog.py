"""Saving query results and managing views over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, tables: dict) -> None:
    """Make DataFrames visible to SQL under their names (session views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def save_query_result(spark: SparkSession, sql: str, destination: str,
                      mode: str = "overwrite", partition_by=()) -> DataFrame:
    """Run ``sql`` and store its result as Parquet at ``destination``;
    returns the stored table."""
    result = spark.sql(sql)
    w = result.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(destination)
    return spark.read.schema(result.schema).parquet(destination)


def create_or_replace_view(spark: SparkSession, name: str, sql: str) -> bool:
    """Define view ``name`` as ``sql``, replacing an earlier definition.
    Returns whether a table or view of that name existed before."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
    return existed


def save_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` under ``path`` as table ``name`` of the catalog, replacing an
    earlier table of that name; every session of the catalog finds it."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def create_or_replace_named_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Define a view in the catalog, for every session; ``sql`` may read named
    tables and views, not those of one session."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {sql}")
    return spark.table(name)


def write_database(df: DataFrame, url: str, table: str, mode: str = "append",
                   properties: dict | None = None, batch_size: int = 10000) -> None:
    """Deliver a table to an external SQL database over JDBC.

    Each Spark partition writes through its own connection in batches, so
    the database sees as many writers as the DataFrame has partitions;
    ``coalesce`` first to limit them.  ``mode`` is append or overwrite.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
