"""The nightly reports of every date in a range, from one pass over the transactions.

A wallet's transaction counts in the reports of a run of dates: those whose
current period holds it, and 31 days later those whose previous period does.
So every (destination, wallet) pair covers runs of report dates, and a
destination's counts change only where one begins or ends.  Adding up these
changes along the dates gives exact counts for all of them; no period is ever
counted on its own, and a longer range costs only its longer result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.scalar import integer_ratio, is_wallet
from chainsift.plans import reports as R

PERIOD, GAP = 30, 31  # days of a period; days from the current to the previous one
COUNTS = ["total_tx", "current", "previous"]


def counts_by_date(txs: DataFrame, start, end, by: str | None = "to_address") -> DataFrame:
    """(``by``, report_date, total_tx, current, previous): for every date from
    ``start`` to ``end``, the transactions and distinct wallets of its current
    period and the wallets of its previous one, where any is above zero.

    Both midnights of a period belong to it.
    """
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    group = F.col(by) if by else F.lit(None).cast("string")
    day = F.to_date("timestamp")
    begins = F.date_add(day, F.when(F.col("timestamp") == day.cast("timestamp"), 0).otherwise(1))
    covered = (txs.where(is_wallet("from_address") & F.col("timestamp").isNotNull())
               .groupBy(group.alias("group"), "from_address", begins.alias("begins"),
                        F.date_add(day, PERIOD).alias("ends"))
               .agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("group", "from_address").orderBy("ends", "begins")

    def run(begin: Column, end: Column, *change: Column) -> list[Column]:
        """What changes at the first date of a run, and after its last."""
        return [F.when(begin <= end, F.struct(date.alias("date"), *[
            (sign * c).cast("long").alias(name) for c, name in zip(change, COUNTS)]))
            for date, sign in ((begin, 1), (F.date_add(end, 1), -1))]

    # A wallet counts once: its run starts after the one before it ended.
    fresh = F.greatest("begins", F.date_add("before", 1))
    was_fresh = F.greatest(F.date_add("begins", GAP), F.date_add("before", PERIOD + 1))
    one, none = F.lit(1), F.lit(0)
    changes = (covered.withColumn("before", F.lag("ends").over(earlier))
               .select("group", F.explode(F.array_compact(F.array(
                   *run(F.col("begins"), F.col("ends"), F.col("n"), none, none),
                   *run(fresh, F.col("ends"), none, one, none),
                   *run(was_fresh, F.date_add("ends", PERIOD), none, none, one)))).alias("c"))
               .select("group", F.greatest("c.date", first).alias("report_date"), *[f"c.{c}" for c in COUNTS])
               .where(F.col("report_date") <= last)
               .groupBy("group", "report_date").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    along = Window.partitionBy("group").orderBy("report_date")
    until = F.coalesce(F.date_sub(F.lead("report_date").over(along), 1), last)
    return (changes.select("group", "report_date", until.alias("until"), *[F.sum(c).over(along).alias(c) for c in COUNTS])
            .where("total_tx > 0 OR previous > 0")
            .select(F.col("group").alias(by or "group"),
                    F.explode(F.sequence("report_date", "until")).alias("report_date"), *COUNTS))


def csv_line(*columns: str) -> Column:
    """A report row as its CSV text: every field quoted, NULL as empty."""
    return F.concat_ws(",", *[F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")),
                                                             F.lit('"'), F.lit('""')), F.lit('"')) for c in columns])


def report_lines(txs: DataFrame, labels: DataFrame, start, end) -> DataFrame:
    """(report, report_date, line_no, line) of the three reports for every date."""
    ratio = integer_ratio("total_tx", "total_active_wallets").alias("average_tx_per_wallet")
    dates = txs.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("report_date"))
    overall = dates.join(counts_by_date(txs, start, end, None), "report_date", "left").select(
        "report_date", F.coalesce("total_tx", F.lit(0)).alias("total_tx"),
        F.coalesce("current", F.lit(0)).alias("total_active_wallets")).select("*", ratio)
    by_destination = R.label_destinations(counts_by_date(txs, start, end), labels).withColumnsRenamed(
        {"current": "total_active_wallets_cp", "previous": "total_active_wallets_pp"})
    activity = (by_destination.where("total_tx > 0")
                .withColumn("total_active_wallets", F.col("total_active_wallets_cp")).select("*", ratio))
    change = (by_destination
              .where("total_active_wallets_cp > 0 AND total_active_wallets_pp > 0 AND to_address IS NOT NULL")
              .withColumn("delta", F.col("total_active_wallets_cp") - F.col("total_active_wallets_pp")))
    names = [F.asc_nulls_last("to_address"), F.asc_nulls_last("name")]

    def lines(report: str, rows: DataFrame, order: list, *columns: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("report_date").orderBy(*order))
        return rows.select(F.lit(report).alias("report"), "report_date", place.cast("long").alias("line_no"),
                           csv_line(*columns).alias("line"))

    totals = ["total_tx", "total_active_wallets", "average_tx_per_wallet"]
    return (lines("tx_per_wallet", overall, [F.col("total_tx")], *totals)
            .unionByName(lines("tx_per_destination", activity, [F.desc("total_active_wallets"), *names],
                               "to_address", "name", *totals))
            .unionByName(lines("wallet_activity_change", change, [F.asc("delta"), *names], "to_address", "name",
                               "total_active_wallets_pp", "total_active_wallets_cp", "delta")))


def publish_range(lines: DataFrame, work: str, report_root: str, start, end, at_once: int = 8) -> DataFrame:
    """Store report lines below ``work``, then publish one CSV per report and
    date from there, replacing earlier copies; a report without rows gives an
    empty file.  Returns the stored lines."""
    spark = lines.sparkSession
    (lines.repartition("report_date", "report").sortWithinPartitions("report_date", "report", "line_no")
     .write.partitionBy("report_date", "report").parquet(work))
    stored = spark.read.schema(lines.schema).parquet(work)
    dates = [r[0] for r in spark.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))).collect()]

    def publish(date, report: str) -> None:
        (stored.where((F.col("report_date") == F.lit(date)) & (F.col("report") == report))
         .coalesce(1).sortWithinPartitions("line_no").select("line")
         .write.mode("overwrite").option("lineSep", "\r\n").text(R.report_path(report_root, date, report)))

    with ThreadPoolExecutor(at_once) as pool:  # small jobs: Spark runs several at once
        for job in [pool.submit(publish, d, r) for d in dates for r in
                    ("tx_per_wallet", "tx_per_destination", "wallet_activity_change")]:
            job.result()
    return stored.select("report", "report_date", "line_no", "line")
