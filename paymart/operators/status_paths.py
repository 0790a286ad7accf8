"""The statuses that payments pass through, and how long they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def status_paths(tx: DataFrame) -> DataFrame:
    """Per path of statuses: the payments that took it, and the median and longest time from first to last state.

    Rows with one operation id are the states of a payment; equal states at one time count once.  At equal times
    NULL comes first, then the order of the text's bytes.
    """
    known = tx.where(F.col("operation_id").isNotNull() & F.col("transaction_dt").isNotNull())
    states = F.sort_array(F.collect_set(F.struct("transaction_dt", "status")))
    payments = known.groupBy("operation_id").agg(
        states["status"].alias("path"), (F.max("transaction_dt") - F.min("transaction_dt")).alias("time")
    )
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = F.expr(" + ".join(f"extract({part} FROM time) * {size}" for part, size in parts.items()))
    payments = payments.select("path", seconds.cast("decimal(20,6)").alias("seconds"))
    totals = payments.groupBy("path").agg(F.count(F.lit(1)).alias("payments"), F.max("seconds").alias("max_seconds"))
    return totals.join(median_seconds(payments), "path").select(
        "path", "payments", "median_seconds", F.col("max_seconds").cast("double").alias("max_seconds")
    )


def median_seconds(payments: DataFrame) -> DataFrame:
    """The exact median of ``seconds`` for every ``path``.

    Whole seconds are counted first, which shows in which of them the middle payments lie; only the payments of these
    seconds are then put in order.  A path that most payments take is so never sorted in one task.
    """
    whole = F.floor("seconds").alias("whole")
    counts = payments.groupBy("path", whole).agg(F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy("path").orderBy("whole").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("upto", F.sum("n").over(along)).withColumn("total", F.sum("n").over(Window.partitionBy("path")))
    middle = counts.select(
        "path",
        "whole",
        "upto",
        (F.col("upto") - F.col("n")).alias("before"),
        F.floor((F.col("total") + 1) / 2).alias("low"),
        F.floor(F.col("total") / 2 + 1).alias("high"),
    )
    middle = middle.where("(low > before AND low <= upto) OR (high > before AND high <= upto)")
    order = Window.partitionBy("path", "whole").orderBy("seconds")
    ranked = payments.withColumn("whole", F.floor("seconds")).join(middle, ["path", "whole"])
    ranked = ranked.withColumn("rank", F.col("before") + F.row_number().over(order)).where("rank = low OR rank = high")
    return ranked.groupBy("path").agg(F.avg(F.col("seconds").cast("double")).alias("median_seconds"))


STATUS_PATHS_SQL = """
WITH states AS (
    SELECT DISTINCT operation_id, transaction_dt, status
    FROM staging_transactions
    WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
), payments AS (
    SELECT operation_id,
           LIST(status ORDER BY transaction_dt, status NULLS FIRST) AS path,
           (EPOCH_US(MAX(transaction_dt)) - EPOCH_US(MIN(transaction_dt))) / 1000000.0 AS seconds
    FROM states
    GROUP BY operation_id
)
SELECT path, COUNT(*) AS payments, MEDIAN(seconds) AS median_seconds, MAX(seconds) AS max_seconds
FROM payments
GROUP BY path
"""
