"""Payments valued at the exchange rate in force at their own time, and the turnover that follows from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.metrics import in_days, kept_payments
from paymart.operators.payments import latest_payments
from paymart.schemas import TARGET_CURRENCY, TRANSACTION_COLUMNS


def rates_of_days(days: DataFrame, rates: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """For each ``currency_code, day`` of ``days`` the target rates that can be in force on it.

    ``options`` holds the last rate published before the day and those published on it, each with its
    ``rate_from``.  Of several rates at one time the smallest counts.
    """
    usable = rates.where(
        (F.col("currency_code_with") == target) & F.col("currency_with_div").isNotNull() & F.col("date_update").isNotNull()
    )
    published = usable.groupBy("currency_code", F.col("date_update").alias("rate_from")).agg(F.min("currency_with_div").alias("usd_rate"))
    rate = F.struct("rate_from", "usd_rate")
    # The start of each day stands in the timeline of its currency, where it sees the last rate before it.
    starts = days.select("currency_code", F.col("day").cast("timestamp_ntz").alias("time"), "day", F.lit(None).alias("rate"))
    changes = published.select("currency_code", F.col("rate_from").alias("time"), F.lit(None).cast("date").alias("day"), rate.alias("rate"))
    before = Window.partitionBy("currency_code").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    timeline = changes.unionByName(starts).withColumn("earlier", F.last("rate", ignorenulls=True).over(before))
    opening = timeline.where("day IS NOT NULL").select("currency_code", "day", F.array("earlier").alias("options"))
    on_day = published.groupBy("currency_code", F.col("rate_from").cast("date").alias("day")).agg(F.collect_list(rate).alias("options"))
    options = opening.unionByName(on_day.join(days, ["currency_code", "day"], "left_semi"))
    return options.groupBy("currency_code", "day").agg(F.flatten(F.collect_list("options")).alias("options"))


def payments_in_usd(tx: DataFrame, rates: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Every payment with ``usd_rate``, ``rate_from`` and ``amount_usd``; none is lost or repeated.

    A rate is in force from its publication to the next one of its currency.  The target currency has rate 1.  Other
    payments without such a rate, a currency or a time have NULL.  Payments meet only the few rates of their
    currency and day, a table as long as the calendar, which Spark sends to all tasks if it is small.
    """
    day = F.col("transaction_dt").cast("date")
    days = tx.select("currency_code", day.alias("day")).where("currency_code IS NOT NULL AND day IS NOT NULL").distinct()
    options = rates_of_days(days, rates, target).select(F.col("currency_code").alias("rate_currency"), "day", "options")
    valued = tx.select(*TRANSACTION_COLUMNS).join(options, (F.col("currency_code") == F.col("rate_currency")) & (day == F.col("day")), "left")
    current = F.array_max(F.filter("options", lambda rate: rate["rate_from"] <= F.col("transaction_dt")))
    own = F.coalesce(F.col("currency_code") == target, F.lit(False))
    found = valued.select(
        *TRANSACTION_COLUMNS,
        F.when(own, F.lit(1)).otherwise(current["usd_rate"]).cast("decimal(18,6)").alias("usd_rate"),
        F.when(~own, current["rate_from"]).alias("rate_from"),
    )
    amount = F.col("amount").cast("decimal(19,0)") * F.col("usd_rate")
    return found.withColumn("amount_usd", amount.cast("decimal(38,6)"))


def corrected_turnover(mart: DataFrame, tx: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The rows of the mart beside the turnover of payments counted once, in their latest state and at the rate in force."""
    current = kept_payments(latest_payments(tx)).where(in_days(F.col("date_update"), start, end))
    corrected = payments_in_usd(current, rates).groupBy(F.col("date_update").alias("day"), "currency_code").agg(
        F.sum("amount_usd").cast("decimal(18,2)").alias("corrected_amount_total"),
        F.count_distinct("operation_id").alias("transactions"),
        F.count(F.when(F.col("usd_rate").isNull(), 1)).alias("unvalued"),
    )
    same = (F.col("date_update") == F.col("day")) & F.col("currency_from").eqNullSafe(F.col("currency_code"))
    return mart.join(corrected, same, "left").select(
        "date_update",
        "currency_from",
        F.col("amount_total").alias("published_amount_total"),
        "corrected_amount_total",
        F.col("cnt_transactions").alias("published_transactions"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("corrected_transactions"),
        F.coalesce("unvalued", F.lit(0)).cast("bigint").alias("unvalued_rows"),
    )


def turnover_dynamics(mart: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The mart's turnover of every currency on every day of a range, with its changes, seven-day mean and sum to date.

    Days without payments count as 0.
    """
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    grid = mart.select(F.col("currency_from").alias("currency")).distinct().select("currency", calendar)
    same = (F.col("date_update") == F.col("day")) & F.col("currency_from").eqNullSafe(F.col("currency"))
    turnover = F.coalesce("amount_total", F.lit(0)).cast("decimal(18,2)").alias("turnover")
    daily = grid.join(mart, same, "left").select(F.col("day").alias("date_update"), F.col("currency").alias("currency_from"), turnover)
    along = Window.partitionBy("currency_from").orderBy("date_update")
    money = lambda column, name: column.cast("decimal(18,2)").alias(name)
    return daily.select(
        "date_update",
        "currency_from",
        "turnover",
        money(F.col("turnover") - F.lag("turnover", 1).over(along), "change_day"),
        money(F.col("turnover") - F.lag("turnover", 7).over(along), "change_week"),
        money(F.avg("turnover").over(along.rowsBetween(-6, 0)), "average_7_days"),
        money(F.sum("turnover").over(along.rowsBetween(Window.unboundedPreceding, 0)), "month_to_date"),
    )


# Each payment with the latest rate at or before its time; of several rates at one time the smallest.
PAYMENTS_IN_USD_SQL = """
WITH rates AS (
    SELECT currency_code, date_update, MIN(currency_with_div) AS rate
    FROM staging_currencies
    WHERE currency_code_with = 420 AND currency_with_div IS NOT NULL AND date_update IS NOT NULL
    GROUP BY currency_code, date_update
), valued AS (
    SELECT t.*,
           CAST(CASE WHEN t.currency_code = 420 THEN 1 ELSE r.rate END AS DECIMAL(18,6)) AS usd_rate,
           CASE WHEN t.currency_code IS DISTINCT FROM 420 THEN r.date_update END AS rate_from
    FROM staging_transactions t
    ASOF LEFT JOIN rates r ON t.currency_code = r.currency_code AND t.transaction_dt >= r.date_update
)
SELECT *, CAST(amount AS DECIMAL(19,0)) * usd_rate AS amount_usd
FROM valued
"""
