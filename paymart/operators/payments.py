"""Views of STAGING payments: the current state of each payment, and what each account did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.metrics import AMOUNT_SUM_TYPE, in_days, kept_payments, rate_factors, timestamp_days
from paymart.schemas import DEFAULT_RATE, TRANSACTION_COLUMNS


def latest_payments(tx: DataFrame) -> DataFrame:
    """Payments without resends and without earlier status rows of the same operation.

    Of each operation the distinct rows of its latest time stay (a NULL time is earlier than any);
    rows that tie but differ all stay, as do all rows without an operation id.  The latest time is
    an aggregate joined back, so an operation with very many rows is folded before the shuffle.
    """
    known = tx.where(F.col("operation_id").isNotNull()).select(*TRANSACTION_COLUMNS)
    latest = known.groupBy(F.col("operation_id").alias("op")).agg(F.max("transaction_dt").alias("last_dt"))
    current = (F.col("operation_id") == F.col("op")) & F.col("transaction_dt").eqNullSafe(F.col("last_dt"))
    states = known.join(latest, current).select(*TRANSACTION_COLUMNS).dropDuplicates()
    return states.unionByName(tx.where(F.col("operation_id").isNull()).select(*TRANSACTION_COLUMNS))


def account_activity(tx: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Turnover and payments sent and received per account, and its active days.

    The payments and rates are the mart's.  Payments are summed per day, currency, account and
    side before they meet the rates, so no payment is repeated per rate and a busy account is
    folded before the shuffle.
    """
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), F.lit(True).alias("sends")),
        F.struct(F.col("account_number_to").alias("account_number"), F.lit(False).alias("sends")),
    )
    per_day = (
        kept_payments(tx.where(in_days(F.col("date_update"), start, end)))
        .select("date_update", "currency_code", "operation_id", "amount", F.inline(sides))
        .groupBy("date_update", "currency_code", "account_number", "sends")
        .agg(F.sum(F.col("amount").cast(AMOUNT_SUM_TYPE)).alias("amount_sum"), F.count("operation_id").alias("ops"))
    )
    factors = rate_factors(rates.where(timestamp_days(F.col("date_update"), start, end)))
    same_rate = (F.col("currency_code") == F.col("rate_currency")) & (F.col("date_update") == F.col("rate_day"))
    total = F.col("amount_sum") * F.coalesce(F.col("rate_sum"), F.lit(DEFAULT_RATE))
    count = F.col("ops") * F.coalesce(F.col("n_rates"), F.lit(1))
    sends = F.col("sends")
    return (
        per_day.join(factors, same_rate, "left")
        .groupBy("account_number")
        .agg(
            F.sum(F.when(sends, total)).cast("decimal(18,2)").alias("sent_total"),
            F.sum(F.when(sends, count).otherwise(0)).alias("sent_transactions"),
            F.sum(F.when(~sends, total)).cast("decimal(18,2)").alias("received_total"),
            F.sum(F.when(~sends, count).otherwise(0)).alias("received_transactions"),
            F.size(F.collect_set("date_update")).cast("bigint").alias("active_days"),  # at most the range's days
        )
    )
