"""The daily mart ``global_metrics``: USD turnover, payment count and active senders.

Per day and source currency, over STAGING payments that are ``done`` and between two real
accounts (both numbers above 0), each payment is paired with every stored rate of its currency
to the target on the same calendar day.  A payment without such a rate stays once with rate 1,
and a NULL rate also counts as 1.  Nothing is deduplicated: repeated payments and several rates
in a day both multiply.

Because the rate depends only on (day, currency), the pairing is computed after aggregating:
payments are summed per (day, currency) and rates per (day, currency), then the two small
aggregates are joined.  With ``k`` matched rates of sum ``S`` (NULL rates as 1) a group's
turnover is ``sum(amount) * S`` and its count ``count(operation_id) * k``, exactly what the
row-level pairing gives in decimal arithmetic.  No payment row is ever replicated, no side is
broadcast on trust, and a hot currency or sender is folded by partial aggregation before any
shuffle.  Only the exact distinct count of senders shuffles on (day, currency, sender).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.schemas import DEFAULT_RATE, DONE_STATUS, TARGET_CURRENCY

AMOUNT_SUM_TYPE = "decimal(20,0)"
# Relative standard deviation asked of the distinct-sender sketch of the approximate mart.
APPROX_SENDER_RSD = 0.01


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def kept_payments(tx: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Payments the mart reads: exact status and both accounts above 0 (NULL fails)."""
    return tx.where(
        (F.col("status") == F.lit(status))
        & (F.col("account_number_from") > 0)
        & (F.col("account_number_to") > 0)
    )


def in_days(column: Column, start: str | dt.date, end: str | dt.date) -> Column:
    return column.between(F.lit(_day(start)), F.lit(_day(end)))


def timestamp_days(column: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """A timestamp on a calendar day of the range, as a range test that reaches the scan."""
    first = F.lit(_day(start).isoformat()).cast("timestamp_ntz")
    after = F.lit((_day(end) + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (column >= first) & (column < after)


def target_rates(rates: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Rates to the target currency with their calendar day."""
    return rates.where(F.col("currency_code_with") == F.lit(target)).select(
        F.col("currency_code").alias("rate_currency"),
        F.col("date_update").cast("date").alias("rate_day"),
        F.col("currency_with_div"),
    )


def rate_factors(rates: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Per (currency, day): how many target rates exist and their sum, NULL rates as 1."""
    return (
        target_rates(rates, target)
        .groupBy("rate_currency", "rate_day")
        .agg(
            F.count(F.lit(1)).alias("n_rates"),
            F.sum(F.coalesce(F.col("currency_with_div"), F.lit(DEFAULT_RATE))).alias("rate_sum"),
        )
    )


def _sender_count(approx: bool) -> Column:
    if approx:
        return F.approx_count_distinct("account_number_from", APPROX_SENDER_RSD)
    return F.count_distinct("account_number_from")


def mart_rows(
    tx: DataFrame,
    rates: DataFrame,
    *,
    target: int = TARGET_CURRENCY,
    status: str = DONE_STATUS,
    approx_senders: bool = False,
) -> DataFrame:
    """Mart rows for every (date_update, currency) group of kept payments in ``tx``.

    Callers restrict ``tx`` and ``rates`` to the days they refresh; rates of one day never
    serve another, so any set of days gives each day's rows of its own daily run.
    """
    groups = (
        kept_payments(tx, status)
        .groupBy("date_update", "currency_code")
        .agg(
            F.sum(F.col("amount").cast(AMOUNT_SUM_TYPE)).alias("amount_sum"),
            F.count("operation_id").alias("ops"),
            _sender_count(approx_senders).alias("senders"),
        )
    )
    factors = rate_factors(rates, target)
    joined = groups.join(
        factors,
        (groups["currency_code"] == factors["rate_currency"]) & (groups["date_update"] == factors["rate_day"]),
        "left",
    )
    cnt = F.col("ops") * F.coalesce(F.col("n_rates"), F.lit(1))
    senders = F.col("senders")
    return joined.select(
        F.col("date_update"),
        F.col("currency_code").alias("currency_from"),
        (F.col("amount_sum") * F.coalesce(F.col("rate_sum"), F.lit(DEFAULT_RATE)))
        .cast("decimal(18,2)")
        .alias("amount_total"),
        cnt.cast("bigint").alias("cnt_transactions"),
        (cnt.cast("decimal(20,0)") / F.nullif(senders, F.lit(0)))
        .cast("decimal(18,4)")
        .alias("avg_transactions_per_account"),
        senders.cast("bigint").alias("cnt_accounts_make_transactions"),
    )


def rate_usage(
    tx: DataFrame,
    rates: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    *,
    target: int = TARGET_CURRENCY,
    status: str = DONE_STATUS,
) -> DataFrame:
    """Per mart group of a range: kept payments, the target rates they met and the fan-out.

    ``matched_rates`` is the number of same-day rates to the target (0 when the default rate 1
    was used), ``rate_sum`` their sum with NULL rates as 1, and ``paired_rows`` the number of
    payment-rate pairs the mart summed, so ``paired_rows / payments`` shows how often duplicate
    rates multiplied each payment.
    """
    day_tx = kept_payments(tx.where(in_days(F.col("date_update"), start, end)), status)
    groups = day_tx.groupBy("date_update", "currency_code").agg(F.count(F.lit(1)).alias("payments"))
    factors = rate_factors(rates.where(timestamp_days(F.col("date_update"), start, end)), target)
    joined = groups.join(
        factors,
        (groups["currency_code"] == factors["rate_currency"]) & (groups["date_update"] == factors["rate_day"]),
        "left",
    )
    matched = F.coalesce(F.col("n_rates"), F.lit(0))
    return joined.select(
        "date_update",
        F.col("currency_code").alias("currency_from"),
        "payments",
        matched.alias("matched_rates"),
        F.col("rate_sum").cast("decimal(28,6)").alias("rate_sum"),
        (F.col("payments") * F.greatest(matched, F.lit(1))).alias("paired_rows"),
    )


def global_metrics_for_days(
    tx: DataFrame,
    rates: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    *,
    target: int = TARGET_CURRENCY,
    status: str = DONE_STATUS,
    approx_senders: bool = False,
) -> DataFrame:
    """Mart rows of every day of an inclusive range, each equal to that day's daily run."""
    day_tx = tx.where(in_days(F.col("date_update"), start, end))
    day_rates = rates.where(timestamp_days(F.col("date_update"), start, end))
    return mart_rows(day_tx, day_rates, target=target, status=status, approx_senders=approx_senders)


# Rate fan-out per mart group, stated in SQL over the stored STAGING tables.
MART_RATE_USAGE_SQL = """
SELECT t.date_update, t.currency_code AS currency_from, t.payments,
       COALESCE(r.n_rates, 0) AS matched_rates,
       CAST(r.rate_sum AS DECIMAL(28, 6)) AS rate_sum,
       t.payments * GREATEST(COALESCE(r.n_rates, 0), 1) AS paired_rows
FROM (
    SELECT date_update, currency_code, COUNT(*) AS payments
    FROM staging_transactions
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
    GROUP BY date_update, currency_code
) AS t
LEFT JOIN (
    SELECT CAST(date_update AS DATE) AS rate_day, currency_code, COUNT(*) AS n_rates,
           SUM(COALESCE(currency_with_div, 1)) AS rate_sum
    FROM staging_currencies
    WHERE currency_code_with = 420
    GROUP BY CAST(date_update AS DATE), currency_code
) AS r
  ON t.currency_code = r.currency_code AND t.date_update = r.rate_day
"""
