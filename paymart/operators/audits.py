"""Reconciliation reports that explain the mart: exclusions, default rates and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.metrics import kept_payments
from paymart.schemas import DONE_STATUS, TARGET_CURRENCY, TRANSACTION_COLUMNS


def mart_exclusions(tx: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Per day (NULL included): all rows, test-account rows, unfinished rows and kept rows."""
    test_account = ~F.coalesce(
        (F.col("account_number_from") > 0) & (F.col("account_number_to") > 0), F.lit(False)
    )
    not_done = ~F.coalesce(F.col("status") == F.lit(status), F.lit(False))

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return tx.groupBy("date_update").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(test_account).alias("test_account"),
        count_if(not_done).alias("not_done"),
        count_if(~test_account & ~not_done).alias("kept"),
    )


def missing_usd_rates(
    tx: DataFrame, rates: DataFrame, target: int = TARGET_CURRENCY, status: str = DONE_STATUS
) -> DataFrame:
    """Kept payment groups (day, currency) whose turnover fell back to rate 1.

    Payments are aggregated per group first; only the group keys meet the rate keys.
    """
    groups = (
        kept_payments(tx, status)
        .where(F.col("currency_code").isNull() | (F.col("currency_code") != F.lit(target)))
        .groupBy("date_update", "currency_code")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_sum"))
    )
    usable = (
        rates.where((F.col("currency_code_with") == F.lit(target)) & F.col("currency_with_div").isNotNull())
        .select(F.col("date_update").cast("date").alias("date_update"), "currency_code")
        .where(F.col("date_update").isNotNull() & F.col("currency_code").isNotNull())
        .distinct()
    )
    return groups.join(usable, ["date_update", "currency_code"], "left_anti").select(
        "date_update", "currency_code", "transactions", "amount_sum"
    )


def duplicate_operations(tx: DataFrame) -> DataFrame:
    """Operation ids stored in more than one row, with copies, distinct rows and time span.

    Rows are first folded into distinct full rows with their copy counts (NULLs grouping
    together), then per id; no group is ever collected into a list.
    """
    distinct_rows = (
        tx.where(F.col("operation_id").isNotNull())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("operation_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("transaction_dt").alias("first_transaction_dt"),
            F.max("transaction_dt").alias("last_transaction_dt"),
        )
        .where(F.col("rows") > 1)
        .select(
            "operation_id",
            F.col("rows").cast("bigint").alias("rows"),
            "distinct_rows",
            "first_transaction_dt",
            "last_transaction_dt",
        )
    )


# The reconciliation reports stated in SQL over the stored STAGING tables.
MART_EXCLUSIONS_SQL = """
SELECT date_update,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE NOT COALESCE(account_number_from > 0 AND account_number_to > 0, FALSE)) AS test_account,
       COUNT(*) FILTER (WHERE NOT COALESCE(status = 'done', FALSE)) AS not_done,
       COUNT(*) FILTER (WHERE COALESCE(account_number_from > 0 AND account_number_to > 0, FALSE)
                          AND COALESCE(status = 'done', FALSE)) AS kept
FROM staging_transactions
GROUP BY date_update
"""
MISSING_USD_RATES_SQL = """
SELECT t.date_update, t.currency_code, COUNT(*) AS transactions, SUM(t.amount) AS amount_sum
FROM staging_transactions t
WHERE t.status = 'done' AND t.account_number_from > 0 AND t.account_number_to > 0
  AND (t.currency_code IS NULL OR t.currency_code <> 420)
  AND NOT EXISTS (
      SELECT 1 FROM staging_currencies c
      WHERE c.currency_code = t.currency_code AND c.currency_code_with = 420
        AND c.currency_with_div IS NOT NULL AND CAST(c.date_update AS DATE) = t.date_update)
GROUP BY t.date_update, t.currency_code
"""
DUPLICATE_OPERATIONS_SQL = """
SELECT operation_id,
       SUM(copies) AS rows,
       COUNT(*) AS distinct_rows,
       MIN(transaction_dt) AS first_transaction_dt,
       MAX(transaction_dt) AS last_transaction_dt
FROM (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt, date_update, COUNT(*) AS copies
    FROM staging_transactions
    WHERE operation_id IS NOT NULL
    GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status,
             transaction_type, amount, transaction_dt, date_update
) AS distinct_rows
GROUP BY operation_id
HAVING SUM(copies) > 1
"""
