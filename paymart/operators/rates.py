"""Exchange-rate transforms: the first-wins file merge and rate audits.

A rate's key is ``(date_update, currency_code, currency_code_with)`` with the full timestamp,
so two publications of one day are different keys and equal instants match whatever their
text.  The file merge adds a rate only when its key is not stored yet; stored rates never
change, so corrections in the file are ignored (and reported by :func:`ignored_corrections`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.schemas import TARGET_CURRENCY

RATE_KEY = ("date_update", "currency_code", "currency_code_with")


def first_per_key(valid_lines: DataFrame) -> DataFrame:
    """The earliest line (by ``line_no``) of every key among valid rate lines.

    Written as a min-by aggregate, which combines partially before the shuffle, rather than a
    ranking window that would sort every line of a key.
    """
    first = F.min_by(F.struct("line_no", "currency_with_div"), F.col("line_no"))
    return (
        valid_lines.groupBy(*RATE_KEY)
        .agg(first.alias("first"))
        .select(
            F.col("first.line_no").alias("line_no"),
            *RATE_KEY,
            F.col("first.currency_with_div").alias("currency_with_div"),
        )
    )


def unseen_rates(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners whose key equals no stored key; a stored NULL code matches nothing."""
    keys = stored.select(*RATE_KEY).where(
        F.col("date_update").isNotNull() & F.col("currency_code").isNotNull() & F.col("currency_code_with").isNotNull()
    )
    return winners.join(keys.distinct(), list(RATE_KEY), "left_anti")


def ignored_corrections(valid_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid file lines whose key is stored but whose rate equals none of the stored rates."""
    per_key = stored.groupBy(*RATE_KEY).agg(F.min("currency_with_div").alias("stored_rate"))
    stored_values = (
        stored.where(F.col("currency_with_div").isNotNull())
        .select(*RATE_KEY, F.col("currency_with_div").alias("file_rate"))
        .distinct()
    )
    lines = valid_lines.select("line_no", *RATE_KEY, F.col("currency_with_div").alias("file_rate"))
    return (
        lines.join(per_key, list(RATE_KEY), "inner")
        .join(stored_values, [*RATE_KEY, "file_rate"], "left_anti")
        .select("line_no", *RATE_KEY, "file_rate", "stored_rate")
    )


def duplicate_daily_rates(rates: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """(day, currency) pairs with more than one rate to the target, with the rate spread."""
    return (
        rates.where(
            (F.col("currency_code_with") == F.lit(target))
            & F.col("currency_code").isNotNull()
            & F.col("date_update").isNotNull()
        )
        .groupBy(F.col("date_update").cast("date").alias("day"), "currency_code")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
        .where(F.col("rates") > 1)
    )


# Several target rates on one day, stated in SQL over the stored STAGING rates.
DUPLICATE_DAILY_RATES_SQL = """
SELECT CAST(date_update AS DATE) AS day, currency_code, COUNT(*) AS rates,
       MIN(currency_with_div) AS min_rate, MAX(currency_with_div) AS max_rate
FROM staging_currencies
WHERE currency_code_with = 420 AND currency_code IS NOT NULL AND date_update IS NOT NULL
GROUP BY CAST(date_update AS DATE), currency_code
HAVING COUNT(*) > 1
"""
