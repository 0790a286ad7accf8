"""Reconciliation of two loads of the same data: row multisets and mart groups.

Both comparisons are one union followed by one aggregation on the compared columns, where
grouping treats NULL as equal to NULL; there is no outer join on nullable keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str], left_name: str, right_name: str
) -> DataFrame:
    """Distinct row values whose number of copies differs between the two sides."""
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*columns).agg(
        F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name)
    )
    return counts.where(F.col(left_name) != F.col(right_name))


MART_MEASURES = (
    ("amount_total", "amount_total"),
    ("cnt_transactions", "cnt_transactions"),
    ("cnt_accounts_make_transactions", "accounts"),
)


def mart_difference(main: DataFrame, direct: DataFrame) -> DataFrame:
    """(day, currency) groups present on one side only, or whose measures differ."""
    tagged = main.withColumn("_side", F.lit("main")).unionByName(direct.withColumn("_side", F.lit("direct")))
    aggs = []
    for side in ("main", "direct"):
        on_side = F.col("_side") == F.lit(side)
        aggs.append(F.max(F.when(on_side, F.lit(True))).alias(f"_{side}_present"))
        for column, label in MART_MEASURES:
            aggs.append(F.max(F.when(on_side, F.col(column))).alias(f"{side}_{label}"))
    groups = tagged.groupBy("date_update", "currency_from").agg(*aggs)
    differs = F.coalesce(F.col("_main_present"), F.lit(False)) != F.coalesce(F.col("_direct_present"), F.lit(False))
    for _, label in MART_MEASURES:
        differs = differs | ~F.col(f"main_{label}").eqNullSafe(F.col(f"direct_{label}"))
    return groups.where(differs).select(
        "date_update",
        "currency_from",
        "main_amount_total",
        "direct_amount_total",
        "main_cnt_transactions",
        "direct_cnt_transactions",
        "main_accounts",
        "direct_accounts",
    )
