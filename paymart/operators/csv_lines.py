"""Transforms of CSV drops: the ten transaction shard files and the rate history file.

Input frames hold one row per data line, every value as text (an empty field is ``''``), with
the shard number and the line number in its file.  A line belongs to the day its
``transaction_dt`` text begins with; only lines of the requested days are typed, so a broken
line of another day never blocks a load.  A bad line is rejected on its own instead of
abandoning the rest of its shard.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.typing import day_text, reject_reason, text_day, typed_field
from paymart.schemas import RATE_FIELDS, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

# Shard numbers of the daily transaction drop: files transactions_batch_1.csv .. _10.csv.
EXPECTED_SHARDS = tuple(range(1, 11))


def _line_texts(names) -> dict[str, Column]:
    """Field texts of a line; a missing value reads as the empty text, as in the file."""
    return {name: F.coalesce(F.col(name), F.lit("")) for name in names}


def _expected(shards: Sequence[int]) -> Column:
    return F.col("shard").isin(*[F.lit(s) for s in shards])


def typed_transaction_lines(
    lines: DataFrame, days: Iterable[dt.date], shards: Sequence[int] = EXPECTED_SHARDS
) -> DataFrame:
    """Lines of the expected shards selected for the given days, typed, with ``reason``.

    ``date_update`` is the selected day.  Text columns are kept exactly, ``''`` included.
    """
    texts = _line_texts(TRANSACTION_FIELDS)
    # A day's text is ten characters, so "begins with the day" is the first-ten-characters test,
    # written as prefix tests that the Parquet reader can use to skip row groups.
    on_days = reduce(operator.or_, [F.col("transaction_dt").startswith(d.isoformat()) for d in days], F.lit(False))
    selected = lines.where(_expected(shards) & on_days)
    return selected.select(
        "shard",
        "line_no",
        *[typed_field(name, texts[name]).alias(name) for name in TRANSACTION_FIELDS],
        day_text(F.col("transaction_dt")).cast("date").alias("date_update"),
        reject_reason(TRANSACTION_FIELDS, texts).alias("reason"),
    )


def loaded_transactions(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)


def transaction_rejects(typed: DataFrame) -> DataFrame:
    """Rejected lines with the day they were selected for."""
    day = F.col("date_update").cast("string").alias("day")
    return typed.where(F.col("reason").isNotNull()).select("shard", "line_no", "reason", day)


def arrived_shards(lines: DataFrame, shards: Sequence[int] = EXPECTED_SHARDS) -> set[int]:
    """Expected shards that have at least one line; reads only the shard column.

    The answer is at most the expected shard list, so it is collected.
    """
    found = lines.where(_expected(shards)).select("shard").distinct().collect()
    return {row["shard"] for row in found}


def shard_report(arrived: set[int], typed: DataFrame, shards: Sequence[int] = EXPECTED_SHARDS) -> DataFrame:
    """Per expected shard: whether its file arrived, rows loaded and the running total.

    Loaded rows are a partial aggregate per shard; only the per-shard totals meet the expected
    shard list in the final join and the running-total window.
    """
    spark = typed.sparkSession
    expected = spark.createDataFrame([(s, s in arrived) for s in shards], "shard INT, present BOOLEAN")
    loaded = typed.where(F.col("reason").isNull()).groupBy("shard").agg(F.count(F.lit(1)).alias("loaded"))
    report = expected.join(loaded, "shard", "left").select(
        "shard", "present", F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("loaded")
    )
    running = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.withColumn("running_total", F.sum("loaded").over(running).cast("bigint"))


def validate_transaction_lines(lines: DataFrame, shards: Sequence[int] = EXPECTED_SHARDS) -> DataFrame:
    """Every line that no daily load, for any day, would write, with the first reason."""
    texts = _line_texts(TRANSACTION_FIELDS)
    day = text_day(F.col("transaction_dt"))
    reason = (
        F.when(~_expected(shards) | F.col("shard").isNull(), F.lit("shard"))
        .when(day.isNull(), F.lit("no_day"))
        .otherwise(reject_reason(TRANSACTION_FIELDS, texts))
    )
    return lines.select("shard", "line_no", reason.alias("reason"), day.alias("day")).where(
        F.col("reason").isNotNull()
    )


def typed_rate_lines(lines: DataFrame) -> DataFrame:
    """Rate file lines typed, with ``reason`` naming the first field that is empty or fails."""
    texts = _line_texts(RATE_FIELDS)
    return lines.select(
        "line_no",
        *[typed_field(name, texts[name]).alias(name) for name in RATE_FIELDS],
        reject_reason(RATE_FIELDS, texts).alias("reason"),
    )


def rate_rejects(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select("line_no", "reason")


def valid_rate_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).drop("reason")
