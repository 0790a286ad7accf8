"""Merge the many small files of landed RAW messages into a table split by business day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.json import with_envelope
from paymart.operators.raw_records import business_day
from paymart.plans.daily import materialize

COLUMNS = ("id", "raw_json", "object_type", "loaded_at")


def compact_raw(landed: DataFrame, path: str, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Add the landed rows that the table at ``path`` lacks; returns the table and the added rows.

    Give it what has landed since the last run.  Rows given again are recognised by their id, which is looked up among
    the rows of their own business day, so a run reads no other days.  Every day that gains rows is rewritten whole, and
    its small files are merged.  The landed files are not changed, so a run that was interrupted is simply
    repeated: it adds whatever is still missing.
    """
    spark = landed.sparkSession
    schema = ", ".join(f"{name} {landed.schema[name].dataType.simpleString()}" for name in COLUMNS) + ", business_day date"
    stored = _stored(spark, path, schema)
    day = business_day(F.col("env")).alias("business_day")
    given = with_envelope(landed.select(*COLUMNS), F.col("raw_json"), strict=True).select(*COLUMNS, day)
    given = materialize(given, f"{scratch}/given")
    known = stored.where(_of_days(given)).select("id")
    fresh = materialize(given.join(known, "id", "left_anti"), f"{scratch}/fresh")
    # The days are read in full before the write replaces them.
    merged = materialize(stored.where(_of_days(fresh)).unionByName(fresh), f"{scratch}/merged")
    merged.hint("rebalance", "business_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "business_day"
    ).parquet(path)
    return spark.read.schema(schema).parquet(path), fresh


def of_days(table: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of a compacted table that a load of the given days needs: theirs, and those without a business day.

    The latter hold the messages that every load rejects.  Other days are not read.
    """
    day = F.col("business_day")
    return table.where(day.isin([F.lit(d) for d in days]) | day.isNull()).drop("business_day")


def _of_days(rows: DataFrame) -> Column:
    """Whether a row belongs to one of the business days in ``rows``: calendar days, so their list is short."""
    days = [row["business_day"] for row in rows.select("business_day").distinct().collect()]
    day = F.col("business_day")
    return day.isin([F.lit(d) for d in days if d]) | (day.isNull() if None in days else F.lit(False))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
