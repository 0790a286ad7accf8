"""External row stores over JDBC: the RAW extract and STAGING appends.

The RAW tables of an operational database are read over parallel connections, each reading one
range of the serial ``id``; STAGING rows are appended to an external warehouse in fixed-size
insert batches from every partition in parallel.  Both need the database's JDBC driver on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import TRANSACTION_KIND

# Rows per insert batch of the warehouse loaders.
INSERT_BATCH_ROWS = 500


def raw_id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest ``id`` of a RAW table, read with one aggregate query."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) AS b", properties=properties)
        .first()
    )
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def read_raw_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    *,
    num_partitions: int,
    kind: str = TRANSACTION_KIND,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """One RAW table read over ``num_partitions`` connections split on ranges of ``id``.

    Only ``id``, ``raw_json`` and ``loaded_at`` are fetched; the kind is the table's own.
    """
    lo, hi = bounds if bounds is not None else raw_id_bounds(spark, url, table, properties)
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("raw_json").cast("string").alias("raw_json"),
        F.lit(kind).alias("object_type"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_rows: int = INSERT_BATCH_ROWS
) -> None:
    """Append typed rows to a warehouse table, ``batch_rows`` rows per insert batch.

    Appends are at-least-once: a retried task may insert its rows again.
    """
    df.write.option("batchsize", str(batch_rows)).jdbc(url, table, mode="append", properties=properties)
