"""Readers for stored tables given as Parquet files or folders.

Each reader applies the table's fixed schema, so a scan reads only the columns a job selects
and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.schemas import CURRENCIES_DDL, TRANSACTIONS_DDL

RAW_LANDING_DDL = "id BIGINT, raw_json STRING, object_type STRING, loaded_at TIMESTAMP"
TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
TRANSACTION_LINES_DDL = (
    "shard INT, line_no BIGINT, operation_id STRING, account_number_from STRING, "
    "account_number_to STRING, currency_code STRING, country STRING, status STRING, "
    "transaction_type STRING, amount STRING, transaction_dt STRING"
)
RATE_LINES_DDL = (
    "line_no BIGINT, date_update STRING, currency_code STRING, currency_code_with STRING, "
    "currency_with_div STRING"
)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def staging_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRANSACTIONS_DDL)


def staging_currencies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CURRENCIES_DDL)


def raw_landing(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RAW_LANDING_DDL)


def topic_messages(spark: SparkSession, path: str) -> DataFrame:
    """The topic as a batch of records with Kafka's columns."""
    return read_table(spark, path, TOPIC_DDL)


def transaction_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the transaction shard files: shard, line number and nine text columns."""
    return read_table(spark, path, TRANSACTION_LINES_DDL)


def rate_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the rate history file: line number and four text columns."""
    return read_table(spark, path, RATE_LINES_DDL)
