"""Queries compared with their SQL statement run by DuckDB over the stored tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from paymart.operators import audits, metrics, rates, valuation
from paymart.operators.status_paths import STATUS_PATHS_SQL
from paymart.plans import queries
from paymart.warehouse import CLUSTERED_TRANSACTIONS_SQL

CASES = {
    "mart_exclusions": (audits.MART_EXCLUSIONS_SQL, queries.mart_exclusions),
    "mart_rate_usage": (metrics.MART_RATE_USAGE_SQL, queries.mart_rate_usage),
    "missing_usd_rates": (audits.MISSING_USD_RATES_SQL, queries.missing_usd_rates),
    "payments_in_usd": (valuation.PAYMENTS_IN_USD_SQL, queries.payments_in_usd),
    "status_paths": (STATUS_PATHS_SQL, queries.status_paths),
    "duplicate_operations": (audits.DUPLICATE_OPERATIONS_SQL, queries.duplicate_operations),
    "duplicate_daily_rates": (rates.DUPLICATE_DAILY_RATES_SQL, queries.duplicate_daily_rates),
    "cluster_table_layout": (CLUSTERED_TRANSACTIONS_SQL, queries.cluster_table_layout),
}


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 6)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_its_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    sql, query = CASES[name]
    con = duckdb.connect()
    for table in ("staging_transactions", "staging_currencies"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = _rows(con.sql(sql).fetchall())
    got = _rows(query(spark, folder).collect())
    assert got == expected
