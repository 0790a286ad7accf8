"""Every query without SQL compared with the rules restated in plain Python, on the odd tables.

The odd tables are a small copy of the stored tables with NULLs, repeated rows and repeated keys.
"""

import collections
import datetime as dt
from decimal import Decimal

import pytest

from paymart.plans import queries
from python_rules import Tables, expected_results

NAMES = [
    "stream_to_raw",
    "dropped_messages",
    "message_kind_counts",
    "late_message_days",
    "stream_to_staging_transactions",
    "stream_to_staging_rates",
    "stream_rejects",
    "parse_topic_envelopes",
    "raw_to_staging_transactions",
    "raw_to_staging_rates",
    "global_metrics_day",
    "global_metrics_backfill",
    "raw_load_rejects",
    "raw_to_staging_backfill",
    "raw_rates_backfill",
    "validate_raw_history",
    "csv_rates_merge",
    "csv_new_rates",
    "csv_rate_rejects",
    "ignored_rate_corrections",
    "csv_transactions_day",
    "csv_transaction_rejects",
    "csv_shard_report",
    "csv_transactions_backfill",
    "validate_transaction_batches",
    "main_path_mart",
    "direct_path_mart",
    "csv_path_mart",
    "daily_cycle_mart",
    "daily_cycle_report",
    "path_agreement",
    "late_days_refresh",
    "mart_path_comparison",
    "latest_payments",
    "account_activity",
    "late_rates_refresh",
    "raw_compaction",
    "stream_restart_report",
]


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, expected_results(Tables(folder))


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


@pytest.mark.parametrize("name", NAMES)
def test_query_follows_the_rules(spark, odd, name):
    folder, expected = odd
    build, project = expected[name]
    want = collections.Counter(tuple(_norm(v) for v in row) for row in build())
    rows = getattr(queries, name)(spark, folder).collect()
    got = collections.Counter(tuple(_norm(v) for v in (project(r.asDict()) if project else tuple(r))) for r in rows)
    assert got == want


def test_sketched_mart_is_within_its_error(spark, odd):
    folder, expected = odd
    exact = {(r[0], r[1]): r for r in expected["global_metrics_backfill"][0]()}
    approx = {(r[0], r[1]): r for r in queries.global_metrics_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        got = approx[key]
        assert (got[2], got[3]) == (row[2], row[3])
        assert abs(got[5] - row[5]) <= (1 if row[5] < 20 else 0.05 * row[5])
