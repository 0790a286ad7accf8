"""Reports on top of the mart, compared with plain Python over the stored tables."""

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paymart.functions.typing import utc_day
from paymart.plans import daily, queries
from paymart.warehouse import days_between

CENT = Decimal("0.01")
DAYS = days_between(*queries.RANGE)


def cents(value):
    return None if value is None else value.quantize(CENT, rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    return folder, {(r["date_update"], r["currency_from"]): r for r in queries.global_metrics_backfill(spark, folder).collect()}


def test_corrected_turnover_counts_each_payment_once(spark, odd):
    folder, mart = odd
    # The value of a row does not depend on other payments, so values found among all rows serve for the latest.
    value = {tuple(row)[:10]: row for row in queries.payments_in_usd(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for row in queries.latest_payments(spark, folder).collect():
        if row["status"] == "done" and (row["account_number_from"] or 0) > 0 and (row["account_number_to"] or 0) > 0:
            groups[row["date_update"], row["currency_code"]].append(value[tuple(row)])
    found = queries.corrected_turnover(spark, folder).collect()
    assert len(found) == len(mart)
    for row in found:
        key = row["date_update"], row["currency_from"]
        amounts = [one["amount_usd"] for one in groups[key] if one["amount_usd"] is not None]
        assert (row["published_amount_total"], row["published_transactions"]) == (mart[key]["amount_total"], mart[key]["cnt_transactions"])
        assert row["corrected_amount_total"] == (cents(sum(amounts)) if amounts else None)
        assert row["corrected_transactions"] == len({one["operation_id"] for one in groups[key]} - {None})
        assert row["unvalued_rows"] == sum(one["usd_rate"] is None for one in groups[key])


def test_turnover_dynamics_cover_the_whole_calendar(spark, odd):
    folder, mart = odd
    found = {(r["date_update"], r["currency_from"]): tuple(r)[2:] for r in queries.turnover_dynamics(spark, folder).collect()}
    currencies = {currency for _, currency in mart}
    assert found.keys() == {(day, currency) for day in DAYS for currency in currencies}
    for currency in currencies:
        own = [getattr(mart.get((day, currency)), "amount_total", None) or Decimal(0) for day in DAYS]
        for i, day in enumerate(DAYS):
            week = own[max(0, i - 6) : i + 1]
            want = (own[i], own[i] - own[i - 1] if i else None, own[i] - own[i - 7] if i > 6 else None)
            assert found[day, currency] == (*want, cents(sum(week) / len(week)), sum(own[: i + 1]))


def test_late_impact_equals_marts_built_day_by_day(spark, odd):
    folder, _ = odd
    found = queries.mart_late_impact(spark, folder).collect()
    assert all(
        row["scheduled_amount_total"] == row["complete_amount_total"] and row["scheduled_cnt_transactions"] == row["complete_cnt_transactions"]
        for row in found
        if not row["late_payments"] and not row["late_rates"]
    )
    raw = queries._given(spark, folder, "raw_landing")
    for day in (dt.date(2022, 10, 3), dt.date(2022, 10, 20)):
        marts = []
        for rows in (raw.where(utc_day(F.col("loaded_at")) <= F.lit(day)), raw):
            run = queries._Run(spark, "late_impact_day").empty()
            daily.load_raw_days(run.wh, rows, [day], run.scratch)
            daily.refresh_mart_days(run.wh, run.wh.transactions(), run.wh.currencies(), [day])
            marts.append({r["currency_from"]: (r["amount_total"], r["cnt_transactions"]) for r in run.wh.global_metrics().collect()})
        scheduled, complete = marts
        own = {
            row["currency_from"]: (row["scheduled_amount_total"], row["scheduled_cnt_transactions"], row["complete_amount_total"], row["complete_cnt_transactions"])
            for row in found
            if row["date_update"] == day
        }
        assert own == {currency: (*scheduled.get(currency, (None, 0)), *value) for currency, value in complete.items()}
