from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from paymart.functions.typing import as_long, as_rate, as_timestamp, reject_reason, text_day, utc_day
from paymart.schemas import TRANSACTION_FIELDS


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_whole_numbers_within_64_bits(spark):
    values = ["12", " 12 ", "+7", "-5", "12.5", "1e3", "--5", "N/A", "", "9223372036854775807", "9223372036854775808", None]
    assert _one(spark, as_long, values) == [12, 12, 7, -5, None, None, None, None, None, 9223372036854775807, None, None]


def test_timestamps_ignore_offsets(spark):
    values = ["2022-10-01 10:00:00", "2022-10-01T10:00:00+03:00", "2022-10-01 23:30:00.123456", "2022/10/05 10:00:00", "", "2022-13-01"]
    assert _one(spark, as_timestamp, values) == [
        dt.datetime(2022, 10, 1, 10),
        dt.datetime(2022, 10, 1, 10),
        dt.datetime(2022, 10, 1, 23, 30, 0, 123456),
        None,
        None,
        None,
    ]


def test_rates_round_half_up_to_six_places(spark):
    values = ["1.2345675", "1.5e-3", "1E3", "n/a", "", " 1.5 ", "-0.0000005"]
    assert _one(spark, as_rate, values) == [
        Decimal("1.234568"), Decimal("0.001500"), Decimal("1000.000000"), None, None, Decimal("1.500000"), Decimal("-0.000001")
    ]


def test_text_day_needs_a_valid_date_in_the_first_ten_characters(spark):
    values = ["2022-10-05 10:00:00", "2022/10/05 10:00", "2022-10-5 10:00", "", "2022-02-30 00:00:00", None]
    assert _one(spark, text_day, values) == [dt.date(2022, 10, 5), None, None, None, None, None]


def test_utc_day_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 10, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2022, 10, 1)


def test_first_failing_field_is_reported(spark):
    row = {
        "operation_id": "x" * 37,
        "account_number_from": "abc",
        "account_number_to": "1",
        "currency_code": "420",
        "country": "c",
        "status": "done",
        "transaction_type": "t",
        "amount": "12,50 rub",
        "transaction_dt": "2022-10-01",
    }
    df = spark.createDataFrame([row, {**row, "operation_id": "ok"}, {**row, "operation_id": "ok", "account_number_from": "1"}])
    reasons = df.select(reject_reason(TRANSACTION_FIELDS, {c: F.col(c) for c in TRANSACTION_FIELDS})).collect()
    assert [r[0] for r in reasons] == ["operation_id", "account_number_from", "amount"]
