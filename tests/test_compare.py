"""Reconciliation of two loads: row multisets and mart groups (made-up rows)."""

import datetime as dt
from decimal import Decimal

from paymart.operators.compare import mart_difference, multiset_difference
from paymart.schemas import GLOBAL_METRICS_DDL

D = dt.date(2022, 10, 20)


def test_multiset_difference_counts_copies_and_treats_nulls_as_equal(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "k string, v int")
    right = spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("c", 3)], "k string, v int")
    got = {(r["k"], r["v"]): (r["l"], r["r"]) for r in multiset_difference(left, right, ["k", "v"], "l", "r").collect()}
    assert got == {("a", 1): (2, 1), ("c", 3): (0, 1)}


def test_mart_difference_lists_one_sided_and_differing_groups(spark):
    def row(cur, amount, cnt, accounts):
        return (D, cur, amount, cnt, Decimal("1.0000"), accounts)

    main = spark.createDataFrame(
        [row(410, Decimal("1.00"), 1, 1), row(None, None, 2, 1), row(430, Decimal("5.00"), 3, 2)], GLOBAL_METRICS_DDL
    )
    direct = spark.createDataFrame(
        [row(410, Decimal("1.00"), 1, 1), row(None, None, 2, 1), row(440, Decimal("2.00"), 1, 1), row(430, Decimal("5.00"), 4, 2)],
        GLOBAL_METRICS_DDL,
    )
    got = {r["currency_from"]: tuple(r)[2:] for r in mart_difference(main, direct).collect()}
    assert got == {
        430: (Decimal("5.00"), Decimal("5.00"), 3, 4, 2, 2),
        440: (None, Decimal("2.00"), None, 1, None, 1),
    }
