"""How bucketed tables lie on disk, and what that saves (all rows made up for the tests)."""

import datetime as dt
import glob
import re

from paymart.operators.audits import duplicate_operations
from paymart.schemas import TRANSACTIONS_DDL
from paymart.warehouse import TRANSACTIONS, Warehouse


def test_bucketed_payments_are_split_sorted_and_grouped_without_a_shuffle(spark, work):
    days = [dt.date(2022, 10, day) for day in (1, 2)]
    rows = [(f"op-{i * 37 % 100}", 1, 2, 410, None, "done", "t", i, dt.datetime(2022, 10, 1 + i % 2), days[i % 2]) for i in range(300)]
    rows += [(None, 1, 2, 410, None, "done", "t", 1, None, None)] * 3
    table = Warehouse(spark, f"{work}/warehouse").save_bucketed(TRANSACTIONS, spark.createDataFrame(rows, TRANSACTIONS_DDL), "bucketed_payments", 4)
    assert sorted(map(str, table.collect())) == sorted(map(str, spark.createDataFrame(rows, TRANSACTIONS_DDL).collect()))

    bucket_of = {}
    for path in glob.glob(f"{work}/warehouse/staging/transactions_by_operation_id/*/*.parquet"):
        bucket = re.search(r"_(\d{5})\.", path).group(1)
        own = [row["operation_id"] for row in spark.read.parquet(path).collect()]
        assert own == sorted(own, key=lambda key: (key is not None, key or ""))
        assert all(bucket_of.setdefault(key, bucket) == bucket for key in own)
    assert len(set(bucket_of.values())) == 4

    found = duplicate_operations(table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and found.count() == 100
    spark.sql("DROP TABLE bucketed_payments")
