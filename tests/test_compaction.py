"""Compaction of landed messages (all messages made up for the tests)."""

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from paymart.plans import daily, pipelines, queries
from paymart.plans.compaction import compact_raw, of_days
from paymart.warehouse import Warehouse, days_between


def test_later_runs_add_only_what_is_missing(spark, work):
    def landed(ids):
        payload = lambda i: {"transaction_dt": f"2022-10-0{1 + i % 3} 10:00:00"} if i % 4 else None
        rows = [(i, json.dumps({"object_type": "TRANSACTION", "payload": payload(i)}), "TRANSACTION", dt.datetime(2022, 10, 5)) for i in ids]
        return spark.createDataFrame(rows, "id bigint, raw_json string, object_type string, loaded_at timestamp")

    path = f"{work}/raw_by_day"
    for run, count in enumerate((0, 8, 12, 12)):
        table, _ = compact_raw(landed(range(count)), path, f"{work}/scratch-{run}")
        days = {row["id"]: row["business_day"] for row in table.collect()}
        assert days == {i: dt.date(2022, 10, 1 + i % 3) if i % 4 else None for i in range(count)}
        assert table.count() == count
    one_day = table.where("business_day = DATE '2022-10-01'")
    assert len(one_day.inputFiles()) and "PartitionFilters: [isnotnull(business_day" in one_day._jdf.queryExecution().toString()


def test_loads_from_the_compacted_table_equal_loads_from_all_of_raw(spark, data_dir):
    folder = f"{data_dir}/odd"
    mart = queries.compacted_raw_mart(spark, folder)
    run = queries._Run(spark, "whole_raw").empty()
    days = days_between(*queries.RANGE)
    daily.load_raw_days(run.wh, queries._given(spark, folder, "raw_landing"), days, run.scratch)
    daily.refresh_mart_days(run.wh, run.wh.transactions(), run.wh.currencies(), days)
    want = collections.Counter(map(tuple, run.wh.global_metrics().collect()))
    assert want and collections.Counter(map(tuple, mart.drop("refreshes").collect())) == want
    assert {row["refreshes"] for row in mart.select("refreshes").distinct().collect()} <= {1, 2}


def test_a_run_refreshes_only_days_that_gained_messages(spark, work):
    def landed(ids, day):
        texts = [json.dumps({"object_type": "TRANSACTION", "payload": {"operation_id": str(i), "transaction_dt": f"{day} 10:00:00"}}) for i in ids]
        rows = [(i, text, "TRANSACTION", dt.datetime(2022, 10, 5)) for i, text in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "id bigint, raw_json string, object_type string, loaded_at timestamp")

    wh = Warehouse(spark, f"{work}/warehouse").create_tables()
    broken = landed([9], "2022-10-01").withColumn("raw_json", F.lit("{"))
    for number, (rows, days) in enumerate([(landed([1, 2], "2022-10-01"), [1]), (landed([3], "2022-10-02"), [2]), (landed([3], "2022-10-02"), []), (broken, [])]):
        got = pipelines.compacted_path(wh, rows, "2022-10-01", "2022-10-31", f"{work}/run-{number}")
        assert got == [dt.date(2022, 10, day) for day in days]
    assert sorted(row["operation_id"] for row in wh.transactions().collect()) == ["1", "2", "3"]
    rejects = daily.read_day_rejects(wh, "raw_load_rejects", [])
    assert [(row["id"], row["reason"]) for row in rejects.collect()] == [(9, "invalid_json")]
    table = spark.read.parquet(wh.path("raw/by_day"))
    plan = of_days(table, [dt.date(2022, 10, 2)])._jdf.queryExecution().toString()
    assert "PartitionFilters: [((business_day" in plan or "PartitionFilters: [(business_day" in plan
    assert len(of_days(table, [dt.date(2022, 10, 2)]).select("id").collect()) == 2
