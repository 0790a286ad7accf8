"""Daily jobs on a warehouse: replacing days, reruns, emptied days, backfills (made-up rows)."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from paymart.plans import daily
from paymart.schemas import CURRENCIES_DDL, TRANSACTIONS_DDL
from paymart.sources.tables import RATE_LINES_DDL, TRANSACTION_LINES_DDL
from paymart.warehouse import CURRENCIES, GLOBAL_METRICS, TRANSACTIONS, Warehouse

D20, D21 = dt.date(2022, 10, 20), dt.date(2022, 10, 21)


def stored_tx(op, day):
    when = dt.datetime.combine(day, dt.time(10)) if day else None
    return (op, 1, 2, 410, "c", "done", "t", 5, when, day)


def seed(spark, work):
    wh = Warehouse(spark, f"{work}/wh").create_tables()
    tx = spark.createDataFrame([stored_tx("old20", D20), stored_tx("old21", D21), stored_tx("nul", None)], TRANSACTIONS_DDL)
    wh.import_table(TRANSACTIONS, tx)
    rates = spark.createDataFrame([(dt.datetime(2022, 10, 20, 0), 410, 420, Decimal("2")), (None, 410, 420, Decimal("3"))], CURRENCIES_DDL)
    wh.import_table(CURRENCIES, rates)
    return wh


def raw_rows(spark, texts):
    return spark.createDataFrame(
        [(i, t, "TRANSACTION", dt.datetime(2022, 10, 22)) for i, t in enumerate(texts)],
        "id bigint, raw_json string, object_type string, loaded_at timestamp",
    )


def payment(op, when, **extra):
    return json.dumps({"object_type": "TRANSACTION", "payload": {"operation_id": op, "account_number_from": 1,
        "account_number_to": 2, "currency_code": 410, "country": "c", "status": "done", "transaction_type": "t",
        "amount": 7, "transaction_dt": when, **extra}})


def ops(df):
    return sorted((r["operation_id"], r["date_update"]) for r in df.collect())


def test_raw_load_replaces_one_day_and_reruns_identically(spark, work):
    wh = seed(spark, work)
    raw = raw_rows(spark, [payment("new", "2022-10-20 08:00:00"), payment("new", "2022-10-20 08:00:00"),
                           payment("late", "2022-10-21 01:00:00"), payment("bad", "2022-10-20 09:00:00", amount="x")])
    report = daily.load_raw_days(wh, raw, [D20], f"{work}/s1")
    expected = [("new", D20), ("new", D20), ("nul", None), ("old21", D21)]
    assert ops(wh.transactions()) == sorted(expected, key=lambda x: (x[0], str(x[1])))
    assert report.rejects == 1 and report.writes[0].rows_per_day == {D20: 2}
    daily.load_raw_days(wh, raw, [D20], f"{work}/s2")
    assert sorted(ops(wh.transactions()), key=str) == sorted(expected, key=str)
    assert [r["reason"] for r in daily.read_day_rejects(wh, "raw_load_rejects", ["2022-10-20"]).collect()] == ["amount"]


def test_a_day_without_input_is_emptied(spark, work):
    wh = seed(spark, work)
    daily.load_raw_days(wh, raw_rows(spark, [payment("x", "2022-10-25 00:00:00")]), [D20, D21], f"{work}/s")
    assert ops(wh.transactions()) == [("nul", None)]
    assert [r["date_update"] for r in wh.currencies().collect()] == [None]


def test_backfill_clears_rows_of_other_loads_in_requested_days(spark, work):
    wh = seed(spark, work)
    stream_rows = spark.createDataFrame([stored_tx("streamed", D20), stored_tx("streamed", D21)], TRANSACTIONS_DDL)
    wh.append(TRANSACTIONS, stream_rows, "direct-0")
    daily.load_raw_days(wh, raw_rows(spark, [payment("new", "2022-10-21 08:00:00")]), [D20, D21], f"{work}/s")
    assert sorted(ops(wh.transactions()), key=str) == sorted([("new", D21), ("nul", None)], key=str)


def test_stream_appends_replace_their_own_epoch(spark, work):
    wh = seed(spark, work)
    rows = spark.createDataFrame([stored_tx("s1", D21)], TRANSACTIONS_DDL)
    wh.append(TRANSACTIONS, rows, "direct-3")
    wh.append(TRANSACTIONS, rows, "direct-3")
    assert [op for op, _ in ops(wh.transactions())].count("s1") == 1


def test_mart_refresh_is_idempotent_and_leaves_other_days(spark, work):
    wh = seed(spark, work)
    tx, rates = wh.transactions(), wh.currencies()
    daily.refresh_mart_days(wh, tx, rates, [D20, D21])
    first = sorted(map(tuple, wh.global_metrics().collect()), key=str)
    assert {r[0] for r in first} == {D20, D21}
    assert [r for r in first if r[0] == D20][0][2] == Decimal("10.00")
    report = daily.refresh_mart_days(wh, tx, rates, [D20])
    assert report.rows_per_day == {D20: 1}
    assert sorted(map(tuple, wh.global_metrics().collect()), key=str) == first
    empty = spark.createDataFrame([], TRANSACTIONS_DDL)
    daily.refresh_mart_days(wh, empty, rates, [D21])
    assert {r[0] for r in wh.global_metrics().collect()} == {D20}


def line(shard, n, op, amount, when, country="c"):
    return (shard, n, op, "1", "2", "410", country, "done", "t", amount, when)


def test_csv_load_rejects_bad_lines_one_by_one_and_reports_shards(spark, work):
    wh = seed(spark, work)
    lines = spark.createDataFrame(
        [
            line(1, 2, "a", "10", "2022-10-20 01:00:00", 'say ""hi"", ok'),
            line(1, 3, "b", "12.5", "2022-10-20 02:00:00"),
            line(1, 4, "c", " 11", "2022-10-20 03:00:00", ""),
            line(2, 2, "", "9", "2022-10-20 04:00:00"),
            line(2, 3, "d", "abc", "2022-10-21 04:00:00"),
            line(11, 2, "e", "1", "2022-10-20 04:00:00"),
            line(4, 2, "f", "1", "2022/10/20 04:00:00"),
        ],
        TRANSACTION_LINES_DDL,
    )
    load = daily.load_csv_days(wh, lines, [D20], f"{work}/s")
    assert sorted(r["operation_id"] for r in wh.read_days(TRANSACTIONS, [D20]).collect()) == ["", "a", "c"]
    assert [(r["shard"], r["line_no"], r["reason"]) for r in load.rejects.collect()] == [(1, 3, "amount")]
    report = {r["shard"]: (r["present"], r["loaded"], r["running_total"]) for r in load.shards.collect()}
    assert report[1] == (True, 2, 2) and report[2] == (True, 1, 3) and report[3] == (False, 0, 3) and report[4] == (True, 0, 3)
    assert set(report) == set(range(1, 11))


def test_rate_merge_is_first_wins_and_never_updates(spark, work):
    wh = seed(spark, work)
    lines = spark.createDataFrame(
        [
            (2, "2022-10-20 00:00:00.000000", "410", "420", "5"),
            (3, "2022-10-21 00:00:00", " 410", "420", "1.5e-3"),
            (4, "2022-10-21 00:00:00", "410", "420", "7"),
            (5, "2022-10-21 12:00:00", "410", "420", "8"),
            (6, "2022-10-22 00:00:00", "4x0", "420", "1"),
            (7, "2022-10-22 00:00:00", "410", "420", "n/a"),
        ],
        RATE_LINES_DDL,
    )
    merge = daily.merge_rate_file(wh, lines, f"{work}/s1")
    added = sorted((r["line_no"], r["currency_with_div"]) for r in merge.added.collect())
    assert added == [(3, Decimal("0.001500")), (5, Decimal("8.000000"))]
    assert sorted((r["line_no"], r["reason"]) for r in merge.rejects.collect()) == [(6, "currency_code"), (7, "currency_with_div")]
    again = daily.merge_rate_file(wh, lines, f"{work}/s2")
    assert again.added.count() == 0
    assert wh.currencies().count() == 4


def test_compaction_merges_loads_without_changing_rows(spark, work):
    wh = seed(spark, work)
    for epoch in range(3):
        rows = spark.createDataFrame([stored_tx(f"s{epoch}", D21)], TRANSACTIONS_DDL)
        wh.append(TRANSACTIONS, rows, f"direct-{epoch}")
    before = sorted(ops(wh.transactions()), key=str)
    report = wh.compact_days(TRANSACTIONS, [D20, D21])
    assert report.rows_per_day == {D20: 1, D21: 4}
    assert sorted(ops(wh.transactions()), key=str) == before
    loads = {r["load_id"] for r in spark.read.parquet(wh.path(TRANSACTIONS)).where("date_update = '2022-10-21'").collect()}
    assert loads == {"compacted"}


def test_an_interrupted_compaction_is_finished_by_the_next(spark, work, monkeypatch):
    wh = seed(spark, work)
    for epoch in range(3):
        rows = spark.createDataFrame([stored_tx(f"s{epoch}", D20), stored_tx(f"t{epoch}", D21)], TRANSACTIONS_DDL)
        wh.append(TRANSACTIONS, rows, f"direct-{epoch}")
    before = sorted(ops(wh.transactions()), key=str)
    overwrite = wh._overwrite_day

    def stop_at_second_day(layout, df, day):
        if day == D21:
            raise RuntimeError("stopped")
        overwrite(layout, df, day)

    monkeypatch.setattr(wh, "_overwrite_day", stop_at_second_day)
    with pytest.raises(RuntimeError):
        wh.compact_days(TRANSACTIONS, [D20, D21])
    monkeypatch.undo()
    wh.compact_days(TRANSACTIONS, [D20, D21])
    assert sorted(ops(wh.transactions()), key=str) == before


def test_a_rerun_of_one_day_leaves_each_reject_once(spark, work):
    wh = seed(spark, work)
    raw = raw_rows(spark, [payment("a" * 40, "2022-10-20 08:00:00"), payment("b" * 40, "2022-10-21 08:00:00"), "no json"])
    daily.load_raw_days(wh, raw, [D20, D21], f"{work}/s1")
    daily.load_raw_days(wh, raw, [D20], f"{work}/s2")
    reasons = [r["reason"] for r in daily.read_day_rejects(wh, "raw_load_rejects", [D20, D21]).collect()]
    assert sorted(reasons) == ["invalid_json", "operation_id", "operation_id"]
    daily.load_raw_days(wh, raw_rows(spark, []), [D20, D21], f"{work}/s3")
    assert daily.read_day_rejects(wh, "raw_load_rejects", [D20, D21]).count() == 0


def test_day_replacement_ignores_a_dynamic_session_mode(spark, work):
    wh = seed(spark, work)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.append(TRANSACTIONS, spark.createDataFrame([stored_tx("streamed", D20)], TRANSACTIONS_DDL), "direct-0")
        daily.load_raw_days(wh, raw_rows(spark, []), [D20], f"{work}/s")
        assert sorted(ops(wh.transactions()), key=str) == sorted([("nul", None), ("old21", D21)], key=str)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_jobs_without_days_change_nothing(spark, work):
    wh = seed(spark, work)
    before = sorted(ops(wh.transactions()), key=str)
    assert daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), []).rows_per_day == {}
    assert wh.replace_days(TRANSACTIONS, wh.transactions(), []).rows_per_day == {}
    assert sorted(ops(wh.transactions()), key=str) == before
