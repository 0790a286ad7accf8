"""Stream jobs over stored topic files: restarts, replays and batching (made-up messages)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from paymart.sources.tables import TOPIC_DDL
from paymart.sources.topic import stored_stream
from paymart.streaming import jobs
from paymart.warehouse import TRANSACTIONS, Warehouse


def message(op, kind="TRANSACTION", amount=5, day="2022-10-20"):
    payload = {"operation_id": op, "account_number_from": 1, "account_number_to": 2, "currency_code": 410,
               "country": "c", "status": "done", "transaction_type": "t", "amount": amount,
               "transaction_dt": f"{day} 10:00:00"}
    return json.dumps({"object_type": kind, "payload": payload})


def drop(spark, folder, name, rows):
    """Write one topic file into the stream's folder."""
    df = spark.createDataFrame(rows, TOPIC_DDL)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")


def rec(offset, text, arrival=dt.datetime(2022, 10, 20, 12)):
    return (None, text.encode() if text is not None else None, "t", 0, offset, arrival)


def test_landing_restart_adds_and_loses_nothing(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    drop(spark, topic, "a", [rec(0, message("x")), rec(1, message("y", kind="other")), rec(2, None)])
    raw, ck = f"{work}/raw", f"{work}/ck"
    jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw, ck, jobs.RUN_TO_END))
    jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw, ck, jobs.RUN_TO_END))
    assert sorted(r["id"] for r in jobs.read_landed(spark, raw).collect()) == ["t:0:0"]
    drop(spark, topic, "b", [rec(3, message("z", kind="CURRENCY"))])
    query = jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw, ck, jobs.RUN_TO_END))
    assert [(b["transactions"], b["currencies"]) for b in jobs.landed_per_batch(query)] == [(0, 1)]
    landed = {r["id"]: r["object_type"] for r in jobs.read_landed(spark, raw).collect()}
    assert landed == {"t:0:0": "TRANSACTION", "t:0:3": "CURRENCY"}
    assert {d for d in os.listdir(raw) if d.startswith("object_type=")} == {"object_type=TRANSACTION", "object_type=CURRENCY"}


def test_direct_load_restart_and_epoch_replay_add_no_rows(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    drop(spark, topic, "a", [rec(0, message("x")), rec(1, message("x")), rec(2, message("bad", amount="12,50 rub"))])
    wh = Warehouse(spark, f"{work}/wh").create_tables()
    ck = f"{work}/ck"
    jobs.run_to_end(jobs.start_direct_load(stored_stream(spark, topic), wh, ck, jobs.RUN_TO_END))
    jobs.run_to_end(jobs.start_direct_load(stored_stream(spark, topic), wh, ck, jobs.RUN_TO_END))
    assert [r["operation_id"] for r in wh.transactions().collect()] == ["x", "x"]
    assert [(r["offset"], r["reason"]) for r in jobs.read_stream_rejects(wh).collect()] == [(2, "amount")]
    # Replaying an epoch, as after a crash between writes, rewrites the same rows.
    epoch_rows = spark.createDataFrame([("y", 1, 2, 410, "c", "done", "t", 5, dt.datetime(2022, 10, 21, 10), dt.date(2022, 10, 21))],
                                       wh.read(TRANSACTIONS).schema)
    wh.append(TRANSACTIONS, epoch_rows, "direct-1")
    wh.append(TRANSACTIONS, epoch_rows, "direct-1")
    assert sorted(r["operation_id"] for r in wh.transactions().collect()) == ["x", "x", "y"]


def test_kind_counts_do_not_depend_on_batching_or_restarts(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    drop(spark, topic, "a", [rec(0, message("x")), rec(1, message("y", kind="transaction"))])
    drop(spark, topic, "b", [rec(2, message("z")), rec(3, "{not json"), rec(4, None)])
    out, ck = f"{work}/counts", f"{work}/ck"
    jobs.run_to_end(jobs.start_kind_counts(stored_stream(spark, topic, max_files_per_trigger=1), out, ck, jobs.RUN_TO_END))
    jobs.run_to_end(jobs.start_kind_counts(stored_stream(spark, topic, max_files_per_trigger=1), out, ck, jobs.RUN_TO_END))
    counts = {r["object_type"]: r["records"] for r in jobs.read_latest_totals(spark, out).collect()}
    assert counts == {"TRANSACTION": 2, "transaction": 1, None: 2}


def test_late_days_are_counted_by_utc_arrival_day(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    drop(spark, topic, "a", [
        rec(0, message("x", day="2022-10-20"), dt.datetime(2022, 10, 20, 23, 59, tzinfo=dt.timezone.utc)),
        rec(1, message("y", day="2022-10-20"), dt.datetime(2022, 10, 22, 1, 0, tzinfo=dt.timezone.utc)),
        rec(2, message("z", day="2022-10-19"), dt.datetime(2022, 10, 20, 0, 1, tzinfo=dt.timezone.utc)),
    ])
    out = f"{work}/late"
    jobs.run_to_end(jobs.start_late_days(stored_stream(spark, topic), out, f"{work}/ck", jobs.RUN_TO_END))
    got = {r["business_day"]: (r["late_records"], r["last_arrival"]) for r in jobs.read_latest_totals(spark, out).collect()}
    assert got == {
        dt.date(2022, 10, 20): (1, dt.datetime(2022, 10, 22, 1, 0)),
        dt.date(2022, 10, 19): (1, dt.datetime(2022, 10, 20, 0, 1)),
    }


def test_daily_load_from_routed_raw_equals_load_from_all_raw(spark, work):
    from paymart.plans import daily

    topic = f"{work}/topic"
    os.makedirs(topic)
    texts = [
        message("a", day="2022-10-20"),
        message("b", day="2022-10-21"),
        message("c", day="2022-10-20", amount="x"),
        message("d", day="2022-10-20").replace('"', "'"),
        json.dumps({"object_type": "TRANSACTION", "payload": None}),
        json.dumps({"object_type": "TRANSACTION", "operation_id": "flat", "transaction_dt": "2022-10-20 05:00:00"}),
        json.dumps({"object_type": "CURRENCY", "payload": {"date_update": "2022-10-20 00:00:00", "currency_code": 410,
                                                           "currency_code_with": 420, "currency_with_div": 2}}),
        message("e", day="2022/10/20"),
    ]
    drop(spark, topic, "a", [rec(i, t) for i, t in enumerate(texts)])
    raw_path = f"{work}/raw"
    jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw_path, f"{work}/ck", jobs.RUN_TO_END))
    day = [dt.date(2022, 10, 20)]
    results = []
    for name, raw in (("all", jobs.read_landed(spark, raw_path)), ("routed", jobs.read_landed(spark, raw_path, day))):
        wh = Warehouse(spark, f"{work}/wh_{name}").create_tables()
        daily.load_raw_days(wh, raw, day, f"{work}/s_{name}")
        tx = sorted(r["operation_id"] for r in wh.transactions().collect())
        rates = wh.currencies().count()
        rejects = sorted(r["reason"] for r in daily.read_day_rejects(wh, "raw_load_rejects", ["2022-10-20"]).collect())
        results.append((tx, rates, rejects))
    assert results[0] == results[1] == (["a", "flat"], 1, ["amount", "bad_payload", "invalid_json"])
    assert jobs.read_landed(spark, raw_path, day).count() < jobs.read_landed(spark, raw_path).count()


def test_a_failed_write_stops_the_direct_stream(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    drop(spark, topic, "a", [rec(0, message("x"))])
    blocked = f"{work}/blocked"
    with open(blocked, "w") as f:
        f.write("a file where the warehouse folder should be")
    wh = Warehouse(spark, f"{blocked}/wh")
    query = jobs.start_direct_load(stored_stream(spark, topic), wh, f"{work}/ck", jobs.RUN_TO_END)
    try:
        jobs.run_to_end(query)
    except Exception:
        pass
    else:
        raise AssertionError("the stream kept running after its write failed")
    assert not query.isActive


def test_a_late_message_reaches_staging_when_its_day_is_rerun(spark, work):
    from paymart.plans import daily

    topic = f"{work}/topic"
    os.makedirs(topic)
    day = [dt.date(2022, 10, 20)]
    drop(spark, topic, "a", [rec(0, message("early"), dt.datetime(2022, 10, 20, 11))])
    raw_path, ck = f"{work}/raw", f"{work}/ck"
    wh = Warehouse(spark, f"{work}/wh").create_tables()
    jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw_path, ck, jobs.RUN_TO_END))
    daily.load_raw_days(wh, jobs.read_landed(spark, raw_path, day), day, f"{work}/s1")
    assert [r["operation_id"] for r in wh.transactions().collect()] == ["early"]
    # The late record arrives two days after its business day.
    drop(spark, topic, "b", [rec(1, message("late"), dt.datetime(2022, 10, 22, 9))])
    jobs.run_to_end(jobs.start_landing(stored_stream(spark, topic), raw_path, ck, jobs.RUN_TO_END))
    daily.load_raw_days(wh, jobs.read_landed(spark, raw_path, day), day, f"{work}/s2")
    assert sorted(r["operation_id"] for r in wh.transactions().collect()) == ["early", "late"]


def test_direct_load_writes_from_files_and_not_from_texts_in_memory(spark, work):
    topic = f"{work}/topic"
    os.makedirs(topic)
    rate = json.dumps({"object_type": "CURRENCY", "payload": {"date_update": "2022-10-20 00:00:00", "currency_code": 410,
                                                              "currency_code_with": 420, "currency_with_div": 2}})
    drop(spark, topic, "a", [rec(0, message("x")), rec(1, rate), rec(2, message("bad", amount="1.5"))])
    cached = []

    class Watched(Warehouse):
        def append(self, layout, df, load_id):
            cached.append(spark.sparkContext._jsc.getPersistentRDDs().size())
            super().append(layout, df, load_id)

    wh = Watched(spark, f"{work}/wh").create_tables()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.run_to_end(jobs.start_direct_load(stored_stream(spark, topic), wh, f"{work}/ck", jobs.RUN_TO_END))
    assert cached == [before, before]
    assert [r["operation_id"] for r in wh.transactions().collect()] == ["x"]
    assert [(r["currency_code"], r["currency_with_div"]) for r in wh.currencies().collect()] == [(410, 2)]
    assert [(r["offset"], r["object_type"], r["reason"]) for r in jobs.read_stream_rejects(wh).collect()] == [(2, "TRANSACTION", "amount")]
