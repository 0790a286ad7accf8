"""CSV drops read from files: header binding, quoting, empty fields and line numbers (made-up files)."""

import csv
import itertools
import os
import random

from paymart.sources.files import existing_shard_paths, rate_history_lines, transaction_shard_lines

HEADER = "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt"


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_shards_bind_by_header_and_keep_text_exactly(spark, work):
    one = write(work, "transactions_batch_1.csv", [
        HEADER,
        'a,1,2,410,"say ""hi"", ok",done,t,10,2022-10-20 01:00:00',
        "b,1,2,410,,done,t, 11,2022-10-20 02:00:00",
    ])
    reordered = "amount,operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,transaction_dt"
    two = write(work, "transactions_batch_2.csv", [reordered, "7,c,1,2,420,Côte,done,t,2022-10-20 03:00:00"])
    eleven = write(work, "transactions_batch_11.csv", [HEADER, "z,1,2,410,x,done,t,1,2022-10-20 01:00:00"])
    rows = {r["operation_id"]: r for r in transaction_shard_lines(spark, [one, two, eleven]).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["country"] == 'say "hi", ok' and rows["a"]["line_no"] == 2 and rows["a"]["shard"] == 1
    assert rows["b"]["country"] == "" and rows["b"]["amount"] == " 11" and rows["b"]["line_no"] == 3
    assert rows["c"]["amount"] == "7" and rows["c"]["shard"] == 2 and rows["c"]["country"] == "Côte"


def test_line_numbers_follow_the_file_across_splits(spark, work):
    lines = ["date_update,currency_code,currency_code_with,currency_with_div"]
    lines += [f"2022-10-01 00:00:00,{400 + i % 50},420,{i}.5" for i in range(2000)]
    path = write(work, "currencies_history.csv", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = rate_history_lines(spark, path)
        got = sorted((r["line_no"], r["currency_with_div"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((i + 2, f"{i}.5") for i in range(2000))


def test_values_keep_line_breaks_in_any_split(spark, work):
    rng = random.Random(4)
    texts = ["plain", "", " edge ", "two\nlines", "a\r\nb", "\r", 'quote " and\n"more"', "comma,\n\n,end", "Côte", "x\n" * 40, '"']
    names = HEADER.split(",")
    rows = [[rng.choice(texts) for _ in names] for _ in range(300)]
    for shard, order in ((1, names), (2, names[::-1])):
        with open(f"{work}/transactions_batch_{shard}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, order, lineterminator="\r\n" if shard == 2 else "\n")
            writer.writeheader()
            writer.writerows(dict(zip(names, row, strict=True)) for row in rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found, _ = existing_shard_paths(spark, work, shards=(1, 2))
        got = transaction_shard_lines(spark, found).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for shard in (1, 2):
        own = sorted((row for row in got if row["shard"] == shard), key=lambda row: row["line_no"])
        assert [[row[name] for name in names] for row in own] == rows
        lines = itertools.accumulate([1 + "".join(row).count("\n") for row in rows], initial=2)
        assert [row["line_no"] for row in own] == list(lines)[:-1]


def test_missing_shards_are_found_and_reported(spark, work):
    for shard in (1, 2, 4):
        write(work, f"transactions_batch_{shard}.csv", [HEADER, f"a{shard},1,2,410,c,done,t,1,2022-10-20 01:00:00"])
    found, missing = existing_shard_paths(spark, work, shards=(1, 2, 3, 4))
    assert [os.path.basename(p) for p in found] == [f"transactions_batch_{s}.csv" for s in (1, 2, 4)]
    assert missing == [3]
    assert sorted(r["shard"] for r in transaction_shard_lines(spark, found).collect()) == [1, 2, 4]


def test_kafka_options_use_scram_over_tls_from_the_earliest_offset():
    from paymart.sources.topic import kafka_options

    # Credentials below are made up for the test.
    opts = kafka_options("broker:9091", "payments", username="user", password="secret", truststore_location="/certs/ts.jks")
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="user"' in opts["kafka.sasl.jaas.config"] and opts["subscribe"] == "payments"
    assert opts["kafka.ssl.truststore.location"] == "/certs/ts.jks"
    assert int(opts["maxOffsetsPerTrigger"]) > 0
    assert kafka_options("broker:9091", "payments", max_offsets_per_trigger=50)["maxOffsetsPerTrigger"] == "50"
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9091", "payments", max_offsets_per_trigger=None)
