"""Shards, archives, chat formatting and vector search on small rows made up for these tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from paymart.llm import chat, jobs, neighbours, sharding, warc


def test_shards_hold_every_row_once_and_grow_into_the_new_one(spark, work):
    rows = [(i if i % 3 else 7, None if i % 11 == 0 else "x" * (i % 50), "own") for i in range(400)] + [(None, "y", "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    sharding.write_shards(docs, f"{work}/shards", 4, bucket_bytes=2000)
    found = sharding.read_shards(spark, f"{work}/shards", docs.schema)
    grown = sharding.shard_of(F.col("record.doc_id"), 5)
    found = found.select("record.doc_id", "record.text", "shard", "slot", grown.alias("grown")).collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in found) == sorted((i or -1, t or "") for i, t, _ in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 4) for r in found)
    sharding.write_shards(docs.limit(0), f"{work}/none", 4)
    assert sharding.read_shards(spark, f"{work}/none", docs.schema).count() == 0


def test_pages_come_back_from_their_archives(spark, work):
    # The third page imitates the framing of an archive.
    texts = ["<p>é</p>" * 9000, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb\r\n0\r\n\r\n", None, "same", "same", "same"]
    rows = [(i, f"http://host/{i}", text) for i, text in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{work}/archives", segment_bytes=1000, records_per_file=20)
    found = {row["page_id"]: row for row in warc.read_pages(spark, f"{work}/archives").collect()}
    assert len(found) == len(texts) and all(row["intact"] for row in found.values())
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        if found[i]["record_type"] == "response":
            assert bytes(found[i]["payload"]) == payload
    assert {i: row["refers_to"] for i, row in found.items() if row["record_type"] == "revisit"} == {1: 3, 4: 6, 5: 6}
    records = warc.read_records(spark, f"{work}/archives")
    assert {row["refers_to"] for row in records.collect()} - {None} <= {row["record_id"] for row in records.collect()}
    records = records.where("segment IS NULL OR segment != 5")
    # Without its fifth segment the long page is reported as incomplete.
    assert warc.reassembled(records).where("NOT complete").count() == 1


def test_the_best_branch_of_a_tree_becomes_a_conversation(spark):
    # 1 -> 2 -> 4 and 1 -> 3; messages 8 and 9 reply to each other and have no root.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 4, 2, "user", "more", 0.1)]
    rows += [(1, 3, 1, "assistant", "good <turn|> \\ </turn>", 5.0), (2, 8, 9, "user", "x", 1.0), (2, 9, 8, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double")
    row, *others = chat.formatted(messages.unionByName(messages)).select(
        "conv_id", "leaf_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).collect()
    assert not others and row["leaf_id"] == 3
    assert [tuple(turn) for turn in row["turns"]] == [("user", "q"), ("assistant", "good <turn|> \\ </turn>")]
    assert row["learned"] == "good <turn|> \\ </turn>"
    assert {(r["leaf_id"], r["rank"]) for r in chat.formatted(messages, per_tree=2).collect()} == {(3, 1), (4, 2)}


def test_conversations_are_read_back_exactly(spark):
    hostile = ["<turn>", "<\\turn|>", "</turn>\n", "\\", None, "", "<\\\\/turn>", "é\r\n<"]
    rows = [(c, t, ("user", "assistant")[t % 2], hostile[(c + t) % 8]) for c in range(8) for t in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {row["conv_id"]: row for row in jobs.conversation_digests(turns).collect()}
    for conv in range(8):
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        whole, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (found[conv]["n_turns"], found[conv]["loss_chars"]) == (len(own), len(learned))


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.RandomState(0)
    vectors = rng.randn(600, 8).astype(np.float32)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 600, 50):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-12 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 120
    assert neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_of_sparse_regions_find_their_neighbours(spark):
    rng = np.random.RandomState(1)
    vectors = rng.randn(4000, 16)
    vectors[::5] *= 2
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 4000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 400


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Turns made up for this test.
    rows = [(None, 1, "user", "q"), (None, 2, "assistant", "a"), (None, 3, "user", "more"), (5, 1, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat.formatted(chat.replies(turns)).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    texts = {row["conv_id"]: [turn["text"] for turn in row["turns"]] for row in found}
    assert len(found) == 2 and texts == {None: ["q", "a", "more"], 5: ["other"]}
