"""Exact copies and clusters compared with plain Python, on small rows made up for these tests."""

import hashlib
import math
import random
import re

import pytest

from paymart.llm import clustering, exact_duplicates


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 40])
def test_exact_copies_equal_a_dictionary_of_all_texts(spark, bucket_bytes):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\t", "a b", "a  b", " a b", "a b", "a\x1cb", "x" * 50_000, "x" * 50_000]
    texts += [rng.choice(["same text\n", "same  text ", "other", f"own {i}"]) for i in range(300)]
    rows = [(i * 7 % 311, text, "own", "own") for i, text in enumerate(texts)] + [(None, "other", "", ""), (None, None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash string, record string").repartition(5)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = {}
    for text, ids in groups.items():
        least = min(i for i in ids if i is not None)
        for doc_id in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            want[doc_id, digest] = (least, len(ids), doc_id == least)
    found = exact_duplicates.exact_duplicates(docs, bucket_bytes).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"], r["kept"]) for r in found} == want
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_of_rows_that_repeat_an_id_one_stays(spark):
    rows = [(4, "a b"), (4, "a  b"), (None, "c"), (None, "c"), (4, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [row["doc_id"] for row in exact_duplicates.exact_duplicates(docs).where("kept").collect()]
    assert sorted(kept, key=str) == [4, 4, None]
    assert exact_duplicates.without_exact_duplicates(docs).count() == 3
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def clusters_by_hand(vectors, count, rounds):
    values = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    drawn = sorted(values, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:count]
    centroids = [values[i] for i in drawn]

    def best(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in values.values():
            members[best(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(members, centroids, strict=True)]
    return {i: best(v)[::-1] for i, v in values.items()}, centroids


def test_clusters_equal_plain_integer_arithmetic(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(i % 3, 1) for _ in range(64)] for i in range(150)}
    vectors |= {i: vectors[0] for i in range(150, 170)} | {170: [1000.5] * 64, 171: [0.0] * 64}
    odd = [(900, None), (901, [1.0] * 63), (902, [1.0] * 63 + [None]), (903, [float("inf")] * 64), (904, [float("nan")] * 64)]
    rows = [(i, v, 1) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int").repartition(4)
    want, centroids = clusters_by_hand(vectors, 8, 10)
    found = clustering.cluster_report(table).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == want
    total = sum(distance for _, distance in want.values())
    for row in found:
        own = sum(distance for cluster, distance in want.values() if cluster == row["cluster"])
        digest = hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()
        assert (row["cluster_inertia"], row["inertia"], row["centroid_sha256"]) == (own, total, digest)
    few = clustering.cluster_report(table.where("vec_id < 3")).collect()
    assert len(few) == 3 and {row["distance"] for row in few} == {0}
    assert clustering.cluster_report(table.where("vec_id >= 900")).count() == 0
