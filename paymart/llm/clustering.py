"""Cluster vectors around centroids with exact integer arithmetic on bit planes.

The components of a vector become integers.  One bit of all 64 components, a bit plane, is packed into one 64-bit
word.  The dot product of two vectors is then a weighted sum of the set bits that their planes have in common, and
distances follow from it without any rounding: the same table always gives the same clusters, however it is split
over machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.frames import stored

SIZE = 64
CLUSTERS, ROUNDS, SEED = 8, 10, 3
#: Integer steps in a unit of a component.
SCALE = 1024
#: Components below this magnitude keep every distance within 64 bits.
LARGEST = 65_536.0


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the sign."""
    worth = np.int64(1) << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def packed(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of integer vectors of 64 components: vectors by planes."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors, each of ``left`` with each of ``right``."""
    worth = weights(left.shape[1])
    out = np.zeros((len(left), len(right)), np.int64)
    for column, vector in enumerate(right):
        for plane, weight in zip(vector, worth, strict=True):
            out[:, column] += weight * (np.bitwise_count(left & plane) @ worth)
    return out


def squares(vectors: np.ndarray) -> np.ndarray:
    """The exact squared length of each packed vector."""
    worth = weights(vectors.shape[1])
    common = (np.bitwise_count(vectors & vectors[:, [plane]]) @ worth for plane in range(len(worth)))
    return sum(weight * one for weight, one in zip(worth, common, strict=True))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each packed vector, and its squared distance; ties go to the first."""
    distance = squares(vectors)[:, None] + squares(centroids)[None, :] - 2 * dots(vectors, centroids)
    best = distance.argmin(1)
    return best, distance[np.arange(len(vectors)), best]


def sums(vectors: np.ndarray) -> np.ndarray:
    """The sum of each component over packed vectors, from the set bits in each place of each plane."""
    bits = np.unpackbits(np.ascontiguousarray(vectors).view(np.uint8).reshape(*vectors.shape, 8), axis=2, bitorder="little")
    return weights(vectors.shape[1]) @ bits.sum(0, dtype=np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector has 64 finite components below ``LARGEST`` in magnitude."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce((F.size(vector) == SIZE) & fits, F.lit(False))


def _planes(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1).view(np.uint64)


def clusters(
    vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every vector of ``vec_id, embedding`` and the final centroids.

    Returns ``vec_id, cluster, distance`` (squared, in steps of 1 / ``SCALE``).  The vectors whose id has the least
    hash with ``seed`` are the first centroids; fewer vectors than ``count`` make fewer clusters.  Every round assigns all
    vectors and moves each centroid to the mean of its own, rounded down; a centroid without vectors stays.
    Vectors that are not ``usable`` take no part; rows that repeat an id are vectors of their own.  Only the sums
    of each cluster leave the tasks.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("values"))
    extent = rows.agg(F.max(F.array_max("values")).alias("high"), F.min(F.array_min("values")).alias("low")).first()
    if extent["high"] is None:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    planes = max(extent["high"], -extent["low"] - 1, 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, SIZE)
            words = packed(values, planes).view(np.int64)
            column = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * planes, words.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["vec_id", "planes"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    table = stored(rows.mapInArrow(pack, f"vec_id {id_type}, planes array<bigint>"), "bit-planes")

    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(drawn, "vec_id", "values").limit(count).collect()
    centroids = [list(row["values"]) for row in first]
    for _ in range(rounds):
        for cluster, total, members in _totals(table, centroids, planes):
            centroids[cluster] = [one // members for one in total]
    return stored(_assigned(table, centroids, planes, id_type), "vector-clusters"), centroids


def _totals(table: DataFrame, centroids: list[list[int]], planes: int) -> list[tuple[int, list[int], int]]:
    """The sum and number of the vectors of every cluster that has any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = packed(np.array(centroids, np.int64), planes)
        total, members = np.zeros((len(marks), SIZE), np.int64), np.zeros(len(marks), np.int64)
        for batch in batches:
            vectors = _planes(batch.column(0))
            best, _ = nearest(vectors, marks)
            members += np.bincount(best, minlength=len(marks))
            for cluster in np.unique(best):
                total[cluster] += sums(vectors[best == cluster])
        used = np.flatnonzero(members)
        rows = [pa.array(used, pa.int32()), pa.array(list(total[used]), pa.list_(pa.int64())), pa.array(members[used])]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "total", "members"])

    parts = table.select("planes").mapInArrow(add, "cluster int, total array<bigint>, members bigint")
    component = [F.sum(F.col("total")[i]).alias(str(i)) for i in range(SIZE)]
    found = parts.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(*component).alias("total")).collect()
    return [(row["cluster"], row["total"], row["members"]) for row in found]


def _assigned(table: DataFrame, centroids: list[list[int]], planes: int, id_type: str) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = packed(np.array(centroids, np.int64), planes)
        for batch in batches:
            best, distance = nearest(_planes(batch.column(1)), marks)
            columns = [batch.column(0), pa.array(best, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")


def cluster_report(vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``clusters`` with the summed distances of each cluster and of all, and a digest of the centroid."""
    found, centroids = clusters(vectors, count, rounds, seed)
    inertia = {row["cluster"]: int(row["inertia"]) for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, one)).encode()).hexdigest() for one in centroids]
    of_cluster = F.array(*(F.lit(inertia.get(i, 0)).cast("bigint") for i in range(len(centroids) or 1)))
    digest = F.array(*map(F.lit, digests or [""]))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        digest[F.col("cluster")].alias("centroid_sha256"),
    )
