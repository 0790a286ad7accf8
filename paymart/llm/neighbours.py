"""Find nearest vectors with p-stable hashing that probes neighbouring buckets.

A hash table cuts a few random projections of the vectors into slots; equal slots make a bucket.  A
neighbour at a usual distance r lies in the same or the next slots with probabilities that follow from the normal
distribution.  A query visits the buckets of every table from the likeliest on until they hold its neighbours with the
wanted probability.  A query in a sparser region, whose candidates lie farther away than usual, goes on to the buckets that
its own distance asks for.  The candidates of all tables are ranked by their exact distance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.frames import stored

TABLES, PROJECTIONS = 2, 6
#: Width of a slot, in usual distances of a neighbour.
SLOT = 1.75
#: Probability with which the buckets visited in one table hold a neighbour.
SUCCESS = 0.75
#: Vectors that measure the usual distance, each against all vectors.
PROBES = 48
#: Vectors of one bucket that a task may compare at once, and vectors of a task.
SLICE, GROUP = 5_000, 20_000

#: Stands for all buckets of the first table, which hold every vector once.
EVERYWHERE = "0:"

FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class Tables:
    """The hash functions; they depend on the seed, the size of vectors and the usual distance."""

    size: int
    distance: float
    seed: int = 7

    def __post_init__(self) -> None:
        rng = np.random.RandomState(self.seed)
        self.width = SLOT * self.distance
        self.directions = rng.randn(self.size, TABLES * PROJECTIONS)
        self.shifts = rng.uniform(0, self.width, TABLES * PROJECTIONS)
        self.moves = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on each projection, in slots: vectors by tables by projections."""
        return ((vectors @ self.directions + self.shifts) / self.width).reshape(-1, TABLES, PROJECTIONS)

    def visits(self, place: np.ndarray, distance: float) -> np.ndarray | None:
        """The slots to visit in one table for neighbours at ``distance`` of ``place``, likeliest first.

        None if the neighbouring slots do not hold them with the wanted probability.
        """
        slot = np.floor(place)
        edges = (np.arange(-1, 3)[:, None] - (place - slot)) * (self.width / distance)
        below = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))))(edges)
        chances = np.diff(below, axis=0)
        success = np.prod(chances[self.moves + 1, np.arange(PROJECTIONS)], axis=1)
        order = np.argsort(-success, kind="stable")
        count = np.searchsorted(np.cumsum(success[order]), SUCCESS) + 1
        return slot + self.moves[order[:count]] if count <= len(order) else None

    def buckets(self, place: np.ndarray, distance: float) -> list[str]:
        """The buckets of all tables to visit, or ``EVERYWHERE``."""
        found = [self.visits(place[t], distance) for t in range(TABLES)]
        if any(slots is None for slots in found):
            return [EVERYWHERE]
        return sum((names(t, slots) for t, slots in enumerate(found)), [])


def names(table: int, slots: np.ndarray) -> list[str]:
    return [f"{table}:" + ",".join(map(str, row)) for row in slots.astype(int).tolist()]


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(1))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero; null is not usable."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_distance(vectors: DataFrame, count: int) -> float:
    """The distance within which three in four vectors have ``count`` others, measured on ``PROBES`` vectors."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).collect()
    probes = np.array([row["vector"] for row in rows], np.float64)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.empty(0)] * len(probes)
        for batch in batches:
            block = np.stack(batch["vector"]).astype(np.float64)
            best = [np.sort(np.concatenate([b, distances(block, p)]))[: count + 1] for b, p in zip(best, probes, strict=True)]
        yield pd.DataFrame({"probe": range(len(probes)), "found": best})

    parts = vectors.select("vector").mapInPandas(nearest, "probe int, found array<double>")
    merged = parts.groupBy("probe").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    last = merged.select(F.element_at(F.slice("found", 1, count + 1), -1).alias("last"))
    return max(float(last.agg(F.percentile("last", F.lit(0.75))).first()[0] or 0), 1e-9)


def _nearest_in_group(count: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        queries, index = rows[rows["buckets"].notna()], rows[rows["buckets"].isna()]
        out = []
        if len(queries) and len(index):
            index = index.sort_values("bucket")
            vectors, ids = np.stack(index["vector"]).astype(np.float64), index["vec_id"].to_numpy()
            buckets, starts = np.unique(index["bucket"].to_numpy(str), return_index=True)
            spans = dict(zip(buckets, zip(starts, [*starts[1:], len(ids)], strict=True), strict=True))
            spans[EVERYWHERE] = (0, [*starts, len(ids)][np.searchsorted(buckets, "1:")])
            for query, vector, visited in zip(queries["vec_id"], queries["vector"], queries["buckets"], strict=True):
                taken = np.concatenate([np.arange(*spans[b]) for b in set(visited) if b in spans] or [np.empty(0, int)])
                taken = taken[ids[taken] != query]
                score = distances(vectors[taken], np.asarray(vector, np.float64))
                best = np.lexsort((ids[taken], score))[:count]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[taken][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def _search(index: DataFrame, probes: DataFrame, sizes: DataFrame, groups: int, count: int) -> DataFrame:
    """The best ``count`` candidates of each query in every group of buckets."""
    group = F.pmod(F.xxhash64("bucket"), F.lit(groups)).alias("group")
    slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    visits = probes.where(F.col("bucket") != EVERYWHERE).join(sizes, "bucket").withColumn("slice", slices)
    visits = visits.select("vec_id", "vector", F.concat_ws("/", "bucket", "slice").alias("bucket"))
    visits = visits.groupBy("vec_id", "vector", group).agg(F.collect_list("bucket").alias("buckets"))
    every_group = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("group")
    everywhere = probes.where(F.col("bucket") == EVERYWHERE).select("vec_id", "vector", every_group, F.array("bucket").alias("buckets"))
    visits = visits.unionByName(everywhere)
    visits = visits.select("group", "vec_id", "vector", F.lit(None).cast("string").alias("bucket"), "buckets")
    members = index.select(group, "vec_id", "vector", "bucket", F.lit(None).cast("array<string>").alias("buckets"))
    return visits.unionByName(members).groupBy("group").applyInPandas(_nearest_in_group(count), FOUND)


def nearest(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id, embedding``; queries are among them and never find rows of their own id.  The score is
    the Euclidean distance; equal distances rank by id.  Vectors that are not usable, or not as long as
    most, take no part.  After a first search every query takes the distance of its last neighbour found as its own and
    visits the buckets still missing for it; where these reach beyond the neighbouring slots, or fewer than ``count``
    vectors were found, it is compared with all.
    """
    usable_rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    lengths = usable_rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable_rows = usable_rows.where(F.size("vector") == lengths["size"])
    tables = Tables(lengths["size"], usual_distance(usable_rows, count))

    @F.pandas_udf("array<string>")
    def own_buckets(batch: pd.Series) -> pd.Series:
        slots = np.floor(tables.places(np.stack(batch).astype(np.float64)))
        return pd.Series(list(zip(*(names(t, slots[:, t]) for t in range(TABLES)), strict=True))).map(list)

    @F.pandas_udf("array<string>")
    def visited_buckets(batch: pd.Series) -> pd.Series:
        places = tables.places(np.stack(batch).astype(np.float64))
        return pd.Series([tables.buckets(place, tables.distance) for place in places])

    @F.pandas_udf("array<string>")
    def missing_buckets(batch: pd.Series, reach: pd.Series) -> pd.Series:
        places, out = tables.places(np.stack(batch).astype(np.float64)), []
        for place, distance in zip(places, reach, strict=True):
            before = set(tables.buckets(place, tables.distance))
            wanted = tables.buckets(place, distance) if np.isfinite(distance) else [EVERYWHERE]
            out.append([] if EVERYWHERE in before else [bucket for bucket in wanted if bucket not in before])
        return pd.Series(out)

    placed = stored(usable_rows.select("vec_id", "vector", F.explode(own_buckets("vector")).alias("bucket")), "vector-index")
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    own_slice = F.pmod(F.xxhash64("vec_id"), F.col("slices"))
    index = placed.join(sizes, "bucket").withColumn("bucket", F.concat_ws("/", "bucket", own_slice))
    groups = TABLES * lengths["count"] // GROUP + 1
    queries = usable_rows.where(is_query)
    probes = queries.select("vec_id", "vector", F.explode(visited_buckets("vector")).alias("bucket"))
    found = stored(_search(index, probes, sizes, groups, count).distinct(), "neighbours")

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    last = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == min(count, lengths["count"] - 1))
    last = last.select(F.col("query_id").alias("vec_id"), F.col("score").alias("reach"))
    far = queries.join(last, "vec_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    far = far.where(F.col("reach") > tables.distance)
    further = far.select("vec_id", "vector", F.explode(missing_buckets("vector", "reach")).alias("bucket"))
    found = found.unionByName(_search(index, further, sizes, groups, count)).distinct()
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
