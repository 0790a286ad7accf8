"""Shuffle a corpus into shards for training, with a two-pass external shuffle.

The first pass scatters the records into buckets that fit into memory; a seeded hash chooses the
bucket.  The second pass puts each bucket into random order (Fisher-Yates) and appends it to its shard.
Buckets never span shards, so the shards are files in random order of which no task ever
held more than a bucket.

A record's shard is the one whose hash with the record's id is highest.  It depends only on the id and
the number of shards, and with one shard more, records move only into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARDS = 16
#: Text that one bucket holds on average; a task holds a few buckets at a time.
BUCKET_BYTES = 8 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to ``shards - 1`` whose hash with ``doc_id`` is highest."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    draws = [F.struct(F.xxhash64(F.lit(seed + i), text).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write all rows of ``docs`` under ``path``, one folder for each shard.

    The files hold the column ``record`` (the row), its ``bucket`` and its ``place`` there.  Rows
    that repeat an id share its shard but are spread over the buckets of the shard, so a frequent id
    fills no bucket.  Null ids are one id; null texts are kept.
    """
    total = docs.agg(F.sum(text_bytes(F.col("text")) + 64)).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    record = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    scatter = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(per_shard))
    scattered = docs.select(
        record.alias("record"), shard_of(F.col("doc_id"), shards, seed).alias("shard"), scatter.alias("bucket")
    )
    shuffled = scattered.groupBy("shard", "bucket").agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
    shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record")).write.partitionBy(
        "shard"
    ).option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records written by ``write_shards`` from rows of ``schema``, with their ``shard`` and ``slot`` in it.

    Slots count from 0 without gaps, bucket after bucket.  Only the counts of the buckets are
    summed up, never the records.
    """
    columns = StructType().add("record", schema).add("bucket", "long").add("place", "integer").add("shard", "integer")
    rows = spark.read.schema(columns).parquet(path)
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return rows.join(starts, ["shard", "bucket"]).select("record", "shard", (F.col("start") + F.col("place")).alias("slot"))
