"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then depend on shared files only, so a lost executor costs its running tasks and
    not the steps before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a document belongs to: crc32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, *, folds: int, held_out: int, per_class: int
) -> DataFrame:
    """At most ``per_class`` training documents for each value 0 and 1 of ``label``.

    Returns ``doc_id, text, label, weight``.  Documents of the fold ``held_out`` are never
    taken.  Which others are taken depends on a hash of their id alone.  ``weight`` is the number
    of labelled documents that a row stands for.  Ids with contradictory labels are left out; of
    several texts under one id the first in order is used.  Only the ids are ranked, so the
    texts of documents that are not taken are never shuffled.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .drop("other")
    )
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    taken = None
    for value, size in sizes.items():
        part = (
            known.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
            .withColumn("weight", F.lit(size / min(size, per_class)))
        )
        taken = part if taken is None else taken.unionByName(part)
    if taken is None:
        taken = known.withColumn("weight", F.lit(1.0))
    # The ids are at most 2 * per_class, whatever the size of the corpus.
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(taken), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )
