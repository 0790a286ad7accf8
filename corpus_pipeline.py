"""Clean a corpus for training in five stages: toxicity, quality, near copies, benchmark passages, tokens.

Every stage works on what the one before kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import decontamination, near_duplicates, quality, sentencepieces, toxicity
from paymart.llm.frames import stored, table
from paymart.llm.jobs import TOKENIZER_FILE


#: Documents that Python gets at once.  Texts can be long, and the processes of all stages share an executor's memory.
ROWS_AT_ONCE = 1000


def few_at_once(spark: SparkSession) -> None:
    """Let the session send at most ``ROWS_AT_ONCE`` rows to Python at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
        spark.conf.set(setting, str(ROWS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    few_at_once(spark)
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier good than poor."""
    few_at_once(spark)
    return quality.only_good(docs, table(spark, folder, "labels"), threshold=0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    few_at_once(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    few_at_once(spark)
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    few_at_once(spark)
    return sentencepieces.tokenised(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
