"""The corpus operators applied to the stored tables; each job takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import run_folder
from paymart.llm import (
    alignment,
    chat,
    clustering,
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    neighbours,
    quality,
    sentencepieces,
    sharding,
    toxicity,
    warc,
)
from paymart.llm.frames import table

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    scores = toxicity.fit(docs, table(spark, folder, "labels")).scored(docs.select("doc_id", "text"))
    predicted = (F.col("score") >= toxicity.TOXIC).cast("int")
    return scores.select("row.doc_id", "score").select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    network = quality.fit(docs, table(spark, folder, "labels"))
    scores = docs.select("doc_id", quality.held_out().alias("held_out"), quality.score(F.col("text"), network).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", language.predicted(F.col("text"), language.fit(docs)).alias("found"))
    return found.select(
        "doc_id", language.held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages: words, words hit, items found and the verdict."""
    report = decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written in random order to 16 shards, read back with their places.

    ``grown_shard`` is where a document would lie among 17 shards.
    """
    path = run_folder(spark, "shards")
    docs = table(spark, folder, "documents")
    sharding.write_shards(docs, path)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return sharding.read_shards(spark, path, docs.schema).select(
        doc_id.alias("doc_id"),
        (sharding.text_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(doc_id, sharding.SHARDS + 1).alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, with the size and digest of each payload."""
    path = run_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
    return warc.read_pages(spark, path).select(*columns)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    The model file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return sentencepieces.tokenised(table(spark, folder, "documents"), model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by runs of four words; one of each is kept."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), words=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to; the one with the least id is kept."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding after ten rounds with eight centroids, in exact integer arithmetic."""
    return clustering.cluster_report(table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its pairs are in the corpus.

    Both tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
    """
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, TOKENIZER_FILE))
    return alignment.token_alignment(table(spark, folder, "documents"), *paths)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations (``conv_id, turn, role, text``) and digest what is read back.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` the texts
    that a model learns to write.
    """
    lines: Column = F.transform(
        chat.read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    )
    learned = chat.read_learned(F.col("formatted"), F.col("loss_spans"))
    texts = chat.formatted(chat.replies(turns), distinct=True).select("conv_id", "formatted", lines.alias("lines"), learned.alias("learned"))
    return texts.select(
        "conv_id",
        F.size("lines").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
