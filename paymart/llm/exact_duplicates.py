"""Find documents with equal texts by Grace hashing.

Texts are equal if they are identical after every run of white space has become one space.

1. Each task keeps one record for every different text of a batch, with the number of its copies.  A text that
   fills a third of the corpus so leaves a task as a handful of records.
2. The records are dealt into buckets by a hash of the text.  Buckets that are too large are divided again, by another
   hash, until each fits into memory; only their sizes are looked at for this, so a text moves once.
3. One task reads a bucket into a hash table that compares whole texts.  Python's ``dict`` is such a table: it is openly
   addressed, and equal hashes alone never make two keys equal.

Documents find their group through the record of their batch, not through the text or its hash, so no join has a
key with more rows than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm.frames import stored

#: Different texts that a bucket holds, in bytes.  A single longer text is a bucket of its own.
BUCKET_BYTES = 8 << 20

_SPACE = frozenset(b" \t\n\v\f\r")


def plain(text: bytes | None) -> bytes:
    """A text with every run of ASCII white space as one space; null is empty."""
    if not text:
        return b""
    words = b" ".join(text.split())
    if not words:
        return b" "
    return b" " * (text[0] in _SPACE) + words + b" " * (text[-1] in _SPACE)


def plain_text(text: Column) -> Column:
    """The same as a column expression."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _in_order(doc_id: object, row: int) -> tuple:
    """Ids in rising order, null last; rows that share an id by their place in the corpus."""
    return doc_id is None, doc_id if doc_id is not None else 0, row


def records(docs: DataFrame) -> DataFrame:
    """One row per document; the first of each text in a batch also holds the text and what is known of its copies.

    ``record`` is the ``row`` of that first document.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"row bigint, doc_id {id_type}, record bigint, text binary, hash bigint, size bigint, "
        f"least_id {id_type}, least_row bigint, copies bigint"
    )
    arrow = to_arrow_schema(schema)

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            known = []
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = plain(text)
                own = found.get(text)
                if own is None:
                    own = found[text] = [row, doc_id, row, 0]
                elif _in_order(doc_id, row) < _in_order(own[1], own[2]):
                    own[1:3] = doc_id, row
                own[3] += 1
                known.append((row, doc_id, own))
            texts = {own[0]: text for text, own in found.items()}
            out = []
            for row, doc_id, own in known:
                text = texts.get(row)
                if text is None:
                    out.append((row, doc_id, own[0], *[None] * 6))
                else:
                    out.append((row, doc_id, row, text, xxhash.xxh3_64_intdigest(text) >> 1, len(text), *own[1:]))
            yield _batch(out, arrow)

    return rows.mapInArrow(summed_up, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def in_buckets(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``texts`` (with ``hash`` and ``size``) and the ``bucket`` of each; equal hashes share a bucket.

    A bucket with over twice ``bucket_bytes`` of different texts is divided by a new hash, as often as it takes.
    """
    total = texts.agg(F.sum("size")).first()[0] or 0
    placed, level = texts.withColumn("bucket", F.pmod("hash", F.lit(total // bucket_bytes + 1))), 1
    while True:
        different = placed.groupBy("bucket", "hash").agg(F.max("size").alias("size"))
        sizes = different.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("texts"))
        large = sizes.where((F.col("bytes") > 2 * bucket_bytes) & (F.col("texts") > 1))
        if large.isEmpty():
            return placed
        large = large.select("bucket", F.ceil(F.col("bytes") / bucket_bytes).alias("parts"))
        part = F.pmod(F.xxhash64("hash", F.lit(level)), F.col("parts"))
        divided = F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", part))
        placed = placed.join(large, "bucket", "left").withColumn("bucket", divided).drop("parts")
        level += 1


def groups(placed: DataFrame) -> DataFrame:
    """For every record the document that stays, the size of the group and the SHA-256 of its text."""
    id_type = placed.schema["least_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"record bigint, keep_id {id_type}, keep_row bigint, group_size bigint, text_sha256 string"
    )
    arrow = to_arrow_schema(schema)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        members: list[tuple[int, list]] = []

        def finished() -> pa.RecordBatch:
            out = [(record, *own) for record, own in members]
            return _batch(out, arrow)

        current = None
        for batch in batches:
            for bucket, record, text, doc_id, row, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != current:
                    if members:
                        yield finished()
                    current, table, members = bucket, {}, []
                own = table.get(text)
                if own is None:
                    own = table[text] = [doc_id, row, 0, hashlib.sha256(text).hexdigest()]
                elif _in_order(doc_id, row) < _in_order(own[0], own[1]):
                    own[:2] = doc_id, row
                own[2] += copies
                members.append((record, own))
        if members:
            yield finished()

    columns = ("bucket", "record", "text", "least_id", "least_row", "copies")
    return placed.select(*columns).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compared, schema)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the least ``doc_id`` stays; an id counts before null, and of rows that repeat an
    id one stays.  Null and empty texts are equal to each other.
    """
    rows = stored(records(docs), "exact-copies")
    found = groups(in_buckets(rows.where("text IS NOT NULL"), bucket_bytes))
    return rows.select("doc_id", "row", "record").join(found, "record").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, with its own columns."""
    digest = F.sha2(plain_text(docs["text"]).cast("binary"), 256)
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), digest.alias("digest"))
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    found = rows.join(kept, same, "left_semi").withColumn("doc_id", F.col("row.doc_id"))
    return found.dropDuplicates(["doc_id", "digest"]).select("row.*")
