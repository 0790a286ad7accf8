"""Write web pages to WARC archives and read them back.

A page is one HTTP response in chunked transfer framing.  A response longer than a segment is continued in
further records, so no record and no file grows with a page.  Pages with equal payloads are stored once;
the others are revisit records that name the stored one.

Reading puts continued responses together again by their origin, in the order of their segment numbers,
and checks them against their total length before the chunks are decoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000
END = b"\r\n\r\n"
#: How a compressed file begins.
GZIP = b"\x1f\x8b"

PARSED = (
    "record_id string, type string, url string, refers_to string, digest string, origin string, "
    "segment int, total bigint, block binary"
)
PAGE = "payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; a body that ends early raises ``ValueError``."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size
        if len(parts[-1]) < size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk ends early")
        at += 2


def _record(block: bytes, **fields: object) -> bytes:
    lines = [b"WARC/1.1"]
    for name, value in fields.items():
        if value is not None:
            value = " ".join(str(value).split())  # a header is one line
            lines.append(f"{name.replace('_', '-')}: {value}".encode())
    lines.append(b"Content-Length: %d" % len(block))
    return b"\r\n".join(lines) + END + block


def page_records(name: str, url: str | None, payload: bytes, kept: str | None, segment: int) -> list[bytes]:
    """The records of one page, without the blank lines that end each.

    ``kept`` names the record that holds the same payload if this one is a revisit.
    """
    about = {
        "WARC_Record_ID": f"<{name}>",
        "WARC_Date": "1970-01-01T00:00:00Z",
        "WARC_Target_URI": url,
        "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}",
        "Content_Type": "application/http;msgtype=response",
    }
    if kept is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record(head + END, WARC_Type="revisit", WARC_Refers_To=f"<{kept}>", WARC_Profile=profile, **about)]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    response = head + END + chunked(payload)
    parts = [response[at : at + segment] for at in range(0, len(response), segment)]
    if len(parts) == 1:
        return [_record(response, WARC_Type="response", **about)]
    records = [_record(parts[0], WARC_Type="response", WARC_Segment_Number=1, **about)]
    for number, part in enumerate(parts[1:], 2):
        records.append(
            _record(
                part,
                WARC_Type="continuation",
                WARC_Record_ID=f"<{name}/{number}>",
                WARC_Date=about["WARC_Date"],
                WARC_Segment_Origin_ID=about["WARC_Record_ID"],
                WARC_Segment_Number=number,
                WARC_Segment_Total_Length=len(response) if number == len(parts) else None,
            )
        )
    return records


def write_archives(
    pages: DataFrame, path: str, *, segment_bytes: int = SEGMENT_BYTES, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``page_id, url, html`` as compressed WARC files under ``path``.

    Null html is an empty payload.  Of the pages with one payload, that with the largest id is stored; rows
    that repeat this id are stored too.  Only digests and ids are grouped, never payloads.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # The row number keeps the records of rows that repeat a page id apart.
    row = F.monotonically_increasing_id().alias("row")
    rows = pages.select("page_id", row, "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    kept = rows.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("kept"))
    named = rows.join(kept, "digest")

    @F.pandas_udf("array<binary>")
    def records(page: pd.Series, row: pd.Series, url: pd.Series, payload: pd.Series, kept: pd.Series) -> pd.Series:
        return pd.Series(
            [
                page_records(f"urn:page:{p}:{r}", u, bytes(b), k, segment_bytes)
                for p, r, u, b, k in zip(page, row, url, payload, kept, strict=True)
            ]
        )

    name = F.concat_ws(":", F.lit("urn:page"), F.col("kept.page_id").cast("string"), F.col("kept.row").cast("string"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("kept.page_id")), name)
    written = named.select(
        F.explode(records(F.col("page_id").cast("string"), "row", "url", "payload", other)).alias("record")
    )
    # Records end with two line breaks, which is what this writer puts between its rows.
    written.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option(
        "maxRecordsPerFile", records_per_file
    ).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, in the columns of ``PARSED``."""
    at = 0
    while at < len(data):
        end = data.index(END, at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:] if ": " in line)
        start = end + len(END)
        stop = start + int(fields["Content-Length"])
        number, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
        record_id = fields["WARC-Record-ID"].strip("<>")
        yield (
            record_id,
            fields["WARC-Type"],
            fields.get("WARC-Target-URI"),
            fields.get("WARC-Refers-To", "").strip("<>") or None,
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
            fields.get("WARC-Segment-Origin-ID", record_id).strip("<>"),
            int(number) if number else None,
            int(total) if total else None,
            data[start:stop],
        )
        at = stop + len(END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in PARSED.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                data = bytes(data)
                if data.startswith(GZIP):
                    data = gzip.decompress(data)
                frame = pd.DataFrame(list(parse_archive(data)), columns=names)
                yield frame.astype({"segment": "Int32", "total": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, PARSED)


def reassembled(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the whole block.

    Only responses in several segments are grouped.  ``complete`` is false where a segment is missing or
    the parts do not add up to the total length.
    """
    columns = ["record_id", "type", "url", "refers_to", "digest", "block"]
    whole = records.where("segment IS NULL").select(*columns, F.lit(True).alias("complete"))
    parts = records.where("segment IS NOT NULL").groupBy(F.col("origin").alias("record_id"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in columns[1:5]]
    joined = parts.agg(
        *first,
        F.max("total").alias("total"),
        F.max("segment").alias("last"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    ).withColumn("block", _joined(F.col("parts.block")))
    complete = (F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total"))
    return whole.unionByName(joined.select(*columns, F.coalesce(complete, F.lit(False)).alias("complete")))


def _joined(blocks: Column) -> Column:
    @F.pandas_udf("binary")
    def join(arrays: pd.Series) -> pd.Series:
        return arrays.map(b"".join)

    return join(blocks)


def _payload(kind: Column, block: Column, digest: Column, complete: Column) -> Column:
    @F.pandas_udf(PAGE)
    def decode(kinds: pd.Series, blocks: pd.Series, digests: pd.Series, whole: pd.Series) -> pd.DataFrame:
        rows = []
        for kind, block, digest, ok in zip(kinds, blocks, digests, whole, strict=True):
            head, _, body = bytes(block).partition(END)
            if kind == "revisit":
                size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length:"))
                rows.append((None, size, digest, True))
                continue
            try:
                payload = unchunked(body) if ok else None
            except ValueError:
                payload = None
            if payload is None:
                rows.append((None, None, digest, False))
            else:
                found = payload_digest(payload)
                rows.append((payload, len(payload), found, found == digest))
        return pd.DataFrame(rows, columns=["payload", "payload_bytes", "payload_digest", "intact"]).astype(
            {"payload_bytes": "Int64"}
        )

    return decode(kind, block, digest, complete)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives under ``path``.

    Returns ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest, intact``.
    A revisit has no payload of its own but the size and digest of the one it refers to.  ``intact`` is false
    for a response that is incomplete, badly framed or differs from its digest.
    """
    pages = reassembled(read_records(spark, path))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)", 1).try_cast("bigint")
    return pages.select(
        page("record_id").alias("page_id"),
        "url",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        _payload(F.col("type"), F.col("block"), F.col("digest"), F.col("complete")).alias("page"),
    ).select("page_id", "url", "record_type", "refers_to", "page.*")
