"""Readers for the CSV drops as files: the rate history and the transaction shards.

Columns bind by header name in each file, a doubled quote escapes a quote and an empty field is
the empty text, so every value reaches the typing rules exactly as written.  The readers give
the same line tables that the loaders take: shard and line number, then the text columns.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paymart.functions.json import with_parsed
from paymart.operators.csv_lines import EXPECTED_SHARDS
from paymart.schemas import RATE_FIELDS, TRANSACTION_FIELDS

log = logging.getLogger(__name__)

SHARD_FILE = "transactions_batch_{shard}.csv"
RATE_FILE = "currencies_history.csv"


def _numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of some files with their number, and the quotes that stand before each.

    Returns ``file, line_no, line, quotes`` (odd where a value is open after the line) and ``before`` (odd lines
    earlier in the file).  The files stay splittable: lines of a split arrive in file order within one task, so
    their place follows from the scan's row id, and one row for each split carries what earlier splits hold.
    """
    low_bits = (1 << 33) - 1
    text = spark.read.option("lineSep", "\n").text(list(paths))
    line = F.col("value")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits)).alias("row"),
        line.alias("line"),
        ((F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2).alias("quotes"),
    )
    splits = lines.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row").alias("first"), F.sum("quotes").alias("odd")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    splits = splits.select(
        "file",
        "block",
        "first",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("odd_before"),
        (F.sum("odd").over(whole) > 0).alias("broken"),
    )
    found = lines.join(splits, ["file", "block"])
    number = (F.col("lines_before") + F.col("row") - F.col("first") + 1).cast("bigint").alias("line_no")
    # Only files with a line break inside a value need their lines in order.
    plain = found.where("NOT broken").select("file", number, "line", "quotes", F.lit(0).cast("bigint").alias("before"))
    along = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("odd_before") + F.coalesce(F.sum("quotes").over(along), F.lit(0))
    return plain.unionByName(found.where("broken").select("file", number, "line", "quotes", before.alias("before")))


def csv_records(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The records of CSV files, one for each path, as ``file, line_no`` and the wanted ``columns`` as text.

    Columns bind by the header of their own file; one that a file lacks is empty.  Values keep commas, doubled
    quotes, line breaks and spaces as written.  ``line_no`` is the line on which a record begins; the header is line 1.
    Empty lines are no records.  A quote that is never closed makes one record of the rest of its file.
    """
    lines = _numbered_lines(spark, paths)
    inside = F.col("before") % 2 == 1
    whole = lines.where(~inside & (F.col("quotes") == 0)).select("file", "line_no", F.col("line").alias("record"))
    # Odd lines open and close values in turn, so half their number tells which record a line belongs to.
    parts = lines.where(inside | (F.col("quotes") == 1)).groupBy("file", F.floor(F.col("before") / 2).alias("value"))
    joined = parts.agg(F.min("line_no").alias("line_no"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    records = whole.unionByName(joined.select("file", "line_no", F.array_join("parts.line", "\n").alias("record")))
    records = records.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record != ''")
    names = dict(filter(None, (_header(spark, path) for path in paths)))
    width = max(map(len, names.values()), default=1)
    options = {"quote": '"', "escape": '"', "emptyValue": "", "lineSep": "\n", "multiLine": "true", "maxCharsPerColumn": "-1"}
    fields = F.from_csv("record", ", ".join(f"c{i} STRING" for i in range(width)), options)
    read = with_parsed(records.where("line_no > 1"), fields, "fields")

    def value(name: str) -> Column:
        own = F.lit(None)
        for file, header in names.items():
            if name in header:
                own = F.when(F.col("file") == file, F.col("fields")[f"c{header.index(name)}"]).otherwise(own)
        return F.coalesce(own, F.lit("")).alias(name)

    return read.select("file", "line_no", *map(value, columns))


def _header(spark: SparkSession, path: str) -> tuple[str, list[str]] | None:
    """The address of a file and the column names in its first line, or None if it is empty."""
    first = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", "value").head()
    return first and (first[0], next(csv.reader([first[1].removeprefix("\ufeff").rstrip("\r")]), []))


def existing_shard_paths(
    spark: SparkSession, folder: str, shards: Sequence[int] = EXPECTED_SHARDS
) -> tuple[list[str], list[int]]:
    """Paths of the expected shard files that exist in ``folder``, and the missing shard numbers.

    Existence is checked by resolving each path with the reader, which lists the file but reads
    nothing; a missing shard is reported, not fatal.
    """
    found, missing = [], []
    for shard in shards:
        path = f"{folder.rstrip('/')}/{SHARD_FILE.format(shard=shard)}"
        try:
            spark.read.text(path).schema
        except AnalysisException:
            missing.append(shard)
        else:
            found.append(path)
    if missing:
        log.warning("transaction shard files missing: %s", missing)
    return found, missing


def rate_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the rate history file."""
    return csv_records(spark, [path], RATE_FIELDS).drop("file")


def transaction_shard_lines(
    spark: SparkSession, existing_paths: Sequence[str], shards: Sequence[int] = EXPECTED_SHARDS
) -> DataFrame:
    """Lines of the shard files that exist, each tagged with its shard number.

    Callers list the files that arrived; missing shards are reported by the load's shard report.
    """
    if not existing_paths:
        return spark.createDataFrame([], "shard INT, line_no BIGINT, " + ", ".join(f"{n} STRING" for n in TRANSACTION_FIELDS))
    shard = F.regexp_extract("file", r"transactions_batch_(\d+)\.csv$", 1).cast("int").alias("shard")
    lines = csv_records(spark, existing_paths, TRANSACTION_FIELDS)
    return lines.select(shard, "line_no", *TRANSACTION_FIELDS).where(F.col("shard").isin(*shards))
