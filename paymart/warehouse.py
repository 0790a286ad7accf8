"""The warehouse: RAW, STAGING, mart and quarantine tables as partitioned Parquet under one root.

Layout (the partition columns are layout only and never appear in results):

* ``staging/transactions`` partitioned by ``date_update`` then ``load_id``;
* ``staging/currencies`` partitioned by ``rate_date`` (the calendar day of ``date_update``)
  then ``load_id``;
* ``dwh/global_metrics`` partitioned by ``date_update``;
* ``raw/messages`` partitioned by ``object_type``;
* ``quarantine/<name>`` partitioned by the load that produced the rejects.

Daily loaders write ``load_id = 'batch'``; the direct stream writes one ``load_id`` per
micro-batch, so replaying an epoch overwrites its own rows instead of adding copies.  Replacing a
day overwrites the day's whole partition, every ``load_id`` included, so a rerun is idempotent
and a day whose new input is empty ends up empty.  One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import (
    CURRENCIES_DDL,
    CURRENCY_COLUMNS,
    GLOBAL_METRICS_COLUMNS,
    GLOBAL_METRICS_DDL,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_DDL,
)

BATCH_LOAD = "batch"
#: Buckets of a day in a bucketed table.
BUCKETS = 16
STREAM_REJECTS_DDL = "topic STRING, partition INT, offset BIGINT, object_type STRING, reason STRING, load_id STRING"


@dataclass(frozen=True)
class TableLayout:
    """Where a table lives and how it is split, spread and sorted."""

    name: str
    ddl: str
    columns: tuple[str, ...]
    day_column: str
    split_by_load: bool
    hash_keys: tuple[str, ...]
    sort_keys: tuple[str, ...]

    @property
    def partitions(self) -> tuple[str, ...]:
        return (self.day_column, "load_id") if self.split_by_load else (self.day_column,)


TRANSACTIONS = TableLayout(
    name="staging/transactions",
    ddl=TRANSACTIONS_DDL,
    columns=TRANSACTION_COLUMNS,
    day_column="date_update",
    split_by_load=True,
    hash_keys=("operation_id", "date_update"),
    sort_keys=("date_update", "operation_id"),
)
CURRENCIES = TableLayout(
    name="staging/currencies",
    ddl=CURRENCIES_DDL,
    columns=CURRENCY_COLUMNS,
    day_column="rate_date",
    split_by_load=True,
    hash_keys=("date_update", "currency_code", "currency_code_with"),
    sort_keys=("date_update", "currency_code"),
)
GLOBAL_METRICS = TableLayout(
    name="dwh/global_metrics",
    ddl=GLOBAL_METRICS_DDL,
    columns=GLOBAL_METRICS_COLUMNS,
    day_column="date_update",
    split_by_load=False,
    hash_keys=("date_update", "currency_from"),
    sort_keys=("date_update", "currency_from"),
)


def _stored_ddl(layout: TableLayout) -> str:
    ddl = layout.ddl
    if layout.day_column not in layout.columns:
        ddl += f", {layout.day_column} DATE"
    if layout.split_by_load:
        ddl += ", load_id STRING"
    return ddl


def _with_layout_columns(df: DataFrame, layout: TableLayout, load_id: str) -> DataFrame:
    out = df.select(*layout.columns)
    if layout.day_column not in layout.columns:
        out = out.withColumn(layout.day_column, F.col("date_update").cast("date"))
    if layout.split_by_load:
        out = out.withColumn("load_id", F.lit(load_id))
    return out


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def days_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every calendar day of an inclusive range."""
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass
class WriteReport:
    """Rows written per replaced day."""

    table: str
    rows_per_day: dict[dt.date, int]

    @property
    def total(self) -> int:
        return sum(self.rows_per_day.values())


class Warehouse:
    """Tables of one deployment, under a root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layout_or_name: TableLayout | str) -> str:
        name = layout_or_name if isinstance(layout_or_name, str) else layout_or_name.name
        return f"{self.root}/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def scratch_path(self, name: str) -> str:
        """A new folder for intermediate results of one run."""
        return f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:12]}"

    # ---- creation -------------------------------------------------------------------------

    def create_tables(self, layouts: Sequence[TableLayout] | None = None) -> Warehouse:
        """Create the typed tables and the stream quarantine empty, dropping any rows they held."""
        for layout in layouts if layouts is not None else (TRANSACTIONS, CURRENCIES, GLOBAL_METRICS):
            empty = self.spark.createDataFrame([], _stored_ddl(layout))
            _static(empty.write).partitionBy(*layout.partitions).parquet(self.path(layout))
        rejects = self.spark.createDataFrame([], STREAM_REJECTS_DDL)
        _static(rejects.write).partitionBy("load_id").parquet(self.quarantine_path("stream_rejects"))
        return self

    def import_table(self, layout: TableLayout, df: DataFrame, load_id: str = BATCH_LOAD) -> None:
        """Replace a typed table with the given rows, written in the table's clustered layout."""
        writer = write_clustered(_with_layout_columns(df, layout, load_id), layout)
        writer.option("partitionOverwriteMode", "static").parquet(self.path(layout))

    def save_bucketed(self, layout: TableLayout, df: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
        """Save rows as the catalog table ``table``, split by day and, within a day, into buckets by the first hash key.

        Equal keys lie in the same bucket of every day, and files are sorted by them, so jobs that group or join on
        the key read the table without a shuffle.  A file holds one bucket of one day.  A key that most rows share, such
        as NULL, fills one bucket; use ``import_table`` for tables where that matters more than later shuffles.
        """
        key = layout.hash_keys[0]
        rows = df.select(*layout.columns).repartition(buckets, key).sortWithinPartitions(layout.day_column, key)
        writer = rows.write.partitionBy(layout.day_column).bucketBy(buckets, key).sortBy(key)
        writer.option("path", self.path(f"{layout.name}_by_{key}")).saveAsTable(table)
        return self.spark.table(table).select(*layout.columns)

    # ---- reading --------------------------------------------------------------------------

    def read(self, layout: TableLayout) -> DataFrame:
        stored = self.spark.read.schema(_stored_ddl(layout)).parquet(self.path(layout))
        return stored.select(*layout.columns)

    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    def currencies(self) -> DataFrame:
        return self.read(CURRENCIES)

    def global_metrics(self) -> DataFrame:
        return self.read(GLOBAL_METRICS)

    def read_days(self, layout: TableLayout, days: Iterable[dt.date]) -> DataFrame:
        """Rows of the given days only; the day filter prunes partitions."""
        stored = self.spark.read.schema(_stored_ddl(layout)).parquet(self.path(layout))
        wanted = [F.lit(d) for d in days]
        return stored.where(F.col(layout.day_column).isin(*wanted)).select(*layout.columns)

    # ---- writing --------------------------------------------------------------------------

    def replace_days(
        self,
        layout: TableLayout,
        df: DataFrame,
        days: Sequence[dt.date],
        load_id: str = BATCH_LOAD,
    ) -> WriteReport:
        """Make the given days of a table hold exactly ``df``'s rows of those days.

        Rows of other days in ``df`` are not written; other days of the table are untouched.
        One day is a static overwrite of its partition.  Several days are written by one
        dynamic-overwrite job, except days that get no rows or hold rows of other loads: each of
        those is overwritten whole.  For several days ``df`` is evaluated twice (once
        to count rows per day), so callers pass a materialized or small frame.
        """
        days = sorted({as_date(d) for d in days})
        if not days:
            return WriteReport(layout.name, {})
        stored = _with_layout_columns(df, layout, load_id)
        day_col = F.col(layout.day_column)
        stored = stored.where(day_col.isin(*[F.lit(d) for d in days]))
        if len(days) == 1:
            self._overwrite_day(layout, stored, days[0])
            return WriteReport(layout.name, self.rows_per_day(layout, days))
        found = {row[0]: int(row[1]) for row in stored.groupBy(layout.day_column).count().collect()}
        rows = {d: found.get(d, 0) for d in days}
        mixed = self._days_of_other_loads(layout, days, load_id) if layout.split_by_load else set()
        whole = [d for d in days if d in mixed or not rows[d]]
        rest = [F.lit(d) for d in days if d not in whole]
        if rest:
            writer = write_clustered(stored.where(day_col.isin(*rest)), layout)
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(layout))
        for day in whole:
            self._overwrite_day(layout, stored.where(day_col == F.lit(day)), day)
        return WriteReport(layout.name, rows)

    def rows_per_day(self, layout: TableLayout, days: Sequence[dt.date]) -> dict[dt.date, int]:
        """Rows stored in each of the given days; reads only those partitions' row counts."""
        stored = self.spark.read.schema(_stored_ddl(layout)).parquet(self.path(layout))
        counts = (
            stored.where(F.col(layout.day_column).isin(*[F.lit(d) for d in days]))
            .groupBy(layout.day_column)
            .count()
            .collect()
        )
        found = {row[0]: int(row[1]) for row in counts}
        return {d: found.get(d, 0) for d in days}

    def _overwrite_day(self, layout: TableLayout, df: DataFrame, day: dt.date) -> None:
        part = f"{self.path(layout)}/{layout.day_column}={day.isoformat()}"
        body = df.drop(layout.day_column)
        if layout.split_by_load:
            body = body.hint("rebalance", "load_id", *[k for k in layout.hash_keys if k in body.columns])
            sorted_body = body.sortWithinPartitions(*[k for k in layout.sort_keys if k in body.columns])
            _static(sorted_body.write).partitionBy("load_id").parquet(part)
        else:
            sorted_body = body.coalesce(1).sortWithinPartitions(*[k for k in layout.sort_keys if k in body.columns])
            _static(sorted_body.write).parquet(part)

    def _days_of_other_loads(self, layout: TableLayout, days: Sequence[dt.date], load_id: str) -> set[dt.date]:
        stored = self.spark.read.schema(_stored_ddl(layout)).parquet(self.path(layout))
        wanted = F.col(layout.day_column).isin(*[F.lit(d) for d in days])
        found = stored.where(wanted & (F.col("load_id") != F.lit(load_id))).select(layout.day_column).distinct()
        return {row[0] for row in found.collect()}

    def add(self, layout: TableLayout, df: DataFrame, load_id: str = BATCH_LOAD) -> None:
        """Add rows to a table next to the rows it holds; nothing stored is rewritten."""
        write_clustered(_with_layout_columns(df, layout, load_id), layout).mode("append").parquet(self.path(layout))

    def compact_days(self, layout: TableLayout, days: Sequence[dt.date], load_id: str = "compacted") -> WriteReport:
        """Rewrite the given days as one load each, merging the small files of many appends.

        The days' rows are first copied aside (a table cannot be overwritten while it is read) and
        the days recorded; then each day is replaced by its copy and the record cleared.  A run
        after an interrupted one finishes that first, so no row is lost or doubled; repeat an
        interrupted run before anything else writes to its days.  Run it for days the stream no
        longer writes to, as any later epoch would add a new load next to it.
        """
        days = sorted({as_date(d) for d in days})
        copy = f"{self.root}/_compaction/{layout.name}"
        self._finish_compaction(layout, copy, load_id)
        _static(self.read_days(layout, days).write).parquet(f"{copy}/rows")
        recorded = self.spark.createDataFrame([(d,) for d in days], "day DATE").coalesce(1)
        _static(recorded.write).parquet(f"{copy}/days")
        return self._finish_compaction(layout, copy, load_id)

    def _finish_compaction(self, layout: TableLayout, copy: str, load_id: str) -> WriteReport:
        """Replace the recorded days by their copy, if there are any."""
        none = self.spark.createDataFrame([], "day DATE")
        none.write.mode("ignore").parquet(f"{copy}/days")
        days = [row["day"] for row in self.spark.read.schema(none.schema).parquet(f"{copy}/days").collect()]
        if not days:
            return WriteReport(layout.name, {})
        rows = self.spark.read.schema(self.read(layout).schema).parquet(f"{copy}/rows")
        report = self.replace_days(layout, rows, days, load_id)
        _static(none.write).parquet(f"{copy}/days")
        return report

    def append(self, layout: TableLayout, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as load ``load_id``; writing the same load again replaces it, adding nothing."""
        writer = write_clustered(_with_layout_columns(df, layout, load_id), layout)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(layout))


def _static(writer):
    """An overwriting writer that replaces everything under its path, whatever the session's mode."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def write_clustered(df: DataFrame, layout: TableLayout):
    """A writer that splits by the table's partitions, spreads by its hash keys and sorts files.

    Rows are rebalanced on the layout's hash keys: equal keys meet in one task, adaptive
    execution splits a task whose key is hot (for instance many NULL operation ids) and merges
    small ones, so file sizes stay even.  Each file is sorted for range reads.
    """
    spread = df.hint("rebalance", *layout.hash_keys) if layout.hash_keys else df
    return spread.sortWithinPartitions(*layout.partitions, *layout.sort_keys).write.mode(
        "overwrite"
    ).partitionBy(*layout.partitions)


# Rewriting a table in its layout changes no row: the rewritten payments equal the stored ones.
CLUSTERED_TRANSACTIONS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, date_update
FROM staging_transactions
"""
