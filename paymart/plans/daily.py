"""The daily jobs and their range backfills.

* :func:`load_raw_days` — RAW to STAGING: rebuild days of payments and rates from landed text.
* :func:`merge_rate_file` and :func:`load_csv_days` — the CSV drops to STAGING.
* :func:`refresh_mart_days` — STAGING to the mart.

A job for a range of days reads its input once, writes every requested day in one pass and
clears requested days that get no rows, so its result equals running the day job for each day
in turn.  Intermediate results that feed several writes are written once to the run's scratch
folder and read back, which both avoids a second scan of the input and cuts the lineage, so a
lost executor recomputes from the scratch files instead of from the source.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.operators import csv_lines, raw_records, rates
from paymart.operators.metrics import global_metrics_for_days, in_days, mart_rows, timestamp_days
from paymart.schemas import CURRENCY_COLUMNS
from paymart.warehouse import (
    CURRENCIES,
    GLOBAL_METRICS,
    TRANSACTIONS,
    Warehouse,
    WriteReport,
    as_date,
    days_between,
)

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """What one run wrote: rows per table and day, rejects, and other counts."""

    job: str
    writes: list[WriteReport] = field(default_factory=list)
    rejects: int = 0
    counts: dict[str, int] = field(default_factory=dict)

    def log(self) -> LoadReport:
        for w in self.writes:
            log.info("%s: %s rows into %s over %d days", self.job, w.total, w.table, len(w.rows_per_day))
        log.info("%s: %d rejects; %s", self.job, self.rejects, self.counts)
        return self


def materialize(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back from there.

    The read-back has the same schema, partition columns last.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    data = [f for f in df.schema.fields if f.name not in partition_by]
    parts = [f for f in df.schema.fields if f.name in partition_by]
    return df.sparkSession.read.schema(StructType(data + parts)).parquet(path)


def write_quarantine(wh: Warehouse, name: str, rejects: DataFrame, run: str) -> int:
    """Replace the rejects of one run in a quarantine table; a rerun replaces them again."""
    path = f"{wh.quarantine_path(name)}/run={run}"
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return wh.spark.read.schema(rejects.schema).parquet(path).count()


def read_quarantine(wh: Warehouse, name: str, run: str) -> DataFrame:
    return wh.spark.read.parquet(f"{wh.quarantine_path(name)}/run={run}")


#: Part of a quarantine table for rejects that belong to no day, which every run meets again.
NO_DAY = "none"


def write_day_rejects(wh: Warehouse, name: str, rejects: DataFrame, days: Sequence[dt.date]) -> int:
    """Replace the rejects of the given days and those of no day (``day`` NULL); other days stay.

    ``rejects`` is read several times, so callers pass a materialized frame.
    """
    path = wh.quarantine_path(name)
    found = {row["day"]: row["count"] for row in rejects.groupBy("day").count().collect()}
    body = rejects.drop("day")

    def replace(part: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/day={part}")

    replace(NO_DAY, rejects.where(F.col("day").isNull()).drop("day"))
    dated = rejects.where(F.col("day").isNotNull())
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    stored = wh.spark.read.parquet(path).where(F.col("day").isin([d.isoformat() for d in days]))
    for row in stored.select("day").distinct().collect():
        if row["day"] not in found:
            replace(row["day"], body.limit(0))
    return sum(found.values())


def read_day_rejects(wh: Warehouse, name: str, days: Sequence[dt.date]) -> DataFrame:
    """Rejects of the given days and those of no day."""
    parts = [NO_DAY, *[as_date(d).isoformat() for d in days]]
    return wh.spark.read.parquet(wh.quarantine_path(name)).where(F.col("day").isin(parts)).drop("day")


# ---- RAW to STAGING ---------------------------------------------------------------------------


def load_raw_days(wh: Warehouse, raw: DataFrame, days: Sequence[dt.date], scratch: str) -> LoadReport:
    """Rebuild the given days of STAGING payments and rates from RAW.

    RAW is scanned once: the selected records of every requested day and all rejects are
    written to scratch, then each STAGING table gets one replace of the requested days.
    """
    days = sorted({as_date(d) for d in days})
    combined = raw_records.classify_for_days(raw_records.read_raw(raw), days)
    staged = materialize(combined, f"{scratch}/raw_load", partition_by=("part",))
    report = LoadReport("raw_to_staging")
    report.writes.append(wh.replace_days(TRANSACTIONS, staged.where(F.col("part") == "tx").select("tx.*"), days))
    report.writes.append(wh.replace_days(CURRENCIES, staged.where(F.col("part") == "rate").select("rate.*"), days))
    rejects = staged.where(F.col("part") == "reject").select("id", "object_type", "reason", "day")
    report.rejects = write_day_rejects(wh, "raw_load_rejects", rejects, days)
    return report.log()


# ---- CSV to STAGING ---------------------------------------------------------------------------


@dataclass
class RateMerge:
    """Outcome of a rate file merge: the added rates and the rejected lines."""

    added: DataFrame
    rejects: DataFrame
    report: LoadReport


def merge_rate_file(wh: Warehouse, rate_lines: DataFrame, scratch: str) -> RateMerge:
    """Add the first valid file rate of every key not stored yet; stored rates never change.

    A rerun adds nothing, since every key it would add is then stored.
    """
    typed = materialize(csv_lines.typed_rate_lines(rate_lines), f"{scratch}/rate_lines")
    winners = rates.first_per_key(csv_lines.valid_rate_lines(typed))
    added = materialize(rates.unseen_rates(winners, wh.currencies()), f"{scratch}/rates_added")
    report = LoadReport("csv_rates_merge")
    wh.add(CURRENCIES, added.select(*CURRENCY_COLUMNS))
    report.counts["added"] = added.count()
    rejects = csv_lines.rate_rejects(typed)
    report.rejects = write_quarantine(wh, "rate_file_rejects", rejects, "latest")
    return RateMerge(added, read_quarantine(wh, "rate_file_rejects", "latest"), report.log())


@dataclass
class CsvLoad:
    """Outcome of a CSV payment load: rejects and the per-shard report."""

    rejects: DataFrame
    shards: DataFrame
    report: LoadReport


def report_missing_shards(arrived: set[int], shards: Sequence[int] = csv_lines.EXPECTED_SHARDS) -> list[int]:
    """Expected shards that did not arrive, also logged as a warning."""
    missing = [s for s in shards if s not in arrived]
    if missing:
        log.warning("transaction shards missing: %s", missing)
    return missing


def load_csv_days(
    wh: Warehouse,
    lines: DataFrame,
    days: Sequence[dt.date],
    scratch: str,
    shards: Sequence[int] = csv_lines.EXPECTED_SHARDS,
) -> CsvLoad:
    """Replace the given days of STAGING payments with the typed lines of the shard files."""
    days = sorted({as_date(d) for d in days})
    typed = materialize(csv_lines.typed_transaction_lines(lines, days, shards), f"{scratch}/csv_lines")
    arrived = csv_lines.arrived_shards(lines, shards)
    missing = report_missing_shards(arrived, shards)
    report = LoadReport("csv_transactions")
    report.writes.append(wh.replace_days(TRANSACTIONS, csv_lines.loaded_transactions(typed), days))
    report.rejects = write_day_rejects(wh, "csv_transaction_rejects", csv_lines.transaction_rejects(typed), days)
    report.counts["missing_shards"] = len(missing)
    shard_rows = csv_lines.shard_report(arrived, typed, shards)
    return CsvLoad(read_day_rejects(wh, "csv_transaction_rejects", days), shard_rows, report.log())


# ---- STAGING to mart --------------------------------------------------------------------------


def refresh_mart_days(
    wh: Warehouse, tx: DataFrame, currencies: DataFrame, days: Sequence[dt.date], *, approx_senders: bool = False
) -> WriteReport:
    """Replace the given days of the mart; a day without kept payments is emptied."""
    days = sorted({as_date(d) for d in days})
    if not days:
        return WriteReport(GLOBAL_METRICS.name, {})
    if days == days_between(days[0], days[-1]):
        rows = global_metrics_for_days(tx, currencies, days[0], days[-1], approx_senders=approx_senders)
    else:
        wanted = [F.lit(d) for d in days]
        day_tx = tx.where(in_days(F.col("date_update"), days[0], days[-1]) & F.col("date_update").isin(*wanted))
        day_rates = currencies.where(timestamp_days(F.col("date_update"), days[0], days[-1]))
        rows = mart_rows(day_tx, day_rates, approx_senders=approx_senders)
    if len(days) > 1:
        rows = materialize(rows, wh.scratch_path("global_metrics"))
    written = wh.replace_days(GLOBAL_METRICS, rows, days)
    for day, n in written.rows_per_day.items():
        log.info("global_metrics %s: %d rows", day.isoformat(), n)
    return written
