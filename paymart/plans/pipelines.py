"""End-to-end runs that chain the jobs: the three ingestion paths, the daily cycle, late days.

Main path: topic → RAW (landing stream) → STAGING (daily RAW load) → mart.  Direct path:
topic → STAGING (direct stream) → mart.  File path: rate file and shard files → STAGING →
mart.  Each writes all its tables in the given warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.json import record_field, with_envelope
from paymart.functions.typing import text_day, utc_day
from paymart.operators.metrics import kept_payments, mart_rows, timestamp_days
from paymart.operators.raw_records import classify_for_days, read_raw
from paymart.plans import daily
from paymart.plans.compaction import compact_raw, of_days
from paymart.schemas import TARGET_CURRENCY, TRANSACTION_KIND
from paymart.sources.files import RATE_FILE, existing_shard_paths, rate_history_lines, transaction_shard_lines
from paymart.streaming import jobs
from paymart.warehouse import Warehouse, as_date, days_between


def main_path(
    wh: Warehouse, records: DataFrame, start: str, end: str, work: str, trigger: jobs.Trigger = jobs.RUN_TO_END
) -> DataFrame:
    """Land the topic in RAW, rebuild every day of the range in STAGING, then the mart.

    Messages that do not land are kept with their reason in the quarantine table ``dropped_messages``.
    """
    raw_path = wh.path("raw/messages")
    dropped = wh.quarantine_path("dropped_messages")
    jobs.run_to_end(jobs.start_dropped_audit(records, dropped, f"{work}/checkpoints/dropped", trigger))
    jobs.run_to_end(jobs.start_landing(records, raw_path, f"{work}/checkpoints/landing", trigger))
    days = days_between(start, end)
    raw = jobs.read_landed(wh.spark, raw_path, days)
    daily.load_raw_days(wh, raw, days, f"{work}/scratch")
    daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    return wh.read_days(daily.GLOBAL_METRICS, days)


def direct_path(
    wh: Warehouse, records: DataFrame, start: str, end: str, work: str, trigger: jobs.Trigger = jobs.RUN_TO_END
) -> DataFrame:
    """Load the topic straight into STAGING with the direct stream, then the mart."""
    jobs.run_to_end(jobs.start_direct_load(records, wh, f"{work}/checkpoints/direct", trigger))
    days = days_between(start, end)
    daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    return wh.read_days(daily.GLOBAL_METRICS, days)


def file_path(wh: Warehouse, rate_lines: DataFrame, tx_lines: DataFrame, start: str, end: str, work: str) -> DataFrame:
    """Merge the rate file, load every day of the range from the shards, then the mart."""
    daily.merge_rate_file(wh, rate_lines, f"{work}/scratch/rates")
    days = days_between(start, end)
    daily.load_csv_days(wh, tx_lines, days, f"{work}/scratch/csv")
    daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    return wh.read_days(daily.GLOBAL_METRICS, days)


def compacted_path(wh: Warehouse, landed: DataFrame, start: str, end: str, work: str) -> list[dt.date]:
    """Add what has landed since the last run to the compacted RAW table, then reload and refresh only the days that
    gained messages; returns those days of the range.

    A day's load reads its own split of RAW and the split without a business day, whose rejects are kept again.
    """
    table, fresh = compact_raw(landed, wh.path("raw/by_day"), f"{work}/scratch/compaction")
    if fresh.isEmpty():
        return []
    in_range = fresh.where(F.col("business_day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    days = sorted(row["business_day"] for row in in_range.select("business_day").distinct().collect())
    daily.load_raw_days(wh, of_days(table, days), days, f"{work}/scratch/raw")
    daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    return days


def load_dropped_files(wh: Warehouse, files: str, start: str, end: str, work: str) -> daily.CsvLoad:
    """Load the CSV files of a folder: merge the rate history, then replace every day of the range with the shards' payments.

    Shards that did not arrive are skipped and reported.
    """
    rates = rate_history_lines(wh.spark, f"{files}/{RATE_FILE}")
    daily.merge_rate_file(wh, rates, f"{work}/scratch/rates")
    found, _ = existing_shard_paths(wh.spark, files)
    # The load looks at the lines twice; the files are read once.
    lines = daily.materialize(transaction_shard_lines(wh.spark, found), f"{work}/scratch/shard_lines")
    return daily.load_csv_days(wh, lines, days_between(start, end), f"{work}/scratch/csv")


REPORT_DDL = "stage STRING, table_name STRING, outcome STRING, reason STRING, rows BIGINT"


def daily_cycle(
    wh: Warehouse, raw: DataFrame, rate_lines: DataFrame, tx_lines: DataFrame, day: str, work: str
) -> DataFrame:
    """One scheduled day: RAW load, rate merge, CSV payment load (which wins), mart refresh."""
    return run_daily_cycle(wh, raw, rate_lines, tx_lines, day, work)[0]


def run_daily_cycle(
    wh: Warehouse, raw: DataFrame, rate_lines: DataFrame, tx_lines: DataFrame, day: str, work: str
) -> tuple[DataFrame, DataFrame]:
    """The daily cycle and its report: rows written per stage and table, rejects per reason.

    Row counts come from the stages' reports (one number per stage and table); rejects are
    counted per reason from the stages' quarantine tables.
    """
    days = [as_date(day)]
    raw_load = daily.load_raw_days(wh, raw, days, f"{work}/scratch/raw")
    merge = daily.merge_rate_file(wh, rate_lines, f"{work}/scratch/rates")
    csv = daily.load_csv_days(wh, tx_lines, days, f"{work}/scratch/csv")
    mart = daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    loaded = [
        ("raw_to_staging", raw_load.writes[0].table, "loaded", None, raw_load.writes[0].total),
        ("raw_to_staging", raw_load.writes[1].table, "loaded", None, raw_load.writes[1].total),
        ("csv_rates_merge", "staging/currencies", "loaded", None, merge.report.counts["added"]),
        ("csv_transactions", csv.report.writes[0].table, "loaded", None, csv.report.writes[0].total),
        ("global_metrics", mart.table, "loaded", None, mart.total),
    ]
    spark = wh.spark
    report = spark.createDataFrame(loaded, REPORT_DDL)
    for stage, name, rejects in (
        ("raw_to_staging", "raw_load_rejects", daily.read_day_rejects(wh, "raw_load_rejects", days)),
        ("csv_rates_merge", "rate_file_rejects", merge.rejects),
        ("csv_transactions", "csv_transaction_rejects", csv.rejects),
    ):
        per_reason = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        report = report.unionByName(
            per_reason.select(
                F.lit(stage).alias("stage"),
                F.lit(f"quarantine/{name}").alias("table_name"),
                F.lit("rejected").alias("outcome"),
                "reason",
                "rows",
            )
        )
    return wh.read_days(daily.GLOBAL_METRICS, days), report


def late_landed_days(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Business days of the range that received landed payments on a later UTC day.

    A landed row counts when its text is strict JSON of type TRANSACTION and its record's
    ``transaction_dt`` text begins with the day.
    """
    parsed = with_envelope(raw.select("raw_json", "loaded_at"), F.col("raw_json"), strict=True)
    e = F.col("env")
    readable = e["is_json"] & (~e["has_payload"] | e["payload_is_object"])
    business = text_day(record_field(e, "transaction_dt"))
    return (
        parsed.where(readable & (e["object_type"] == F.lit(TRANSACTION_KIND)))
        .select(business.alias("day"), utc_day(F.col("loaded_at")).alias("loaded_day"))
        .where(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))) & (F.col("loaded_day") > F.col("day")))
        .select("day")
        .distinct()
    )


def refresh_late_days(wh: Warehouse, raw: DataFrame, start: str, end: str, work: str) -> list[dt.date]:
    """Rerun the RAW load and the mart for every late day of the range; returns those days.

    The late days are at most the days of the range, so only that bounded list reaches the
    driver; the loads then run once for all of them.
    """
    days: Sequence[dt.date] = sorted(row["day"] for row in late_landed_days(raw, start, end).collect())
    if not days:
        return []
    daily.load_raw_days(wh, raw, days, f"{work}/scratch/raw")
    daily.refresh_mart_days(wh, wh.transactions(), wh.currencies(), days)
    return list(days)


def late_impact(raw: DataFrame, start: str, end: str, work: str) -> DataFrame:
    """Each day's mart from all landed messages beside the one its scheduled run could build.

    That run starts at 00:00 UTC after the day; what landed later is late.  A message serves one business day only, so
    both marts of all days come from one reading of RAW.
    """
    days = days_between(start, end)
    # The id goes through the reading unchanged and takes the landing time along.
    landed = raw.withColumn("id", F.struct("id", "loaded_at"))
    read = daily.materialize(classify_for_days(read_raw(landed), days), f"{work}/read", partition_by=("part",))
    late = (utc_day(F.col("id.loaded_at")) > F.col("day").cast("date")).alias("late")
    tx, rates = (read.where(F.col("part") == part).select(f"{part}.*", late) for part in ("tx", "rate"))
    complete, scheduled = mart_rows(tx, rates), mart_rows(tx.where("NOT late"), rates.where("NOT late"))

    def per_group(df: DataFrame, day: str, currency: str, *values: Column) -> DataFrame:
        return df.select(F.struct(F.col(day).cast("date").alias("day"), F.col(currency).alias("currency")).alias("group"), *values)

    late_tx = per_group(kept_payments(tx.where("late")), "date_update", "currency_code")
    late_rates = rates.where(F.col("late") & (F.col("currency_code_with") == TARGET_CURRENCY) & F.col("currency_code").isNotNull())
    late_rates = per_group(late_rates, "date_update", "currency_code")
    before = [F.col("amount_total").alias("scheduled_amount_total"), F.col("cnt_transactions").alias("scheduled_cnt")]
    found = (
        per_group(complete, "date_update", "currency_from", "amount_total", "cnt_transactions")
        .join(per_group(scheduled, "date_update", "currency_from", *before), "group", "left")
        .join(late_tx.groupBy("group").agg(F.count(F.lit(1)).alias("late_payments")), "group", "left")
        .join(late_rates.groupBy("group").agg(F.count(F.lit(1)).alias("late_rates")), "group", "left")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return found.select(
        F.col("group.day").alias("date_update"),
        F.col("group.currency").alias("currency_from"),
        "scheduled_amount_total",
        F.col("amount_total").alias("complete_amount_total"),
        count("scheduled_cnt").alias("scheduled_cnt_transactions"),
        F.col("cnt_transactions").alias("complete_cnt_transactions"),
        count("late_payments").alias("late_payments"),
        count("late_rates").alias("late_rates"),
    )


def refresh_late_rates(
    wh: Warehouse, tx: DataFrame, rate_lines: DataFrame, start: str, end: str, work: str
) -> DataFrame | None:
    """Merge the rate file, then refresh the mart of every day of the range that gained a target rate.

    Returns the refreshed mart rows with their turnover before, or None when no day gained a rate.
    Only the gained days, at most those of the range, reach the driver.
    """
    added = daily.merge_rate_file(wh, rate_lines, f"{work}/scratch/rates").added
    gained = added.where((F.col("currency_code_with") == TARGET_CURRENCY) & timestamp_days(F.col("date_update"), start, end))
    days = sorted(row["day"] for row in gained.select(F.col("date_update").cast("date").alias("day")).distinct().collect())
    if not days:
        return None
    before = wh.read_days(daily.GLOBAL_METRICS, days).select(
        F.col("date_update").alias("day"), F.col("currency_from").alias("currency"), F.col("amount_total").alias("previous_amount_total")
    )
    before = daily.materialize(before, f"{work}/scratch/previous_mart")
    daily.refresh_mart_days(wh, tx, wh.currencies(), days)
    same_group = (F.col("date_update") == F.col("day")) & F.col("currency_from").eqNullSafe(F.col("currency"))
    return wh.read_days(daily.GLOBAL_METRICS, days).join(before, same_group, "left").drop("day", "currency")
