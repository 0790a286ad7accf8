"""Runnable jobs over a folder of stored tables, one function per job.

Each function takes a session and the folder holding the tables (``<folder>/<name>.parquet``:
``topic_messages``, ``raw_landing``, ``staging_transactions``, ``staging_currencies``,
``transaction_batches_csv``, ``currency_history_csv``), runs the job in a fresh warehouse under
the session's shared folder and returns the job's result as a DataFrame read back from the
tables it wrote.  Loads that replace days write only those days and return them next to the stored
rows of other days; jobs that need stored rates start from a copy of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import run_folder
from paymart.functions.typing import utc_day
from paymart.operators import audits, csv_lines, payments, rates, valuation
from paymart.operators import status_paths as paths
from paymart.operators.compare import mart_difference, multiset_difference
from paymart.operators.metrics import global_metrics_for_days, rate_usage
from paymart.operators.raw_records import read_raw, validate_history
from paymart.plans import daily, pipelines
from paymart.plans.compaction import compact_raw
from paymart.schemas import CURRENCY_COLUMNS, CURRENCY_KIND, TRANSACTION_COLUMNS, TRANSACTION_KIND
from paymart.sources import tables
from paymart.sources.topic import stored_stream
from paymart.streaming import jobs
from paymart.warehouse import CURRENCIES, GLOBAL_METRICS, TRANSACTIONS, Warehouse, as_date, days_between

DAY = "2022-10-20"
RANGE = ("2022-10-01", "2022-10-31")
#: Topic files that one micro-batch takes; a drained stream takes all files in several batches.
FILES_PER_BATCH = 500
#: Setting for how many progress reports a stream keeps; a report over all batches needs every one.
KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"


def _given(spark: SparkSession, folder: str, name: str) -> DataFrame:
    readers = {
        "staging_transactions": tables.staging_transactions,
        "staging_currencies": tables.staging_currencies,
        "raw_landing": tables.raw_landing,
        "topic_messages": tables.topic_messages,
        "transaction_batches_csv": tables.transaction_lines,
        "currency_history_csv": tables.rate_lines,
    }
    return readers[name](spark, tables.table_path(folder, name))


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic from its first record; a file or a folder of part files.

    The pattern in the path makes the stream accept either.
    """
    path = tables.table_path(folder, "topic_messages")
    return stored_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=FILES_PER_BATCH)


class _Run:
    """A warehouse in a fresh folder, optionally seeded with the stored STAGING tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.work = run_folder(spark, job)
        self.wh = Warehouse(spark, f"{self.work}/warehouse")

    def seeded(self, spark: SparkSession, folder: str, *, tx: bool = True, rates_: bool = True) -> _Run:
        empty = [layout for layout, given in ((TRANSACTIONS, tx), (CURRENCIES, rates_)) if not given]
        self.wh.create_tables([*empty, GLOBAL_METRICS])
        if tx:
            self.wh.import_table(TRANSACTIONS, _given(spark, folder, "staging_transactions"))
        if rates_:
            self.wh.import_table(CURRENCIES, _given(spark, folder, "staging_currencies"))
        return self

    def empty(self) -> _Run:
        self.wh.create_tables()
        return self

    @property
    def scratch(self) -> str:
        return f"{self.work}/scratch"


def _other_days(stored: DataFrame, days) -> DataFrame:
    """Stored rows of the days that a load leaves as they are."""
    return stored.where(~F.coalesce(F.col("date_update").cast("date").isin([F.lit(d) for d in days]), F.lit(False)))


# ---- mart -------------------------------------------------------------------------------------


def global_metrics_day(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Rebuild one day of the mart from the stored STAGING tables."""
    run = _Run(spark, "global_metrics_day")
    daily.refresh_mart_days(
        run.wh, _given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"), [as_date(day)]
    )
    return run.wh.read_days(GLOBAL_METRICS, [as_date(day)])


def global_metrics_backfill(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Rebuild every day of a range of the mart in one job."""
    run = _Run(spark, "global_metrics_backfill")
    days = days_between(start, end)
    daily.refresh_mart_days(
        run.wh, _given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"), days
    )
    return run.wh.read_days(GLOBAL_METRICS, days)


def global_metrics_approx(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """The mart over a range with the distinct-sender count estimated by a sketch."""
    return global_metrics_for_days(
        _given(spark, folder, "staging_transactions"),
        _given(spark, folder, "staging_currencies"),
        start,
        end,
        approx_senders=True,
    )


def mart_rate_usage(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Per mart group of a range: kept payments, matched target rates and payment-rate pairs."""
    return rate_usage(
        _given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"), start, end
    )


def missing_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_usd_rates(_given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"))


def duplicate_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates.duplicate_daily_rates(_given(spark, folder, "staging_currencies"))


def duplicate_operations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_operations(_given(spark, folder, "staging_transactions"))


def mart_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mart_exclusions(_given(spark, folder, "staging_transactions"))


def latest_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every stored payment."""
    return payments.latest_payments(_given(spark, folder, "staging_transactions"))


def account_activity(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """What every account sent and received in a range of days."""
    return payments.account_activity(
        _given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"), start, end
    )


def payments_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payment with its USD value at the rate in force at its own time."""
    return valuation.payments_in_usd(_given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies"))


def corrected_turnover(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """The published mart of a range beside the turnover of payments counted once and at the rate in force."""
    tx, stored_rates = _given(spark, folder, "staging_transactions"), _given(spark, folder, "staging_currencies")
    return valuation.corrected_turnover(global_metrics_backfill(spark, folder, start, end), tx, stored_rates, start, end)


def turnover_dynamics(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Daily turnover per currency on a full calendar, with changes, seven-day mean and month to date."""
    return valuation.turnover_dynamics(global_metrics_backfill(spark, folder, start, end), as_date(start), as_date(end))


def status_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which statuses the stored payments pass through, and how long that takes."""
    return paths.status_paths(_given(spark, folder, "staging_transactions"))


def mart_late_impact(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """What the mart of each day missed because messages landed after its scheduled run."""
    work = run_folder(spark, "mart_late_impact")
    return pipelines.late_impact(_given(spark, folder, "raw_landing"), start, end, work)


def late_rates_refresh(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Merge the rate file into the stored rates and refresh the mart days that gained a USD rate."""
    run = _Run(spark, "late_rates_refresh").seeded(spark, folder, tx=False)
    tx = _given(spark, folder, "staging_transactions")
    daily.refresh_mart_days(run.wh, tx, run.wh.currencies(), days_between(start, end))
    lines = _given(spark, folder, "currency_history_csv")
    refreshed = pipelines.refresh_late_rates(run.wh, tx, lines, start, end, run.work)
    if refreshed is None:
        return spark.createDataFrame([], f"{GLOBAL_METRICS.ddl}, previous_amount_total DECIMAL(18,2)")
    return refreshed


# ---- RAW to STAGING ---------------------------------------------------------------------------


def _raw_load(spark: SparkSession, folder: str, job: str, days) -> _Run:
    run = _Run(spark, job).empty()
    daily.load_raw_days(run.wh, _given(spark, folder, "raw_landing"), days, run.scratch)
    return run


def raw_to_staging_transactions(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Rebuild one day of STAGING payments from RAW; returns the whole table afterwards."""
    return raw_to_staging_backfill(spark, folder, day, day)


def raw_to_staging_rates(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Rebuild one day of STAGING rates from RAW; returns the whole table afterwards."""
    return raw_rates_backfill(spark, folder, day, day)


def raw_load_rejects(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """The rejects of the RAW load of one day, from its quarantine table."""
    run = _raw_load(spark, folder, "raw_load_rejects", [as_date(day)])
    return daily.read_day_rejects(run.wh, "raw_load_rejects", [day])


def raw_to_staging_backfill(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Rebuild a range of days of STAGING payments from RAW; returns the whole table afterwards."""
    days = days_between(start, end)
    loaded = _raw_load(spark, folder, "raw_to_staging_transactions", days).wh.transactions()
    return _other_days(_given(spark, folder, "staging_transactions"), days).unionByName(loaded)


def raw_rates_backfill(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Rebuild a range of days of STAGING rates from RAW; returns the whole table afterwards."""
    days = days_between(start, end)
    loaded = _raw_load(spark, folder, "raw_to_staging_rates", days).wh.currencies()
    return _other_days(_given(spark, folder, "staging_currencies"), days).unionByName(loaded)


def validate_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return validate_history(read_raw(_given(spark, folder, "raw_landing")))


def raw_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed messages into a table split by business day; returns that table."""
    work = run_folder(spark, "raw_compaction")
    return compact_raw(_given(spark, folder, "raw_landing"), f"{work}/raw_by_day", f"{work}/scratch")[0]


def compacted_raw_mart(
    spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1], second_run: str = "2022-10-16"
) -> DataFrame:
    """The mart after two runs over the compacted RAW table, and how many of them refreshed each row's day.

    The first run takes what had landed before ``second_run`` (00:00 UTC), the second the rest.
    """
    run = _Run(spark, "compacted_raw_mart").empty()
    landed = _given(spark, folder, "raw_landing")
    late = utc_day(F.col("loaded_at")) >= F.lit(as_date(second_run))
    refreshed = [
        pipelines.compacted_path(run.wh, landed.where(part), start, end, f"{run.work}/run-{number}")
        for number, part in enumerate((~late, late))
    ]
    times = [F.col("date_update").isin([F.lit(day) for day in days]).cast("int") for days in refreshed]
    return run.wh.read_days(GLOBAL_METRICS, days_between(start, end)).withColumn("refreshes", times[0] + times[1])


def late_days_refresh(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Rerun the RAW load and the mart for the days that received late payments."""
    run = _Run(spark, "late_days_refresh").empty()
    days = pipelines.refresh_late_days(run.wh, _given(spark, folder, "raw_landing"), start, end, run.work)
    return run.wh.read_days(GLOBAL_METRICS, days) if days else spark.createDataFrame([], GLOBAL_METRICS.ddl)


# ---- CSV to STAGING ---------------------------------------------------------------------------


def _rate_merge(spark: SparkSession, folder: str, job: str) -> tuple[_Run, daily.RateMerge]:
    run = _Run(spark, job).seeded(spark, folder, tx=False)
    merge = daily.merge_rate_file(run.wh, _given(spark, folder, "currency_history_csv"), run.scratch)
    return run, merge


def csv_rates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rate history file into STAGING rates; returns the whole table afterwards."""
    run, _ = _rate_merge(spark, folder, "csv_rates_merge")
    return run.wh.currencies()


def csv_new_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rates the file merge adds, with their winning line."""
    _, merge = _rate_merge(spark, folder, "csv_new_rates")
    return merge.added.select("line_no", *CURRENCY_COLUMNS)


def csv_rate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the rate file, from its quarantine table."""
    wh = _Run(spark, "csv_rate_rejects").wh
    typed = csv_lines.typed_rate_lines(_given(spark, folder, "currency_history_csv"))
    daily.write_quarantine(wh, "rate_file_rejects", csv_lines.rate_rejects(typed), "latest")
    return daily.read_quarantine(wh, "rate_file_rejects", "latest")


def ignored_rate_corrections(spark: SparkSession, folder: str) -> DataFrame:
    typed = csv_lines.typed_rate_lines(_given(spark, folder, "currency_history_csv"))
    return rates.ignored_corrections(csv_lines.valid_rate_lines(typed), _given(spark, folder, "staging_currencies"))


def _csv_load(spark: SparkSession, folder: str, job: str, days) -> tuple[_Run, daily.CsvLoad]:
    run = _Run(spark, job).empty()
    load = daily.load_csv_days(run.wh, _given(spark, folder, "transaction_batches_csv"), days, run.scratch)
    return run, load


def csv_transactions_day(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Replace one day of STAGING payments from the shard files; returns the whole table."""
    return csv_transactions_backfill(spark, folder, day, day)


def csv_transaction_rejects(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    _, load = _csv_load(spark, folder, "csv_transaction_rejects", [as_date(day)])
    return load.rejects


def csv_shard_report(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    _, load = _csv_load(spark, folder, "csv_shard_report", [as_date(day)])
    return load.shards


def csv_transactions_backfill(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Replace a range of days of STAGING payments from the shard files; returns the whole table."""
    days = days_between(start, end)
    run, _ = _csv_load(spark, folder, "csv_transactions", days)
    return _other_days(_given(spark, folder, "staging_transactions"), days).unionByName(run.wh.transactions())


def dropped_files_load(spark: SparkSession, folder: str, files: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Load the CSV files in the folder ``files`` into the stored STAGING tables; returns all payments afterwards."""
    run = _Run(spark, "dropped_files_load").seeded(spark, folder, tx=False)
    pipelines.load_dropped_files(run.wh, files, start, end, run.work)
    stored = _other_days(_given(spark, folder, "staging_transactions"), days_between(start, end))
    return stored.unionByName(run.wh.transactions())


def validate_transaction_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that no daily load would write; expected shards that are missing are logged."""
    lines = _given(spark, folder, "transaction_batches_csv")
    daily.report_missing_shards(csv_lines.arrived_shards(lines))
    return csv_lines.validate_transaction_lines(lines)


# ---- streams ----------------------------------------------------------------------------------


def stream_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land the whole topic in RAW with the landing stream; returns the RAW table."""
    work = run_folder(spark, "stream_to_raw")
    raw_path = f"{work}/warehouse/raw/messages"
    jobs.run_to_end(jobs.start_landing(_topic(spark, folder), raw_path, f"{work}/checkpoints/landing", jobs.RUN_TO_END))
    return jobs.read_landed(spark, raw_path)


def stream_restart_report(spark: SparkSession, folder: str) -> DataFrame:
    """Land the whole topic, restart the stream, and compare the rows it reports with those stored."""
    work = run_folder(spark, "stream_restart_report")
    raw_path = f"{work}/warehouse/raw/messages"

    def run() -> list[dict]:
        query = jobs.start_landing(_topic(spark, folder), raw_path, f"{work}/checkpoints/landing", jobs.RUN_TO_END)
        return jobs.landed_per_batch(jobs.run_to_end(query))

    kept = spark.conf.get(KEPT_REPORTS)
    spark.conf.set(KEPT_REPORTS, "100000")
    try:
        first, again = run(), run()
    finally:
        spark.conf.set(KEPT_REPORTS, kept)
    rows = [
        (kind, [batch[name] for batch in first + again], len(again))
        for kind, name in ((TRANSACTION_KIND, "transactions"), (CURRENCY_KIND, "currencies"))
    ]
    reported = spark.createDataFrame(rows, "object_type string, batch_rows array<bigint>, restart_batches bigint")
    stored = jobs.read_landed(spark, raw_path).groupBy("object_type").agg(F.count(F.lit(1)).alias("stored_rows"))
    return reported.join(stored, "object_type", "left").select(
        "object_type",
        "batch_rows",
        F.aggregate("batch_rows", F.lit(0).cast("bigint"), lambda total, rows: total + rows).alias("reported_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        "restart_batches",
    )


def _direct(spark: SparkSession, folder: str, job: str) -> _Run:
    run = _Run(spark, job).empty()
    jobs.run_to_end(jobs.start_direct_load(_topic(spark, folder), run.wh, f"{run.work}/checkpoints/direct", jobs.RUN_TO_END))
    return run


def stream_to_staging_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _direct(spark, folder, "stream_to_staging_transactions").wh.transactions()


def stream_to_staging_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _direct(spark, folder, "stream_to_staging_rates").wh.currencies()


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.read_stream_rejects(_direct(spark, folder, "stream_rejects").wh)


def _stream_table(spark: SparkSession, folder: str, job: str, start) -> DataFrame:
    work = run_folder(spark, job)
    path = f"{work}/out"
    jobs.run_to_end(start(_topic(spark, folder), path, f"{work}/checkpoint", jobs.RUN_TO_END))
    return spark.read.parquet(path)


def _stream_totals(spark: SparkSession, folder: str, job: str, start) -> DataFrame:
    work = run_folder(spark, job)
    path = f"{work}/out"
    jobs.run_to_end(start(_topic(spark, folder), path, f"{work}/checkpoint", jobs.RUN_TO_END))
    return jobs.read_latest_totals(spark, path)


def parse_topic_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_table(spark, folder, "parse_topic_envelopes", jobs.start_envelope_view)


def dropped_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_table(spark, folder, "dropped_messages", jobs.start_dropped_audit)


def message_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "message_kind_counts", jobs.start_kind_counts)


def late_message_days(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "late_message_days", jobs.start_late_days)


# ---- end to end -------------------------------------------------------------------------------


def main_path_mart(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    run = _Run(spark, "main_path_mart").empty()
    return pipelines.main_path(run.wh, _topic(spark, folder), start, end, run.work)


def direct_path_mart(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    run = _Run(spark, "direct_path_mart").empty()
    return pipelines.direct_path(run.wh, _topic(spark, folder), start, end, run.work)


def csv_path_mart(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    run = _Run(spark, "csv_path_mart").empty()
    return pipelines.file_path(
        run.wh,
        _given(spark, folder, "currency_history_csv"),
        _given(spark, folder, "transaction_batches_csv"),
        start,
        end,
        run.work,
    )


def daily_cycle_mart(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    run = _Run(spark, "daily_cycle_mart").seeded(spark, folder, tx=False)
    return pipelines.daily_cycle(
        run.wh,
        _given(spark, folder, "raw_landing"),
        _given(spark, folder, "currency_history_csv"),
        _given(spark, folder, "transaction_batches_csv"),
        day,
        run.work,
    )


def daily_cycle_report(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Rows written per stage and table, and rejects per reason, of one scheduled day."""
    run = _Run(spark, "daily_cycle_report").seeded(spark, folder, tx=False)
    _, report = pipelines.run_daily_cycle(
        run.wh,
        _given(spark, folder, "raw_landing"),
        _given(spark, folder, "currency_history_csv"),
        _given(spark, folder, "transaction_batches_csv"),
        day,
        run.work,
    )
    return report


def path_agreement(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """STAGING payment rows whose copies differ between the main and the direct path."""
    main = _Run(spark, "path_agreement_main").empty()
    raw_path = main.wh.path("raw/messages")
    jobs.run_to_end(jobs.start_landing(_topic(spark, folder), raw_path, f"{main.work}/checkpoints/landing", jobs.RUN_TO_END))
    days = days_between(start, end)
    daily.load_raw_days(main.wh, jobs.read_landed(spark, raw_path, days), days, main.scratch)
    direct = _direct(spark, folder, "path_agreement_direct")
    direct_rows = direct.wh.transactions().where(
        F.col("date_update").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    return multiset_difference(main.wh.transactions(), direct_rows, TRANSACTION_COLUMNS, "main_rows", "direct_rows")


def mart_path_comparison(spark: SparkSession, folder: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Mart groups where the main and the direct path disagree."""
    return mart_difference(main_path_mart(spark, folder, start, end), direct_path_mart(spark, folder, start, end))


def cluster_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite STAGING payments split by day and bucketed by operation; returns the rewritten table."""
    run = _Run(spark, "cluster_table_layout")
    table = f"payments_{run.work.rsplit('-', 1)[1]}"
    return run.wh.save_bucketed(TRANSACTIONS, _given(spark, folder, "staging_transactions"), table)
