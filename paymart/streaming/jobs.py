"""Streaming jobs over the message topic.

* :func:`start_landing` — land TRANSACTION and CURRENCY messages verbatim in RAW.
* :func:`start_direct_load` — parse messages and append typed rows straight to STAGING.
* :func:`start_dropped_audit`, :func:`start_envelope_view` — quarantine and parse views.
* :func:`start_kind_counts`, :func:`start_late_days` — running totals kept in streaming state.

Every query has a checkpoint, so a restart resumes after the last committed micro-batch.
File sinks commit exactly once through their metadata log; the ``foreachBatch`` writers
overwrite a partition named after the epoch, so replaying an epoch rewrites instead of adding.
Stateless queries run in append mode; the running totals keep one state row per group.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.operators import envelope
from paymart.operators.raw_records import routes_for_days
from paymart.plans.daily import materialize
from paymart.schemas import CURRENCY_KIND, TRANSACTION_KIND
from paymart.warehouse import CURRENCIES, STREAM_REJECTS_DDL, TRANSACTIONS, Warehouse

log = logging.getLogger(__name__)

# Micro-batch interval of the production streams.
TRIGGER_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every ``interval``, or once over all available input."""

    interval: str | None = TRIGGER_INTERVAL
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


RUN_TO_END = Trigger(interval=None, available_now=True)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str, partition_by=()):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger.apply(writer).start()


def start_landing(records: DataFrame, raw_path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Land every TRANSACTION or CURRENCY message verbatim in the RAW table.

    Rows per kind are counted for every micro-batch as observed metrics of the query's
    progress; a failed write fails the query, which stops the stream.
    """
    landed = envelope.land_in_raw(envelope.parse_records(records))
    observed = landed.observe(
        "landed_per_kind",
        F.count(F.when(F.col("object_type") == F.lit(TRANSACTION_KIND), 1)).alias("transactions"),
        F.count(F.when(F.col("object_type") == F.lit(CURRENCY_KIND), 1)).alias("currencies"),
    )
    return _file_sink(observed, raw_path, checkpoint, trigger, "stream_to_raw", partition_by=("object_type", "route"))


def landed_per_batch(query: StreamingQuery) -> list[dict]:
    """Rows landed per kind in each recent micro-batch, from the query's observed metrics.

    Progress reports without a write come from an idle query and are no batches.
    """
    out = []
    for progress in query.recentProgress:
        if "addBatch" in progress.durationMs:
            metrics = progress.observedMetrics.get("landed_per_kind")
            counts = {name: metrics[name] if metrics else 0 for name in ("transactions", "currencies")}
            out.append({"batch": progress.batchId, **counts})
    return out


def read_landed(spark, raw_path: str, days=None) -> DataFrame:
    """The RAW table written by the landing stream, committed files only.

    With ``days``, only the splits that a RAW load of those days can use are read.
    """
    stored = spark.read.schema(
        "id STRING, raw_json STRING, loaded_at TIMESTAMP, object_type STRING, route STRING"
    ).parquet(raw_path)
    if days is not None:
        stored = stored.where(F.col("route").isin(*routes_for_days(days)))
    return stored.select("id", "raw_json", "object_type", "loaded_at")


def start_direct_load(
    records: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    name: str = "direct",
) -> StreamingQuery:
    """Parse messages and append valid payments and rates to STAGING, rejects to quarantine.

    Each micro-batch is parsed once into scratch files of typed records, which feed its three writes, payments first;
    the next micro-batch replaces them.  Tasks read these files in splits, however much text a micro-batch holds.
    Rows go to ``load_id = <name>-<query id>-<epoch>``, so a replayed epoch replaces its own rows and
    a stream with another checkpoint replaces none.
    An empty batch or branch writes nothing; a failed write raises and stops the stream.
    """
    parsed = envelope.parse_records(records)
    quarantine = wh.quarantine_path("stream_rejects")
    scratch = wh.scratch_path(name)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        staged = materialize(envelope.direct_records(batch), scratch)
        outcome = F.when(F.col("reason").isNotNull(), "rejects").when(F.col("object_type") == TRANSACTION_KIND, "transactions")
        staged = staged.withColumn("out", outcome.otherwise("currencies"))
        counts = {row["out"]: row["count"] for row in staged.groupBy("out").count().collect()}
        query_id = records.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{name}-{query_id}-{epoch_id}"
        if counts.get("transactions"):
            wh.append(TRANSACTIONS, staged.where("out = 'transactions'").select("tx.*"), load_id)
        if counts.get("currencies"):
            wh.append(CURRENCIES, staged.where("out = 'currencies'").select("rate.*"), load_id)
        if counts.get("rejects"):
            rejects = staged.where("out = 'rejects'").select(*envelope.POSITION, "object_type", "reason")
            rejects.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("load_id").parquet(quarantine)
        log.info("direct load epoch %s: %s", epoch_id, counts)

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).queryName(name)
    return trigger.apply(writer).start()


def read_stream_rejects(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(STREAM_REJECTS_DDL).parquet(wh.quarantine_path("stream_rejects")).drop("load_id")


def start_dropped_audit(records: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write every record that does not land in RAW, with its reason, to a quarantine table."""
    dropped = envelope.dropped_records(envelope.parse_records(records, record=False))
    return _file_sink(dropped, path, checkpoint, trigger, "dropped_messages")


def start_envelope_view(records: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write every record flattened to its type and the twelve payload fields as text."""
    view = envelope.envelope_view(envelope.parse_records(records))
    return _file_sink(view, path, checkpoint, trigger, "parse_topic_envelopes")


def _snapshot_sink(totals: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    """Write the complete totals of every micro-batch as snapshot ``epoch=<id>`` under ``path``.

    A replayed epoch rewrites only its own snapshot; :func:`read_latest_totals` reads the newest.
    The totals hold one row per group, so each snapshot is small.
    """

    def write_totals(batch: DataFrame, epoch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{path}/epoch={epoch_id}"
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_totals)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return trigger.apply(writer).start()


def start_kind_counts(records: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running count of records per exact message kind, NULL kind included."""
    kinds = envelope.record_kinds(envelope.parse_records(records, record=False))
    totals = kinds.groupBy("object_type").agg(F.count(F.lit(1)).alias("records"))
    return _snapshot_sink(totals, path, checkpoint, trigger, "message_kind_counts")


def start_late_days(records: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Per business day: payment records that arrived after the day, and the latest arrival."""
    late = envelope.late_payments(envelope.parse_records(records))
    totals = late.groupBy("business_day").agg(
        F.count(F.lit(1)).alias("late_records"), F.max("timestamp").alias("last_arrival")
    )
    return _snapshot_sink(totals, path, checkpoint, trigger, "late_message_days")


def read_latest_totals(spark, path: str) -> DataFrame:
    """The newest snapshot written by a running-total stream."""
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max("epoch").alias("epoch"))
    return snapshots.join(latest, "epoch").drop("epoch")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with :data:`RUN_TO_END` and raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
