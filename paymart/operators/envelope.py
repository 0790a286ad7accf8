"""Transforms of topic records: landing in RAW, the direct typed parse and stream audits.

Input frames carry Kafka's columns (``key, value, topic, partition, offset, timestamp``), from
a live stream or from stored records.  Every function is a per-record projection or filter, so
it runs unchanged inside a streaming query, a micro-batch or a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.json import (
    as_written,
    decode_value,
    record_field,
    strict_reading,
    with_envelope,
    with_parsed,
    written_payload,
)
from paymart.functions.typing import reject_reason, text_day, typed_field, utc_day
from paymart.operators.raw_records import load_route
from paymart.schemas import (
    CURRENCY_KIND,
    MESSAGE_KINDS,
    PAYLOAD_FIELDS,
    RATE_FIELDS,
    TRANSACTION_FIELDS,
    TRANSACTION_KIND,
)

POSITION = ("topic", "partition", "offset")


def parse_records(records: DataFrame, *, record: bool = True) -> DataFrame:
    """Records with their decoded text and the lenient envelope reading (column ``env``), which without ``record`` holds
    no more than the message kind."""
    decoded = records.select(*POSITION, "timestamp", decode_value(F.col("value")).alias("text"))
    return with_envelope(decoded, F.col("text"), strict=False, record=record)


def _lands() -> F.Column:
    return F.col("env.is_json") & F.col("env.object_type").isin(*MESSAGE_KINDS)


def land_in_raw(parsed: DataFrame) -> DataFrame:
    """RAW rows of the records that land: JSON objects of one of the two kinds, text verbatim.

    The id joins topic, partition and offset, so it is unique and stable when a batch replays.
    ``route`` (layout only) says which daily RAW loads can use the row; see
    :func:`paymart.operators.raw_records.load_route`.
    """
    return parsed.where(_lands()).select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
        F.col("text").alias("raw_json"),
        F.col("env.object_type").alias("object_type"),
        F.current_timestamp().alias("loaded_at"),
        load_route(strict_reading(F.col("text"), F.col("env"))).alias("route"),
    )


def dropped_records(parsed: DataFrame) -> DataFrame:
    """Records that never land in RAW, each with the first reason that applies."""
    env = F.col("env")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_value"))
        .when(~env["is_json"], F.lit("not_json"))
        .when(env["object_type"].isNull(), F.lit("no_type"))
        .when(~env["object_type"].isin(*MESSAGE_KINDS), F.lit("other_type"))
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            *POSITION,
            "timestamp",
            "reason",
            F.when(F.col("reason") == "other_type", env["object_type"]).alias("object_type"),
        )
    )


def envelope_view(parsed: DataFrame) -> DataFrame:
    """Every record flattened to its type and the twelve payload fields as text."""
    env = F.col("env")
    is_json = env["is_json"]
    return with_parsed(parsed, written_payload(F.col("text")), "written").select(
        *POSITION,
        "timestamp",
        is_json.alias("is_json"),
        env["object_type"].alias("object_type"),
        F.when(is_json, env["has_payload"]).alias("has_payload"),
        *[as_written(env["payload"][name], F.col("written")[name]).alias(name) for name in PAYLOAD_FIELDS],
    )


def record_kinds(parsed: DataFrame) -> DataFrame:
    """The message kind of each record: exact top-level type, NULL when there is none."""
    return parsed.select(F.col("env.object_type").alias("object_type"))


def late_payments(parsed: DataFrame) -> DataFrame:
    """Payment records that arrived on a later UTC day than their business day."""
    env = F.col("env")
    business_day = text_day(record_field(env, "transaction_dt"))
    readable = env["is_json"] & (~env["has_payload"] | env["payload_is_object"])
    return (
        parsed.where(readable & (env["object_type"] == F.lit(TRANSACTION_KIND)))
        .select(business_day.alias("business_day"), F.col("timestamp"))
        .where(F.col("business_day").isNotNull() & (utc_day(F.col("timestamp")) > F.col("business_day")))
    )


def _typed_payload(fields) -> tuple[F.Column, list[F.Column]]:
    """The first payload field that fails its typing rule, and the typed fields."""
    texts = {name: F.col("payload")[name] for name in fields}
    return reject_reason(fields, texts), [typed_field(name, text).alias(name) for name, text in texts.items()]


def direct_records(parsed: DataFrame) -> DataFrame:
    """Every record the direct stream keeps, typed in one pass.

    Columns: the record's position, ``object_type``, ``reason`` for records that fail typing, and the typed record as
    ``tx`` or ``rate``; the other one is NULL.  Kept payments: type exactly TRANSACTION, payload an object with a non-NULL
    ``operation_id``.  Kept rates: type exactly CURRENCY, payload an object with both currency codes present.
    """
    env, payload = F.col("env"), F.col("payload")
    has = {name: env["payload"][name].isNotNull() for name in ("operation_id", "currency_code", "currency_code_with")}
    kind = F.when((env["object_type"] == TRANSACTION_KIND) & has["operation_id"], TRANSACTION_KIND).when(
        (env["object_type"] == CURRENCY_KIND) & has["currency_code"] & has["currency_code_with"], CURRENCY_KIND
    )
    kept = parsed.where(env["payload_is_object"]).select(*POSITION, kind.alias("object_type"), "env").where("object_type IS NOT NULL")
    # Read once here, the texts keep the typing below small enough for the JVM to compile it.
    kept = with_parsed(kept, env["payload"], "payload")
    is_tx = F.col("object_type") == TRANSACTION_KIND
    tx_reason, tx = _typed_payload(TRANSACTION_FIELDS)
    rate_reason, rate = _typed_payload(RATE_FIELDS)
    business_day = typed_field("transaction_dt", payload["transaction_dt"]).cast("date").alias("date_update")
    return kept.select(
        *POSITION,
        "object_type",
        F.when(is_tx, tx_reason).otherwise(rate_reason).alias("reason"),
        F.when(is_tx, F.struct(*tx, business_day)).alias("tx"),
        F.when(~is_tx, F.struct(*rate)).alias("rate"),
    )


def direct_transactions(parsed: DataFrame) -> DataFrame:
    """Payments the direct stream keeps, typed, with ``reason`` set for records that fail typing."""
    return direct_records(parsed).where("tx IS NOT NULL").select(*POSITION, "object_type", "tx.*", "reason")


def direct_rates(parsed: DataFrame) -> DataFrame:
    """Rates the direct stream keeps, typed, with ``reason`` set for records that fail typing."""
    return direct_records(parsed).where("rate IS NOT NULL").select(*POSITION, "object_type", "rate.*", "reason")
