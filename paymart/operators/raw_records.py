"""Transforms of landed RAW rows into typed STAGING rows, rejects and validation findings.

The daily RAW load reads the JSON text strictly (standard double-quoted JSON only) and ignores
the stored kind column.  A message's record is its ``payload`` when that key exists, otherwise
the message itself; a payload that is null or not an object is a bad payload.  A record belongs
to the business day given by the first ten characters of its time text (``transaction_dt`` for
payments, ``date_update`` for rates), with no time-zone conversion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.json import record_field, record_is_readable, with_envelope, with_parsed
from paymart.functions.typing import day_text, reject_reason, text_day, typed_field
from paymart.schemas import CURRENCY_KIND, MESSAGE_KINDS, PAYLOAD_FIELDS, RATE_FIELDS, TRANSACTION_FIELDS, TRANSACTION_KIND

_DAY_FIELD = {TRANSACTION_KIND: "transaction_dt", CURRENCY_KIND: "date_update"}
_FIELDS = {TRANSACTION_KIND: TRANSACTION_FIELDS, CURRENCY_KIND: RATE_FIELDS}


def read_raw(raw: DataFrame) -> DataFrame:
    """RAW rows with the strict envelope reading and the record's fields as text.

    Columns: ``id``, stored ``object_type``, ``kind`` (JSON type when the text is valid),
    ``invalid_json``, ``bad_payload``, ``readable`` and ``rec`` (the twelve record fields).
    """
    parsed = with_envelope(raw.select("id", "object_type", "raw_json"), F.col("raw_json"), strict=True)
    e = F.col("env")
    record = F.struct(*[record_field(e, name).alias(name) for name in PAYLOAD_FIELDS])
    return with_parsed(parsed, record, "rec").select(
        "id",
        "object_type",
        e["object_type"].alias("kind"),
        (~e["is_json"]).alias("invalid_json"),
        (e["is_json"] & e["object_type"].isin(*MESSAGE_KINDS) & e["has_payload"] & ~e["payload_is_object"]).alias(
            "bad_payload"
        ),
        record_is_readable(e).alias("readable"),
        "rec",
    )


ALWAYS_ROUTE = "__always__"
NEVER_ROUTE = "__never__"


def load_route(envelope: Column) -> Column:
    """Which daily RAW loads can touch a landed message, from its strict envelope reading.

    ``__always__`` for texts every load rejects (invalid JSON, bad payloads); the business day
    text when the record could be selected on that day; ``__never__`` when no day's load can
    select it (other type, missing or malformed day).  Storing RAW split by this route lets a
    load of some days read only those days' splits and the ``__always__`` split, with exactly
    the result of reading all of RAW.
    """
    e = envelope
    kind = e["object_type"]
    day_source = F.when(kind == F.lit(TRANSACTION_KIND), record_field(e, "transaction_dt")).when(
        kind == F.lit(CURRENCY_KIND), record_field(e, "date_update")
    )
    head = day_text(day_source)
    return (
        F.when(~e["is_json"], F.lit(ALWAYS_ROUTE))
        .when(kind.isin(*MESSAGE_KINDS) & e["has_payload"] & ~e["payload_is_object"], F.lit(ALWAYS_ROUTE))
        .when(kind.isin(*MESSAGE_KINDS) & text_day(day_source).isNotNull(), head)
        .otherwise(F.lit(NEVER_ROUTE))
    )


def business_day(envelope: Column) -> Column:
    """The only day whose load could select a landed message, from its strict envelope reading; else NULL."""
    route = load_route(envelope)
    return F.when(~route.isin(ALWAYS_ROUTE, NEVER_ROUTE), route).cast("date")


def routes_for_days(days: Iterable[dt.date]) -> list[str]:
    """The RAW splits a load of the given days has to read."""
    return [ALWAYS_ROUTE, *[d.isoformat() for d in days]]


def _day_texts(days: Iterable[dt.date]) -> list[Column]:
    return [F.lit(d.isoformat()) for d in days]


def _selected(kind: str, days: Iterable[dt.date]) -> Column:
    """Readable records of one kind whose day text is one of the given days."""
    return (
        (F.col("kind") == F.lit(kind))
        & F.col("readable")
        & _record_day(kind).isin(*_day_texts(days))
    )


def _record_day(kind: str) -> Column:
    return day_text(F.col("rec")[_DAY_FIELD[kind]])


def _typing(kind: str) -> Column:
    fields = _FIELDS[kind]
    return reject_reason(fields, {name: F.col("rec")[name] for name in fields})


def _typed_struct(kind: str) -> Column:
    fields = _FIELDS[kind]
    cols = [typed_field(name, F.col("rec")[name]).alias(name) for name in fields]
    if kind == TRANSACTION_KIND:
        cols.append(day_text(F.col("rec")["transaction_dt"]).cast("date").alias("date_update"))
    return F.struct(*cols)


def classify_for_days(read: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """What a RAW load of the given days does with each row, in one pass over RAW.

    Columns: ``part`` ('tx', 'rate' or 'reject'; rows the load ignores are dropped),
    ``reason`` for rejects, the selected ``day`` (NULL for rejects of every day), ``id``, the stored ``object_type``, and the typed ``tx`` and
    ``rate`` records.  Invalid JSON and bad payloads are rejects whatever their day; records
    selected for a requested day are rejected when a field fails its typing rule.
    """
    days = list(days)
    selected = F.when(_selected(TRANSACTION_KIND, days), F.lit("tx")).when(_selected(CURRENCY_KIND, days), F.lit("rate"))
    # Decided once here, the selection keeps the typing below small enough for the JVM to compile it.
    read = with_parsed(read, selected, "selected").where("invalid_json OR bad_payload OR selected IS NOT NULL")
    tx_selected, rate_selected = F.col("selected") == F.lit("tx"), F.col("selected") == F.lit("rate")
    reason = (
        F.when(F.col("invalid_json"), F.lit("invalid_json"))
        .when(F.col("bad_payload"), F.lit("bad_payload"))
        .when(tx_selected, _typing(TRANSACTION_KIND))
        .when(rate_selected, _typing(CURRENCY_KIND))
    )
    return read.select(
        F.when(reason.isNotNull(), F.lit("reject")).otherwise(F.col("selected")).alias("part"),
        reason.alias("reason"),
        F.when(tx_selected, _record_day(TRANSACTION_KIND)).when(rate_selected, _record_day(CURRENCY_KIND)).alias("day"),
        "id",
        "object_type",
        F.when(tx_selected & reason.isNull(), _typed_struct(TRANSACTION_KIND)).alias("tx"),
        F.when(rate_selected & reason.isNull(), _typed_struct(CURRENCY_KIND)).alias("rate"),
    )


def validate_history(read: DataFrame) -> DataFrame:
    """Every RAW row that no daily load, for any day, would put into STAGING, with the reason."""
    kind = F.col("kind")
    is_tx = kind == F.lit(TRANSACTION_KIND)
    is_rate = kind == F.lit(CURRENCY_KIND)
    rec = F.col("rec")
    day_source = F.when(is_tx, rec["transaction_dt"]).when(is_rate, rec["date_update"])
    day = F.when(F.col("readable") & kind.isin(*MESSAGE_KINDS), text_day(day_source))

    def typing(fields) -> Column:
        return reject_reason(fields, {name: rec[name] for name in fields})

    reason = (
        F.when(F.col("invalid_json"), F.lit("invalid_json"))
        .when(kind.isNull() | ~kind.isin(*MESSAGE_KINDS), F.lit("other_type"))
        .when(F.col("bad_payload"), F.lit("bad_payload"))
        .when(day.isNull(), F.lit("no_day"))
        .when(is_tx, typing(TRANSACTION_FIELDS))
        .otherwise(typing(RATE_FIELDS))
    )
    return (
        read.select("id", "object_type", reason.alias("reason"), day.alias("day"))
        .where(F.col("reason").isNotNull())
    )
