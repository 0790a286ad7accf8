"""Column expressions that read the message envelope ``{object_type, payload}``.

Two readings exist.  The stream jobs read leniently (single-quoted names and strings are
accepted, as the topic consumer always did); the daily RAW load reads strictly, so that only
standard JSON reaches STAGING.  Every leaf is read as text: typing happens afterwards with the
rules in :mod:`paymart.functions.typing`, which keeps numbers that are too wide or quoted
instead of silently nulling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.schemas import PAYLOAD_FIELDS

CORRUPT = "_corrupt_record"
_LEAVES = ", ".join(f"{name} STRING" for name in PAYLOAD_FIELDS)
_PAYLOAD = ", ".join(f"{name}: STRING" for name in PAYLOAD_FIELDS)
# Top level read as text: a string payload stays readable and no value can mismatch its type,
# so the corrupt-record column is set exactly when the text is not a JSON object.
TOP_LEVEL_SCHEMA = f"object_type STRING, payload STRING, {_LEAVES}, {CORRUPT} STRING"
# The payload read as an object: NULL when it is JSON null, a string or any other non-object.
NESTED_SCHEMA = f"payload STRUCT<{_PAYLOAD}>"


def _options(strict: bool) -> dict[str, str]:
    return {
        "allowSingleQuotes": "false" if strict else "true",
        "allowNonNumericNumbers": "false" if strict else "true",
        "columnNameOfCorruptRecord": CORRUPT,
        "mode": "PERMISSIVE",
    }


def with_envelope(df: DataFrame, text: Column, *, strict: bool, record: bool = True) -> DataFrame:
    """``df`` with one more column ``env`` that describes the envelope of a message text.

    Fields: ``is_json`` (a complete JSON object), ``object_type`` (top-level type as exact
    text), ``has_payload`` (a top-level ``payload`` key exists, whatever its value),
    ``payload_is_object``, ``payload`` (the twelve payload fields as text, NULL unless the
    payload is an object) and ``top`` (the same twelve fields read from the top level, for
    flat messages).  Numbers keep their literal text and JSON null reads as NULL.  Without ``record`` only ``is_json``
    and ``object_type`` are read, which takes half the readings.

    Each of the four readings of the text is an expression of its own in a generator, so it runs once for
    every row: later filters and projections only take fields from what it returned.
    """
    opts = _options(strict)
    readings = {
        "top": F.from_json(text, TOP_LEVEL_SCHEMA, opts),
        "complete": is_one_value(text, strict=strict),
    }
    if record:
        readings |= {
            "nested": F.from_json(text, NESTED_SCHEMA, opts),
            "keyed": F.array_contains(F.json_object_keys(text), "payload"),
        }
    read = with_parsed(df, F.struct(*[value.alias(name) for name, value in readings.items()]), "env")
    top, payload = F.col("env.top"), F.col("env.nested.payload")
    is_json = F.coalesce(top[CORRUPT].isNull() & F.col("env.complete"), F.lit(False))
    kind = [is_json.alias("is_json"), F.when(is_json, top["object_type"]).alias("object_type")]
    if not record:
        return read.withColumn("env", F.struct(*kind))
    env = F.struct(
        *kind,
        (is_json & F.coalesce("env.keyed", F.lit(False))).alias("has_payload"),
        (is_json & payload.isNotNull()).alias("payload_is_object"),
        F.when(is_json, payload).alias("payload"),
        F.when(is_json, F.struct(*[top[name].alias(name) for name in PAYLOAD_FIELDS])).alias("top"),
    )
    return read.withColumn("env", env)


def is_one_value(text: Column, *, strict: bool) -> Column:
    """The text is not blank, and nothing follows its first JSON value, which the parser would ignore.

    The text's own hash is put behind it in an array.  It comes back as the second element only if the text is
    exactly one value: no text can close the array early and still hold its own hash.
    """
    mark = F.xxhash64(text).cast("string")
    # Only the lenient reading accepts NaN and Infinity, which this function does not know.
    plain = F.regexp_replace(text, r"\bNaN\b|[+-]?\bInfinity\b", "0")
    known = text if strict else F.when(may_hold_nan(text), plain).otherwise(text)
    second = F.get_json_object(F.concat(F.lit("["), known, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(second == mark, F.lit(False))


def may_hold_nan(text: Column) -> Column:
    """The text may hold a NaN or Infinity token; a plain search, many times faster than a pattern on long texts."""
    return text.contains("NaN") | text.contains("Infinity")


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` with one more column holding ``parsed``, which later steps never evaluate again.

    The column is produced by a generator over a one-element array, so the optimizer cannot
    copy the expression into filters placed after it.  What ``parsed`` itself holds twice is evaluated twice.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def is_strict_json(text: Column) -> Column:
    """The text is a standard JSON object: double quotes only, no NaN or Infinity."""
    parsed = F.from_json(text, TOP_LEVEL_SCHEMA, _options(True))
    return text.isNotNull() & parsed[CORRUPT].isNull() & is_one_value(text, strict=True)


def strict_reading(text: Column, lenient: Column) -> Column:
    """The strict envelope reading, derived from the lenient one of the same text.

    The two readings differ only for texts that use a single quote or a NaN/Infinity token, so
    only those texts are parsed again; for all others the lenient reading is the strict one.
    """
    needs_check = F.coalesce(text.contains("'") | may_hold_nan(text), F.lit(False))
    strict = F.when(needs_check, is_strict_json(text)).otherwise(lenient["is_json"])
    return lenient.withField("is_json", strict)


def record_field(envelope: Column, name: str) -> Column:
    """A field of the message's record: the payload when a payload key exists, else the message."""
    return F.when(envelope["has_payload"], envelope["payload"][name]).otherwise(envelope["top"][name])


def record_is_readable(envelope: Column) -> Column:
    """The record exists: valid JSON whose payload, if the key is present, is an object."""
    return envelope["is_json"] & (~envelope["has_payload"] | envelope["payload_is_object"])


# Everything up to a number that is no part of a string, and the number.  Each match goes on where the
# one before ended, so digits inside strings are never taken for numbers.
_NEXT_NUMBER = (
    r"""(?s)\G((?:"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[^"'0-9\-])*+)(-?[0-9][0-9.eE+\-]*+)"""
)
_NUMBER = r"^-?[0-9][0-9.]*(E-?[0-9]+)?$"


def written_payload(text: Column) -> Column:
    """The payload fields of a message with all numbers exactly as written, read leniently.

    The JSON reader turns numbers into its own notation (``1.50`` into ``1.5``), so they are quoted first.
    """
    return F.from_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), NESTED_SCHEMA, _options(False))["payload"]


def as_written(text: Column, written: Column) -> Column:
    """A leaf read as text, with the spelling of :func:`written_payload` if it is a number."""
    return F.when(text.rlike(_NUMBER), written).otherwise(text)


def decode_value(value: Column) -> Column:
    """UTF-8 text of a binary message value."""
    return value.cast("string")
