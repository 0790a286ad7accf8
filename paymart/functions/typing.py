"""Column expressions that type loader input.

All loaders receive text (CSV fields, JSON leaves read as strings) and type it with the same
rules, so a value loads the same way whichever path brought it.  Every rule is a built-in Spark
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.schemas import INTEGER_FIELDS, TEXT_LIMITS

RATE_TYPE = "decimal(18,6)"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_long(text: Column) -> Column:
    """A whole number within 64 bits, surrounding white space ignored; NULL otherwise."""
    return text.try_cast("bigint")


def as_timestamp(text: Column) -> Column:
    """A timestamp without time zone; a trailing offset is ignored, not applied."""
    return text.try_cast("timestamp_ntz")


def as_rate(text: Column) -> Column:
    """A plain or exponent-form number rounded half up to six decimals."""
    return text.try_cast(RATE_TYPE)


def day_text(text: Column) -> Column:
    """The first ten characters of a time text: the business day as the loaders see it."""
    return F.substring(text, 1, 10)


def text_day(text: Column) -> Column:
    """The date formed by the first ten characters when they are a valid YYYY-MM-DD, else NULL."""
    head = day_text(text)
    return F.when(head.rlike(DAY_PATTERN), head.try_cast("date"))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def typed_field(name: str, text: Column) -> Column:
    """The typed value of one loader field given as text."""
    if name in INTEGER_FIELDS:
        return as_long(text)
    if name in ("transaction_dt", "date_update"):
        return as_timestamp(text)
    if name == "currency_with_div":
        return as_rate(text)
    return text


def field_fails(name: str, text: Column) -> Column:
    """True when a present value does not pass the typing rule of its field.

    Absent values (NULL text) pass and load as NULL.  Bounded text fails when longer than its
    limit, and an empty text stays a valid empty string; every other field fails when it does
    not cast, so an empty number, time or rate fails.
    """
    if name in TEXT_LIMITS:
        failed = F.length(text) > F.lit(TEXT_LIMITS[name])
    else:
        failed = typed_field(name, text).isNull()
    return text.isNotNull() & failed


def first_failure(checks: Iterable[tuple[str, Column]]) -> Column:
    """Name of the first check that is true, or NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])


def reject_reason(fields: Iterable[str], texts: Mapping[str, Column]) -> Column:
    """Name of the first field, in the given order, whose text fails its typing rule."""
    return first_failure((name, field_fails(name, texts[name])) for name in fields)
