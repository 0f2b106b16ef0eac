"""Scalar column expressions: rounding, safe division, lenient parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_NUMBER = r"^[+-]?\d+$"
ISO_DATE = "yyyy-MM-dd"


def round_half_away(col: Column | str, places: int) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(F.col(col) if isinstance(col, str) else col, places)


def ratio_or(num: Column, den: Column, default) -> Column:
    """num / den, or ``default`` when den is 0 or null (never raises)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")),
                      F.lit(default).cast("double"))


def parse_plain_number(text: Column) -> Column:
    """Trimmed text read as a plain decimal number; anything else is null.

    Words, empty text and thousands separators give null rather than a guess.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Trimmed text read as a whole number with optional sign; fractions give null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("long"))


def required_date(text: Column, label: str) -> Column:
    """Parse ``yyyy-MM-dd`` text, failing the job on any value that does not parse."""
    parsed = F.try_to_date(text, ISO_DATE)
    return F.when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{label} is not a yyyy-MM-dd date: "),
                                         F.coalesce(text, F.lit("NULL"))))
                  ).otherwise(parsed)


def optional_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; junk such as 'pending' becomes null."""
    return F.try_to_date(text, ISO_DATE)


def key_to_date(key: Column) -> Column:
    """yyyyMMdd integer key to a date."""
    return F.try_to_date(key.cast("string"), "yyyyMMdd")


def date_to_key(day: Column) -> Column:
    """Date to its yyyyMMdd integer key."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
