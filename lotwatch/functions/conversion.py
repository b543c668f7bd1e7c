"""Strict parsing of ids and dates stored as strings, with no rounding or rollover."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    regexp_extract,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse strings like ``12``, ``12.0`` or `` 12 ``. Return null if invalid or on overflow."""
    return regexp_extract(text, r"\A *(-?[0-9]+)(\.0+)? *\z", 1).try_cast(data_type)


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in any of ``formats``. Return null if invalid or outside years 1 to 9999."""
    # Parse as UTC so that the session time zone cannot skip or shift a date.
    utc_text = concat(text, lit(" Z"))
    timestamp = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
    )
    parsed_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / 86_400).cast("int")
    )
    return when(year(parsed_date).between(1, 9999), parsed_date)


def raise_if_unparsed(parsed: Column, text: Column, label: str) -> Column:
    """Return ``parsed``, or fail the job with the raw value if non-null ``text`` did not parse."""
    message = concat(lit(f"{label} cannot be converted: '"), text, lit("'"))
    return when(text.isNotNull(), coalesce(parsed, raise_error(message)))
