"""Parse feed strings into typed values. Parsers return null for malformed input instead of raising."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    lit,
    regexp_replace,
    replace,
    substring_index,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)

from fraudloom.schemas import MONEY, TIMESTAMP

# Regex patterns for the formats used in the feeds. Year 0000 is invalid.
ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_CLOCK = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
SERIAL_DAY = r"[0-9]{1,5}(\.[0-9]+)?"
SERIAL_DAY_ZERO = date(1899, 12, 30)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike with `$`, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return when(text != "", text)


def is_amount(text: Column) -> Column:
    """Check whether the string is numeric after removing spaces and treating commas as decimal points."""
    return matches(_normalize_number(text), DECIMAL_NUMBER)


def parse_amount(text: Column) -> Column:
    """Parse an amount as a decimal, e.g. `1 234,565` as 1234.57; null if non-numeric or on overflow."""
    return when(is_amount(text), _normalize_number(text).try_cast(MONEY))


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp in `yyyy-MM-dd HH:mm:ss` format, or in the given Spark datetime pattern."""
    if pattern is None:
        return when(matches(text, f"{ISO_DAY} {ISO_CLOCK}"), text.try_cast(TIMESTAMP))
    is_valid = year(try_to_timestamp(text, lit(pattern))).between(1, 9999)
    return to_timestamp_ntz(when(is_valid, text), lit(pattern))


def parse_iso_day(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date. An optional time component must be valid and is discarded."""
    return when(
        matches(text, f"{ISO_DAY}( {ISO_CLOCK})?"),
        text.try_cast(TIMESTAMP).cast("date"),
    )


def parse_serial_day(text: Column) -> Column:
    """Parse a spreadsheet serial date such as `45353.75`, discarding the fractional part."""
    days = when(
        matches(text, SERIAL_DAY), substring_index(text, ".", 1).try_cast("int")
    )
    return date_add(lit(SERIAL_DAY_ZERO), days)


def parse_business_date(digits: Column) -> Column:
    """Parse the `DDMMYYYY` part of a file name as a date."""
    return parse_iso_day(regexp_replace(digits, r"\A(..)(..)(....)\z", "$3-$2-$1"))


def _normalize_number(text: Column) -> Column:
    return replace(replace(text, lit(" "), lit("")), lit(","), lit("."))
