"""Strict parsing of RFC 4180 CSV records stored in string columns.

`from_csv` requires one schema for all rows and silently repairs bad quoting. The schema of
archived downloads varies from file to file, and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_record(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if it is null or badly quoted."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def is_plain_decimal(field: Column) -> Column:
    """Check that a field is digits with an optional minus and fraction (no exponent or spaces)."""
    return field.rlike(_PLAIN_DECIMAL_PATTERN)


def plain_decimal(value: Column) -> Column:
    """Format a finite double without scientific notation. The result round-trips exactly."""
    text, decimal_format = value.cast("string"), lit("0." + "#" * 340)
    formatted = call_function("format_number", value, decimal_format)
    return when(text.contains("E"), formatted).otherwise(text)


def iso_date(field: Column) -> Column:
    """Parse a field strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return when(field.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), field.try_cast("date"))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
