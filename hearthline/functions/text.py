"""String normalization for zip codes and place names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    translate,
    trim,
    when,
)


def pad_code(code: Column, width: int = 5) -> Column:
    """Restore the leading zeros of a code that was read as a number, without truncating it."""
    text = code.cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def strip_literal(text: Column, literal: str) -> Column:
    """Remove every occurrence of `literal`."""
    return replace(text, lit(literal), lit(""))


def metro_key(name: Column) -> Column:
    """Build a join key from the first city and first state of a metro name.

    Long and short forms share a key: `Alder-Birch, AB-CD` and `alder, AB` both give `alder,ab`.
    Surrounding spaces and ASCII case are ignored, accents are not. Names without a comma give null.
    """
    city = substring_index(substring_index(name, ",", 1), "-", 1)
    state = substring_index(substring_index(name, ",", -1), "-", 1)
    key = concat_ws(",", trim(city), trim(state))
    return when(
        name.contains(","),
        translate(key, string.ascii_uppercase, string.ascii_lowercase),
    )


def folder_name(text: Column) -> Column:
    """Return `text` if it is a short, safe ASCII folder name, else a sanitized prefix and hash."""
    prefix = left(regexp_replace(text, "[^A-Za-z0-9]+", ""), lit(16))
    digest = left(sha2(text, 256), lit(24))
    is_safe = text.rlike(r"\A[A-Za-z0-9]\w{0,31}\z")
    return when(is_safe, text).otherwise(concat_ws("-", prefix, digest))
