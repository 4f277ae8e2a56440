"""Keyword matching and parsing of numbers and prompt responses in free-text input."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    concat,
    like,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    split,
    transform,
    when,
)

# Up to 18 digits always fit in a bigint.
ID_PATTERN = "[0-9]{1,18}"
DAYS_PATTERN = "-?[1-9][0-9]{0,3}"
_LEADING_NUMBER = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def contains_keyword(name: Column, keyword: Column) -> Column:
    """Check whether a name contains the keyword, ignoring case.

    The keyword supports SQL LIKE wildcards: ``%`` matches any sequence of characters and ``_``
    matches exactly one. Everything else is literal, including backslashes and quotes.
    """
    escaped_keyword = replace(lower(keyword), lit("\\"), lit("\\\\"))
    return like(lower(name), concat(lit("%"), escaped_keyword, lit("%")))


def regexp_extract_or_null(text: Column, pattern: str, group: int) -> Column:
    """Extract a regex capture group, returning null instead of an empty string.

    Casting null is free, whereas a failed ``try_cast`` is not.
    """
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_leading_number(text: Column) -> Column:
    """Parse a string's leading decimal number (``'12abc'`` gives 12), or null if there is none."""
    # Fast path: nearly all values contain only digits and can skip the regex.
    only_digits = (text != "") & (btrim(text, lit(string.digits)) == "")
    return (
        when(only_digits, text)
        .otherwise(regexp_extract_or_null(text, _LEADING_NUMBER, 1))
        .cast("double")
    )


def trim_input(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs, treating null as an empty string."""
    return btrim(coalesce(text, lit("")), lit(" \t"))


def parse_integer(text: Column, pattern: str = ID_PATTERN) -> Column:
    """Cast a string to bigint if it fully matches ``pattern``, otherwise return null."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("bigint"))


def parse_id_list(text: Column) -> Column:
    """Parse a comma-separated list into an array of ids, skipping invalid items."""
    items = split(trim_input(text), ",")
    return array_compact(transform(items, lambda item: parse_integer(trim_input(item))))


def is_yes(answer: Column) -> Column:
    """Check whether a prompt was confirmed. Only an empty answer, ``y`` or ``Y`` counts as yes."""
    return trim_input(answer).isin("", "y", "Y")
