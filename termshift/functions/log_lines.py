"""Parsing and formatting of run log lines.

An event line consists of two spaces, the event name and its fields::

    BEFORE|AFTER sid=N[ server_id=V][ package=P] date_renews=T
    UNPAID_FIX|ABNORMAL_FIX sid=N before=T after=T

``T`` is a timestamp or ``NULL``; ``V`` and ``P`` are free text. Lines may be truncated at any
point, so each parser requires only the part of the line it needs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    translate,
    when,
)

from termshift.functions.dates import format_time
from termshift.functions.text import ID_PATTERN, regexp_extract_or_null

END_LINE = "=== END ==="
EVENTS = ("BEFORE", "AFTER", "UNPAID_FIX", "ABNORMAL_FIX")

_SERVICE_ID_PATTERN = rf"\A  [A-Z_]+ sid=({ID_PATTERN}) "
_FIX = rf"{_SERVICE_ID_PATTERN}before=(.*) after=(.*)\z"
_SERVER_LABEL = " server_id="
_PACKAGE_LABEL = " package="
_DATE_LABEL = " date_renews="


def event(line: Column) -> Column:
    """Extract the event name, or null if the line is not an event line."""
    return coalesce(*(when(line.startswith(f"  {name} "), name) for name in EVENTS))


def has_listing_prefix(line: Column, event_name: str) -> Column:
    """Check for the given ``BEFORE`` or ``AFTER`` listing prefix, even on a malformed line."""
    return line.startswith(f"  {event_name} sid=")


def service_id(line: Column) -> Column:
    """Extract the service id from an event line, or null if the id may be truncated."""
    return regexp_extract_or_null(line, _SERVICE_ID_PATTERN, 1).cast("bigint")


def shift_days(line: Column) -> Column:
    """Extract the number of days from a ``days: N`` line, or null for any other line."""
    return regexp_extract_or_null(line, r"\Adays: (-?[0-9]{1,4})\z", 1).cast("int")


def extract_listing_timestamp(line: Column) -> Column:
    """Extract the text after a listing line's last date label, or the whole line if it has none."""
    return substring_index(line, _DATE_LABEL, -1)


def extract_listing_labels(line: Column) -> Column:
    """Extract the text between a listing line's service id and its last date label."""
    # The service id ends at the fourth space.
    prefix_length = length(substring_index(line, " ", 4))
    suffix_length = length(extract_listing_timestamp(line)) + len(_DATE_LABEL)
    return substr(line, prefix_length + 1, length(line) - prefix_length - suffix_length)


def extract_fix_timestamps(line: Column) -> tuple[Column, Column]:
    """Extract the raw before and after timestamps, or empty strings if not a complete fix line."""
    return regexp_extract(line, _FIX, 2), regexp_extract(line, _FIX, 3)


def is_valid_timestamp(raw_ts: Column, parsed_ts: Column) -> Column:
    """Check whether a timestamp string is the literal ``NULL`` or was parsed successfully."""
    return (raw_ts == "NULL") | parsed_ts.isNotNull()


def are_known_labels(labels: Column) -> Column:
    """Check whether a listing line's labels are empty or start with a server id or package."""
    return (
        (labels == "")
        | labels.startswith(_SERVER_LABEL)
        | labels.startswith(_PACKAGE_LABEL)
    )


def server_id(labels: Column) -> Column:
    """Extract the server id from a line's labels, up to the first package label."""
    value = substr(
        substring_index(labels, _PACKAGE_LABEL, 1), lit(len(_SERVER_LABEL) + 1)
    )
    return when(labels.startswith(_SERVER_LABEL), value)


def package_name(labels: Column) -> Column:
    """Extract the package name from a line's labels: everything after the first package label."""
    start = instr(labels, _PACKAGE_LABEL)
    return when(start > 0, substr(labels, start + len(_PACKAGE_LABEL)))


def _format_field(label: str, value: Column) -> Column:
    """Format a field as `` label=value``, or return null if the value is null.

    Line breaks are replaced with spaces to keep the event on one line.
    """
    return concat(lit(f" {label}="), translate(value.cast("string"), "\r\n", "  "))


def format_event_line(
    event_name: Column, timestamps: dict[str, Column], **fields: Column
) -> Column:
    """Format an event line with the non-null ``fields`` followed by the ``timestamps``."""
    ts_fields = {
        label: coalesce(format_time(ts), lit("NULL"))
        for label, ts in timestamps.items()
    }
    parts = (
        _format_field(label, value) for label, value in (fields | ts_fields).items()
    )
    return concat_ws("", lit("  "), event_name, *parts)
