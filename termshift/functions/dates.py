"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_min,
    datediff,
    day,
    extract,
    floor,
    hour,
    last_day,
    least,
    lit,
    make_dt_interval,
    month,
    sequence,
    struct,
    substring_index,
    transform,
    when,
    year,
)

TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_ntz_literal(value: datetime | Column) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. Columns are returned unchanged."""
    if isinstance(value, Column):
        return value
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_days(ts: Column, days: Column | int) -> Column:
    """Add a signed number of days, preserving the time of day (``date_add`` would drop it)."""
    return ts + make_dt_interval(lit(days).cast("int"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(end, start)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide time bucket containing a timestamp."""
    elapsed = (ts - timestamp_ntz_literal(datetime.min)).cast("bigint")
    return floor(elapsed / seconds)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp (year 1 or later), or return null if invalid."""
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def format_time(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)


def _catch_up_struct(cycles: Column, next_renewal: Column) -> Column:
    return struct(cycles.alias("cycles"), next_renewal.alias("next_renewal"))


def catch_up_by_days(due: Column, cycle_days: Column, now: Column) -> Column:
    """Advance ``due`` past ``now`` by the minimum number of ``cycle_days``-day billing cycles.

    Returns a struct of ``cycles`` and ``next_renewal``.
    """
    full_days_overdue = extract(lit("DAY"), now - due)
    cycles = floor(full_days_overdue / cycle_days) + 1
    return _catch_up_struct(cycles, add_days(due, cycles * cycle_days))


def catch_up_by_months(due: Column, cycle_months: Column, now: Column) -> Column:
    """Advance ``due`` past ``now`` like :func:`catch_up_by_days`, using calendar-month cycles.

    A day beyond the end of a month is clamped and stays clamped in later cycles (31 January, 28
    February, 28 March), so the resulting day is capped by the shortest renewal month.
    """

    def month_end(cycles: Column) -> Column:
        return last_day(add_months(due, (cycles * cycle_months).cast("int")))

    def renewal_after(cycles: Column) -> Column:
        month_lengths = transform(sequence(lit(0), cycles), lambda n: day(month_end(n)))
        min_month_length = when(day(due) > 28, array_min(month_lengths))
        days_to_month_end = day(month_end(cycles)) - least(day(due), min_month_length)
        return add_days(due, days_between(due, month_end(cycles)) - days_to_month_end)

    months_overdue = (year(now) - year(due)) * 12 + month(now) - month(due)
    elapsed_cycles = floor(months_overdue / cycle_months)
    cycles = elapsed_cycles + (renewal_after(elapsed_cycles) <= now).cast("int")
    return _catch_up_struct(cycles, renewal_after(cycles))
