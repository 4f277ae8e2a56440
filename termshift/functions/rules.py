"""Single source of truth for the billing rules. Rules reference billing table columns by name."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from termshift.functions.dates import days_between, timestamp_ntz_literal
from termshift.functions.text import parse_leading_number

# Nominal length of each billing period, in days.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}
DEFAULT_CYCLE_DAYS = 30
TOLERANCE_DAYS = 30

# Ledger codes that identify an account credit.
CREDIT_CODES = {"type": "other", "transaction_type_id": 4, "status": "approved"}


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def is_active() -> Column:
    """Check whether a service or invoice is active."""
    return col("status") == "active"


def not_canceled(as_of: datetime | Column) -> Column:
    """Check whether a service has no cancellation in effect at ``as_of``."""
    return col("date_canceled").isNull() | (
        col("date_canceled") > timestamp_ntz_literal(as_of)
    )


def will_renew(as_of: datetime | Column) -> Column:
    """Check whether a service has a renewal date that is eligible for extension at ``as_of``."""
    return col("date_renews").isNotNull() & not_canceled(as_of)


def is_open_invoice() -> Column:
    """Check whether an invoice is active and not fully paid."""
    return is_active() & (col("paid") < col("total"))


def is_part_paid() -> Column:
    """Check whether an open invoice is partially paid, so voiding it requires a refund."""
    return col("paid") > 0


def is_renewal_link() -> Column:
    """Check whether a service-invoice link is for a renewal."""
    return col("type") == "renewal"


def is_credit() -> Column:
    """Check whether a ledger row is an approved account credit."""
    condition = lit(True)
    for column, code in CREDIT_CODES.items():
        condition &= col(column) == code
    return condition


def is_delete() -> Column:
    """Check whether a change record deletes its service. Other operations are full-row upserts."""
    return col("op") == "delete"


def has_known_period() -> Column:
    """Check whether a plan bills by day, week, month or year."""
    return holds(col("period").isin(*PERIOD_DAYS))


def cycle_days() -> Column:
    """Return a plan's nominal cycle in days, or null for a null term or an unknown period."""
    period_lengths = [
        when(col("period") == period, days) for period, days in PERIOD_DAYS.items()
    ]
    return col("term").cast("bigint") * coalesce(*period_lengths)


def cycle_months() -> Column:
    """Return a plan's cycle in calendar months, or null unless it bills by month or year."""
    months = when(col("period") == "month", 1).when(col("period") == "year", 12)
    return col("term").cast("bigint") * months


def gap_days(next_renewal: Column | str = "date_renews") -> Column:
    """Count the calendar days between a service's last and next renewals."""
    return days_between("date_last_renewed", next_renewal)


def limit_days(tolerance: Column | int = TOLERANCE_DAYS) -> Column:
    """Return a plan's maximum normal renewal gap. Rows with a null limit are never flagged."""
    return (
        when(has_known_period(), cycle_days()).otherwise(DEFAULT_CYCLE_DAYS) + tolerance
    )


def server_number(server_id: Column) -> Column:
    """Coerce a free-text server id to its leading number or 0, as the billing database does."""
    number = coalesce(parse_leading_number(server_id), lit(0.0))
    # Adding zero normalizes -0.0 (parsed from '-0') to 0.0.
    return when(server_id.isNotNull(), number + 0.0)
