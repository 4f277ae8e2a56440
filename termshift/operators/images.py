"""Build and reconcile before-images, which record a service's dates before a run changes them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    make_dt_interval,
    struct,
    when,
)

from termshift.functions.dates import add_days, days_between, timestamp_ntz_literal
from termshift.functions.rules import holds
from termshift.operators.ordering import add_sequence_columns
from termshift.operators.renewals import renewal_dates
from termshift.sources.schemas import ID_TYPE, INT_TYPE, TIMESTAMP_TYPE

SHIFT_KINDS = ("extend", "compensate")
RESET_KINDS = ("unpaid", "abnormal")

# Sort key for a service's images, oldest first. On a tie, 'extend' sorts after 'compensate'.
IMAGE_ORDER = ("taken_at", "run_id", "kind")

# Identical shifts of a service within this window suggest a duplicate run.
DUPLICATE_WINDOW_HOURS = 24


def build_before_images(
    df: DataFrame,
    history_id: Column | int,
    taken_at: Column | datetime,
    kind: Column | str,
    before_date_col: str = "before_date",
    shift_days: Column | int | None = None,
) -> DataFrame:
    """Project rows to the ``before_images`` schema so audits and repairs also work on new runs."""
    is_reset = lit(kind).isin(*RESET_KINDS)
    has_last_renewed = "date_last_renewed" in df.columns
    last_renewed = col("date_last_renewed") if has_last_renewed else lit(None)
    return df.select(
        lit(history_id).cast(ID_TYPE).alias("run_id"),
        lit(kind).alias("kind"),
        timestamp_ntz_literal(taken_at).alias("taken_at"),
        when(~is_reset, shift_days).cast(INT_TYPE).alias("shift_days"),
        "service_id",
        col(before_date_col).alias("before_date"),
        when(is_reset, last_renewed).cast(TIMESTAMP_TYPE).alias("date_last_renewed"),
    )


def _shifted_date() -> Column:
    return add_days(col("before_date"), col("shift_days"))


def image_target_date() -> Column:
    """Return the expected renewal date after the change that an image records."""
    is_reset = col("kind").isin(*RESET_KINDS)
    return when(is_reset, col("date_last_renewed")).otherwise(_shifted_date())


def get_shift_images(images: DataFrame) -> DataFrame:
    """Filter to shift images and add ``target``, the expected date after the shift."""
    return images.filter(col("kind").isin(*SHIFT_KINDS)).withColumn(
        "target", _shifted_date()
    )


def find_duplicate_shifts(
    images: DataFrame, window_hours: int = DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """Return shifts that repeat an identical shift within ``window_hours``.

    ``stacked`` is true if the duplicate started from the previous shift's target date.
    """
    partition_by = ["service_id", "kind", "shift_days"]
    order_by = ["taken_at", "run_id"]
    shifts = get_shift_images(images).dropna(subset="shift_days")
    elapsed = col("taken_at") - col("previous.taken_at")
    return (
        add_sequence_columns(
            shifts.select(*partition_by, *order_by, "before_date", "target"),
            partition_by,
            order_by,
        )
        .filter(elapsed <= make_dt_interval(hours=lit(window_hours)))
        .select(
            "service_id",
            "run_id",
            "kind",
            col("previous.run_id").alias("previous_run_id"),
            "shift_days",
            holds(col("before_date") == col("previous.target")).alias("stacked"),
        )
    )


def join_current_services(images: DataFrame, services: DataFrame) -> DataFrame:
    """Add the current ``date_renews`` and a ``found`` flag, which is null for missing services."""
    current_dates = renewal_dates(services, "date_renews").withColumn(
        "found", lit(True)
    )
    return images.join(current_dates, "service_id", "left")


def _group_by_run(images: DataFrame, services: DataFrame) -> GroupedData:
    """Collapse duplicate images into counts, join to services, and group by run and kind."""
    image_counts = images.groupBy(*images.columns).agg(count("*").alias("copies"))
    return join_current_services(image_counts, services).groupBy("run_id", "kind")


def _count_matching(condition: Column) -> Column:
    """Count images matching ``condition``, or return null if it is null for every image."""
    return F.sum(condition.cast("bigint") * col("copies"))


def _count_matching_found(condition: Column) -> Column:
    """Count matching images of existing services, or return null if none of the services exist."""
    return _count_matching(when(col("found"), holds(condition)))


def verify_resets(images: DataFrame, services: DataFrame) -> DataFrame:
    """Count current dates that equal the image's ``date_last_renewed``, per run and reset kind."""
    return _group_by_run(images.filter(col("kind").isin(*RESET_KINDS)), services).agg(
        F.sum("copies").alias("total"),
        count_distinct("service_id").alias("distinct_services"),
        _count_matching(col("date_last_renewed").isNotNull()).alias("fixable"),
        _count_matching_found(col("date_renews") == col("date_last_renewed")).alias(
            "matched"
        ),
    )


def reconcile_shifts(images: DataFrame, services: DataFrame) -> DataFrame:
    """Count current dates that are ``shift_days`` from their image, per run and shift kind."""
    matches_shift = days_between("before_date", "date_renews") == col("shift_days")
    return _group_by_run(get_shift_images(images), services).agg(
        F.sum("copies").alias("affected"),
        _count_matching_found(matches_shift).alias("matched"),
        _count_matching_found(~matches_shift).alias("mismatched"),
        _count_matching(matches_shift.isNull()).alias("unchecked"),
    )


def reconcile_run(images: DataFrame, services: DataFrame) -> DataFrame:
    """Count one run's ``changes`` per kind, and how many ``matched`` their target date exactly.

    The actual date comes from the service's next image, or from the services table for its last
    image. Images are deduplicated, and resets with a null ``date_last_renewed`` are excluded.
    """
    kind = col("kind")
    is_reset = col("kind").isin(*RESET_KINDS)
    changes = images.filter(~is_reset | col("date_last_renewed").isNotNull()).distinct()
    step_order = array_position(lit([*RESET_KINDS, *SHIFT_KINDS]), kind)
    window = Window.partitionBy("service_id").orderBy("run_id", step_order)
    next_image = lead(struct("before_date")).over(window)
    actual_date = when(next_image.isNull(), col("date_renews")).otherwise(
        next_image["before_date"]
    )
    return (
        join_current_services(changes, services)
        .select(
            kind,
            (col("found") & actual_date.eqNullSafe(image_target_date())).alias(
                "matched"
            ),
        )
        .groupBy(kind)
        .agg(count("*").alias("changes"), count_if("matched").alias("matched"))
    )
