"""Use before-images to decide which date changes can safely be rolled forward or back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct, when

from termshift.functions.dates import add_days
from termshift.functions.rules import holds
from termshift.operators.images import (
    IMAGE_ORDER,
    RESET_KINDS,
    join_current_services,
    get_shift_images,
)
from termshift.operators.joins import prepare_for_skew_join
from termshift.operators.logs import get_finished_runs
from termshift.operators.ordering import add_sequence_columns
from termshift.operators.renewals import renewal_dates, reset_reason


def plan_finish(images: DataFrame, logs: DataFrame, services: DataFrame) -> DataFrame:
    """Plan the roll-forward of each service whose latest shift belongs to an interrupted run.

    A date is shifted only if it still equals its before-image (``finished``). A date equal to the
    target is ``already_done``. Any other has since been modified and is skipped as a ``conflict``.
    """
    latest_shifts = (
        get_shift_images(images)
        .filter(col("shift_days").isNotNull())
        .groupBy("service_id")
        .agg(F.max(struct(*IMAGE_ORDER, "before_date", "target")).alias("image"))
        .select("service_id", "image.*")
    )
    interrupted_shifts = latest_shifts.join(
        prepare_for_skew_join(get_finished_runs(logs)), "run_id", "left_anti"
    )
    current_renewal = col("date_renews")
    outcome = (
        when(col("found").isNull(), "missing")
        .when(col("before_date").isNull(), "no_date")
        .when(current_renewal == col("target"), "already_done")
        .when(current_renewal == col("before_date"), "finished")
        .otherwise("conflict")
    )
    return join_current_services(interrupted_shifts, services).select(
        "service_id",
        "run_id",
        outcome.alias("outcome"),
        current_renewal.alias("before_date"),
        when(outcome == "finished", col("target"))
        .otherwise(current_renewal)
        .alias("after_date"),
    )


def plan_undo(images: DataFrame, services: DataFrame) -> DataFrame:
    """Return how many shifts can be ``undone`` for each shifted service, and the resulting date.

    Shifts form a chain when each starts from the previous shift's target. The latest chain is
    rolled back in full if the current date equals its final target; otherwise nothing is undone.
    """
    shifts = get_shift_images(images).select(
        "service_id", *IMAGE_ORDER, "before_date", "target"
    )
    is_chain_start = ~holds(col("previous.target") == col("before_date"))
    start_position = when(is_chain_start, col("position"))
    chains = (
        add_sequence_columns(shifts, ["service_id"], IMAGE_ORDER)
        .groupBy("service_id")
        .agg(
            count("*").alias("images"),
            (count("*") - F.max(start_position) + 1).alias("chain_length"),
            max_by("before_date", start_position).alias("chain_from"),
            max_by("target", "position").alias("chain_to"),
        )
    )
    can_undo = col("before_date") == col("chain_to")
    return chains.join(renewal_dates(services, "before_date"), "service_id").select(
        "service_id",
        "images",
        when(can_undo, col("chain_length")).otherwise(0).alias("undone"),
        "before_date",
        when(can_undo, col("chain_from"))
        .otherwise(col("before_date"))
        .alias("after_date"),
    )


def classify_revocations(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Return the ``outcome`` of revoking each shift made by the given applied requests.

    A shift of a null date is ``no_date``. A shift that a later run reset is ``superseded``, since
    the reset already removed its days. Relies on history ids increasing with each run.
    """
    request_runs = requests.select("request_id", col("history_id").alias("run_id"))
    resets = images.filter(col("kind").isin(*RESET_KINDS)).dropna(
        subset="date_last_renewed"
    )
    latest_resets = resets.groupBy("service_id").agg(F.max("run_id").alias("reset_by"))
    outcome = (
        when(col("before_date").isNull(), "no_date")
        .when(col("reset_by") > col("run_id"), "superseded")
        .otherwise("revoked")
    )
    return (
        get_shift_images(images)
        .join(request_runs, "run_id")
        .join(latest_resets, "service_id", "left")
        .select(
            "request_id",
            "service_id",
            "shift_days",
            col("before_date").alias("image_date"),
            outcome.alias("outcome"),
        )
    )


def plan_revocation(outcomes: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per service with revoked shifts, with the ``shift_days`` that offset them."""
    revoked = outcomes.filter(col("outcome") == "revoked")
    totals = revoked.groupBy("service_id").agg(
        (-F.sum("shift_days")).alias("shift_days")
    )
    totals_with_dates = totals.join(
        renewal_dates(services, "before_date"), "service_id"
    )
    return totals_with_dates.withColumn(
        "after_date", add_days(col("before_date"), col("shift_days"))
    )


def plan_reversal(extension_plan: DataFrame, services: DataFrame) -> DataFrame:
    """Return the ``outcome`` of rolling back each date affected by an extension.

    A date is ``reverted`` only if it still equals the value the extension wrote. Any other was
    modified by another writer and is ``kept``, unless the service has been ``deleted``.
    """
    affected = extension_plan.filter(reset_reason().isNotNull() | col("shifted"))
    current_renewal = col("date_renews")
    can_revert = holds(current_renewal == col("after_date"))
    outcome = (
        when(isnull("found"), "deleted").when(can_revert, "reverted").otherwise("kept")
    )
    return join_current_services(affected, services).select(
        "service_id",
        outcome.alias("outcome"),
        current_renewal.alias("before_date"),
        when(can_revert, col("before_date"))
        .otherwise(current_renewal)
        .alias("after_date"),
    )
