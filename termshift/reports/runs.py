"""Audits of previous runs, based on their before-images and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, min_by, when

from termshift.functions import log_lines
from termshift.operators.images import (
    DUPLICATE_WINDOW_HOURS,
    reconcile_shifts,
    get_shift_images,
    find_duplicate_shifts,
    verify_resets,
)
from termshift.operators.joins import prepare_for_skew_join
from termshift.operators.packages import with_listed_flag
from termshift.operators.scope import get_all_services, get_offers, with_offer
from termshift.sources.warehouse import open_tables


def verify_date_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that match their reset target, per previous run and reset type."""
    tables = open_tables(spark, data_dir)
    return verify_resets(tables["before_images"], tables["services"])


def reconcile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that equal their before-image plus the requested days, per previous shift.

    Subsequent renewals and runs appear as mismatches.
    """
    tables = open_tables(spark, data_dir)
    return reconcile_shifts(tables["before_images"], tables["services"])


def repeated_shifts(
    spark: SparkSession, data_dir: str, *, hours: int = DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """Find services with a duplicate shift within ``hours``, for example from a rerun.

    ``stacked`` indicates that the first shift had been applied, so the service was shifted twice.
    """
    return find_duplicate_shifts(open_tables(spark, data_dir)["before_images"], hours)


def run_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged run with its time range, line counts, shift days and outcome."""
    line = col("line")
    # Parse lines into flags before deduplicating to avoid shuffling the raw text.
    parsed_lines = open_tables(spark, data_dir)["run_logs"].select(
        "run_id",
        "line_no",
        "logged_at",
        log_lines.has_listing_prefix(line, "BEFORE").alias("is_before"),
        log_lines.has_listing_prefix(line, "AFTER").alias("is_after"),
        (line == log_lines.END_LINE).alias("is_end"),
        log_lines.shift_days(line).alias("days"),
    )
    days_line_no = when(col("days").isNotNull(), col("line_no"))
    outcome = (
        when(bool_or("is_end"), "finished")
        .when(bool_or("is_after"), "stopped_after_update")
        .otherwise("stopped_unconfirmed")
    )
    return (
        parsed_lines.distinct()
        .groupBy("run_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_logged_at"),
            count("*").alias("lines"),
            count_if("is_before").alias("before_lines"),
            count_if("is_after").alias("after_lines"),
            min_by("days", days_line_no).alias("shift_days"),
            outcome.alias("outcome"),
        )
    )


def unlogged_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services in a run's before-image but missing from its log, with the likely cause."""
    tables = open_tables(spark, data_dir)
    logs, line = tables["run_logs"], col("line")
    shifted_services = (
        get_shift_images(tables["before_images"])
        .select("run_id", "service_id")
        .distinct()
    )
    logged_services = logs.filter(log_lines.has_listing_prefix(line, "BEFORE")).select(
        "run_id", log_lines.service_id(line).alias("service_id")
    )
    logged_runs = logs.select("run_id", lit(True).alias("has_log")).distinct()
    unlogged_services = (
        shifted_services.join(
            logged_services.distinct(), ["run_id", "service_id"], "left_anti"
        )
        .join(prepare_for_skew_join(logged_runs), "run_id", "left")
        .join(get_all_services(tables), "service_id", "left")
    )
    offers = with_listed_flag(get_offers(tables), tables["package_names"])
    cause = (
        when(col("has_log").isNull(), "no_log")
        .when(col("package_id").isNull(), "unknown_package")
        .when(~col("is_listed"), "no_english_name")
        .otherwise("line_lost")
    )
    return with_offer(unlogged_services, offers, "left").select(
        "run_id", "service_id", "package_id", cause.alias("cause")
    )
