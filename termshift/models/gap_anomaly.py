"""Detect renewal dates that are abnormally far ahead, without relying on plan data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
)

from termshift.functions.rules import holds, limit_days
from termshift.operators.scope import (
    get_offers,
    compute_renewal_gaps,
    with_offer,
    with_plan,
)
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables

# Minimum number of services for an offer's typical gap to count as a real billing cycle.
ESTABLISHED_SERVICES = 10


def _compute_baseline_gaps(gaps: DataFrame, established_services: int) -> DataFrame:
    """Compute the baseline gap, ``usual_gap``, for each ``pricing_id``.

    The baseline is the lower quartile, which tolerates more outliers than the median because dates
    only drift forward. Gaps closed by a reset say nothing about the cycle and are excluded. A rare
    offer's quartile may itself be an outlier, so it is rounded down to the nearest cycle seen in
    established offers. Those cycles are distinct day counts, so there are few to collect.
    """
    quartiles = materialize(
        gaps.filter(col("gap_days") > 0)
        .groupBy("pricing_id")
        .agg(
            percentile_approx("gap_days", 0.25).alias("quartile"),
            count("*").alias("size"),
        )
    )
    established_offers = quartiles.filter(col("size") >= established_services)
    cycles = lit(established_offers.agg(collect_set("quartile")).first()[0]).cast(
        "array<int>"
    )
    nearest_cycle = array_max(F.filter(cycles, lambda cycle: cycle <= col("quartile")))
    return quartiles.select(
        "pricing_id", coalesce(nearest_cycle, "quartile").alias("usual_gap")
    )


def score_gaps(
    gaps: DataFrame, established_services: int = ESTABLISHED_SERVICES
) -> DataFrame:
    """Add ``score``, the number of days by which ``gap_days`` exceeds the offer's baseline."""
    excess_days = col("gap_days") - coalesce("usual_gap", lit(0))
    gaps_with_baseline = with_offer(
        gaps, _compute_baseline_gaps(gaps, established_services), "left"
    )
    return gaps_with_baseline.withColumn("score", excess_days.cast("double")).drop(
        "usual_gap"
    )


def renewal_gap_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    established_services: int = ESTABLISHED_SERVICES
) -> DataFrame:
    """Score active services by how far their renewal gap exceeds that of comparable services.

    The baseline is learned from the services themselves, so it works even if a plan is missing or
    wrong. Offers with fewer than ``established_services`` services take their baseline from larger
    offers. ``over_limit`` is the result of the plan-based rule, included only for comparison.
    """
    tables = open_tables(spark, data_dir)
    gaps = score_gaps(compute_renewal_gaps(tables), established_services)
    scored = with_offer(gaps, get_offers(tables), "left")
    over_limit = holds(col("has_plan") & (col("gap_days") > limit_days()))
    return with_plan(scored, tables, "left").select(
        "service_id", "gap_days", "score", over_limit.alias("over_limit")
    )
