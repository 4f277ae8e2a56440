"""Predict which services will be cancelled within six months."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    sequence,
    struct,
    transform,
    try_divide,
)

from termshift.functions.dates import add_days, days_between, timestamp_ntz_literal
from termshift.functions.rules import holds
from termshift.models.fitting import fit_risk, lift
from termshift.operators.scope import (
    get_all_services,
    get_offers,
    with_offer,
    with_plan,
)
from termshift.sources.scratch import materialize
from termshift.sources.tables import Tables
from termshift.sources.warehouse import open_tables

CUTOFF = datetime(2026, 1, 1)
HORIZON_DAYS = 180

_OFFER_FEATURES = ["cycle_lift", "package_lift"]


def build_historical_snapshots(services: DataFrame, cutoff: datetime) -> DataFrame:
    """Snapshot the services active at the start of each prediction horizon before ``cutoff``."""
    num_horizons = ceil(
        days_between("date_added", timestamp_ntz_literal(cutoff)) / HORIZON_DAYS
    )
    horizon_offsets = sequence(lit(1), greatest(num_horizons, lit(1)))
    start_dates = transform(
        horizon_offsets,
        lambda n: add_days(timestamp_ntz_literal(cutoff), -n * HORIZON_DAYS),
    )
    return _snapshot_active_services(services, start_dates)


def _snapshot_active_services(services: DataFrame, start_dates: Column) -> DataFrame:
    """Return the services active at each start date, labelled by cancellation within the horizon."""
    start = col("start")
    canceled_at = col("date_canceled")
    is_active = (col("date_added") < start) & ~holds(canceled_at < start)
    return (
        services.withColumn("start", explode(start_dates))
        .filter(is_active)
        .select(
            "service_id",
            "pricing_id",
            log(days_between("date_added", start) + 30).alias("tenure"),
            holds(canceled_at < add_days(start, HORIZON_DAYS)).alias("canceled"),
        )
    )


def _offer_features(history: DataFrame, tables: Tables) -> DataFrame:
    """Compute the billing cycle lift and the residual package lift for each ``pricing_id``."""
    outcomes = history.groupBy("pricing_id").agg(
        count("*").alias("seen"), count_if("canceled").alias("lost")
    )
    catalog = with_plan(get_offers(tables), tables, "left").select(
        "pricing_id", "package_id", struct("period", "term").alias("cycle")
    )
    offer_stats = materialize(
        catalog.join(outcomes, "pricing_id", "left").fillna(0, ["seen", "lost"])
    )
    base_rate = (
        offer_stats.agg(try_divide(F.sum("lost"), F.sum("seen"))).first()[0] or 0.0
    )

    expected = col("seen") * base_rate
    cycle_lifts = offer_stats.groupBy("cycle").agg(
        lift(F.sum("lost"), F.sum(expected), prior=20).alias("cycle_lift")
    )
    offer_stats = offer_stats.join(cycle_lifts, "cycle")
    package_lifts = offer_stats.groupBy("package_id").agg(
        lift(F.sum("lost"), F.sum(expected * exp("cycle_lift")), prior=6).alias(
            "package_lift"
        )
    )
    return materialize(
        offer_stats.join(package_lifts, "package_id").select(
            "pricing_id", *_OFFER_FEATURES
        )
    )


def score_services(tables: Tables, cutoff: datetime) -> DataFrame:
    """Predict ``risk`` for each service active at ``cutoff``, using only data known by then.

    The model trains on all earlier horizons, the last of which ends at the cutoff, so later
    cancellations cannot leak into it. Its features are tenure, billing cycle and package.
    """
    services = get_all_services(tables)
    history = build_historical_snapshots(services, cutoff)
    offer_features = _offer_features(history, tables)

    def with_features(df: DataFrame) -> DataFrame:
        return with_offer(df, offer_features, "left").fillna(0.0, _OFFER_FEATURES)

    risk = fit_risk(with_features(history), ["tenure", *_OFFER_FEATURES], "canceled")
    active_services = with_features(
        _snapshot_active_services(services, array(timestamp_ntz_literal(cutoff)))
    )
    return active_services.select("service_id", risk.alias("risk"), "canceled")


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each service's six-month cancellation probability and its actual outcome.

    Goodwill extensions are most effective for high-risk services.
    """
    return score_services(open_tables(spark, data_dir), cutoff)
