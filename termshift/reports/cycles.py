"""Reports on renewal dates that are overdue or too far ahead of their billing cycle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile_approx, when

from termshift.defaults import AS_OF, KEYWORD
from termshift.functions.dates import (
    catch_up_by_days,
    catch_up_by_months,
    timestamp_ntz_literal,
)
from termshift.functions.rules import (
    TOLERANCE_DAYS,
    cycle_days,
    cycle_months,
    gap_days,
    has_known_period,
    limit_days,
    not_canceled,
)
from termshift.operators.scope import (
    active_services,
    get_services_in_scope,
    get_offers,
    compute_renewal_gaps,
    with_offer,
    with_plan,
)
from termshift.sources.tables import Tables
from termshift.sources.warehouse import open_tables


def _get_services_with_plan(services: DataFrame, tables: Tables) -> DataFrame:
    """Join services to their billing plan, dropping services without one."""
    return with_plan(with_offer(services, get_offers(tables)), tables)


def abnormal_services(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    tolerance: int = TOLERANCE_DAYS,
) -> DataFrame:
    """Return active services for ``keyword`` whose renewal gap exceeds their cycle's limit."""
    tables = open_tables(spark, data_dir)
    services = with_plan(get_services_in_scope(tables, keyword), tables)
    return services.filter(gap_days() > limit_days(tolerance)).select(
        "service_id",
        "date_last_renewed",
        "date_renews",
        gap_days().alias("gap_days"),
        limit_days(tolerance).alias("limit_days"),
        "period",
        "term",
    )


def abnormal_tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[int] = (0, 7, 15, 30, 60, 90),
) -> DataFrame:
    """Count the services that would be reset and the days lost, by billing period and tolerance.

    Services are pre-aggregated by period, term and gap, so additional tolerances are cheap.
    """
    tables = open_tables(spark, data_dir)
    histogram = (
        _get_services_with_plan(compute_renewal_gaps(tables), tables)
        .groupBy("period", "term", "gap_days")
        .count()
    )
    period = when(has_known_period(), col("period")).otherwise("other")
    over_limit = col("gap_days") > limit_days(col("tolerance_days"))
    return (
        histogram.withColumn("tolerance_days", explode(lit(sorted(set(tolerances)))))
        .withColumn("flagged", when(over_limit, col("count")).otherwise(0))
        .groupBy(period.alias("period"), "tolerance_days")
        .agg(
            F.sum("count").alias("services"),
            F.sum("flagged").alias("flagged"),
            F.sum(col("flagged") * col("gap_days")).alias("days_lost"),
        )
    )


def approx_renewal_gap_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 renewal gap for each billing cycle.

    Each result is an observed gap with a relative rank error of at most 1 / ``accuracy``.
    """
    tables = open_tables(spark, data_dir)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("gap_days", list(probabilities.values()), accuracy)
    return (
        _get_services_with_plan(compute_renewal_gaps(tables), tables)
        .groupBy("period", "term")
        .agg(
            count("*").alias("services"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def renewal_catch_up(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the billing cycles needed to bring each overdue service up to date.

    Cycles use calendar arithmetic rather than the nominal lengths of the abnormal-date rule.
    """
    tables = open_tables(spark, data_dir)
    due_date = col("date_renews")
    as_of_ts = timestamp_ntz_literal(as_of)
    overdue = active_services(tables).filter(
        (due_date <= as_of_ts) & not_canceled(as_of)
    )
    catch_up = when(
        cycle_months().isNull(), catch_up_by_days(due_date, cycle_days(), as_of_ts)
    )
    return (
        _get_services_with_plan(overdue, tables)
        .filter(cycle_days() > 0)
        .withColumn(
            "catch_up",
            catch_up.otherwise(catch_up_by_months(due_date, cycle_months(), as_of_ts)),
        )
        .select("service_id", "date_renews", "catch_up.*")
    )
