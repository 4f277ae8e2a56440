"""Compute extension steps and apply the resulting renewal dates to the services table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from termshift.campaigns import Extension
from termshift.errors import ReconciliationError
from termshift.functions.dates import add_days, days_between
from termshift.functions.rules import (
    gap_days,
    holds,
    is_part_paid,
    limit_days,
    not_canceled,
    will_renew,
)
from termshift.operators.joins import cross_join_totals
from termshift.operators.packages import count_packages
from termshift.operators.scope import (
    get_services_in_scope,
    left_join_in_scope,
    with_plan,
)
from termshift.operators.unpaid import unpaid_links
from termshift.sources.tables import Tables


def build_extension_steps(
    renewal_date: Column,
    reset_unpaid: Column,
    reset_abnormal: Column,
    shift: Column,
    days: Column,
) -> dict[str, Column]:
    """Build column expressions for the three sequential steps of a renewal date extension.

    1. Reset an unpaid renewal to ``date_last_renewed``, if that is not null.
    2. Apply the same reset if the date is further ahead than the service's pricing plan allows.
    3. Shift the resulting date by ``days``, if it is not null.

    ``reset_unpaid``, ``reset_abnormal`` and ``shift`` enable the respective steps. Input rows must
    include the pricing plan columns.
    """
    last_renewed = col("date_last_renewed")
    unpaid_fixed = holds(reset_unpaid) & last_renewed.isNotNull()
    after_unpaid = when(unpaid_fixed, last_renewed).otherwise(renewal_date)
    abnormal = holds(col("has_plan") & (gap_days(after_unpaid) > limit_days()))
    abnormal_fixed = reset_abnormal & abnormal
    after_fixes = when(unpaid_fixed | abnormal_fixed, last_renewed).otherwise(
        renewal_date
    )
    shifted = shift & after_unpaid.isNotNull()
    return {
        "unpaid_fixed": unpaid_fixed,
        "after_unpaid": after_unpaid,
        "abnormal": abnormal,
        "abnormal_fixed": abnormal_fixed,
        "after_fixes": after_fixes,
        "shifted": shifted,
        "after_date": add_days(after_fixes, when(shifted, days).otherwise(0)),
    }


def get_campaign_unpaid_links(tables: Tables, campaign: Extension) -> DataFrame:
    """Return the unpaid links for the services in a campaign's scope."""
    return unpaid_links(
        tables, get_services_in_scope(tables, campaign.keyword, campaign.exclude_ids)
    )


def plan_extension(tables: Tables, campaign: Extension, unpaid: DataFrame) -> DataFrame:
    """Return each in-scope service with ``before_date`` and :func:`build_extension_steps` columns.

    The steps depend only on the service row, its pricing plan and whether it has an unpaid link, so
    all three are computed in a single pass without materializing intermediate tables.
    """
    link_counts = unpaid.groupBy("service_id").agg(count("*").alias("unpaid_links"))
    services = with_plan(
        get_services_in_scope(tables, campaign.keyword, campaign.exclude_ids),
        tables,
        "left",
    )
    steps = build_extension_steps(
        col("date_renews"),
        reset_unpaid=lit(campaign.fix_unpaid) & col("unpaid_links").isNotNull(),
        reset_abnormal=lit(campaign.fix_abnormal),
        shift=lit(campaign.days is not None) & not_canceled(campaign.as_of),
        days=lit(campaign.days),
    )
    return services.join(link_counts, "service_id", "left").select(
        "service_id",
        "client_id",
        "package_id",
        "has_plan",
        "term",
        "period",
        "unpaid_links",
        "date_last_renewed",
        "date_canceled",
        col("date_renews").alias("before_date"),
        will_renew(campaign.as_of).alias("eligible_at_start"),
        *(column.alias(name) for name, column in steps.items()),
    )


def reset_reason() -> Column:
    """Return the reason an extension plan row was reset, or null if it was not reset."""
    return when(col("unpaid_fixed"), "unpaid").when(col("abnormal_fixed"), "abnormal")


def summarize_extension(
    tables: Tables, campaign: Extension, unpaid: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return a single row of summary metrics for an extension.

    The ``*_verified``, ``matched`` and ``mismatched`` counts are derived from ``after_date``, so
    they can also be computed on the output of :func:`with_written_dates`.
    """
    shifted = col("shifted")
    after_date = col("after_date")
    before_shift = add_days(
        after_date, when(shifted, -(campaign.days or 0)).otherwise(0)
    )
    was_reset = holds(before_shift == col("date_last_renewed")).cast("bigint")
    shift_matches = holds(days_between("after_fixes", after_date) == lit(campaign.days))
    fix_unpaid = lit(campaign.fix_unpaid)
    count_refunds = count_distinct if campaign.refund_once else count
    invoice_metrics = unpaid.agg(
        count("*").alias("unpaid_links"),
        count_refunds(when(fix_unpaid & is_part_paid(), col("invoice_id"))).alias(
            "refunds"
        ),
        count_distinct(when(fix_unpaid, col("invoice_id"))).alias("invoices_voided"),
    )
    date_metrics = plan.agg(
        count_if("eligible_at_start").alias("eligible_at_start"),
        F.sum(when(fix_unpaid, col("unpaid_links") * was_reset)).alias(
            "unpaid_verified"
        ),
        count_if("abnormal").alias("abnormal"),
        F.sum(when(col("abnormal_fixed"), was_reset)).alias("abnormal_verified"),
        count_if(shifted).alias("shifted"),
        F.sum(when(shifted, shift_matches.cast("bigint"))).alias("matched"),
        F.sum(when(shifted, (~shift_matches).cast("bigint"))).alias("mismatched"),
        F.min(when(shifted, col("after_fixes"))).alias("earliest_before"),
        F.max(when(shifted, col("after_fixes"))).alias("latest_before"),
        F.min(when(shifted, after_date)).alias("earliest_after"),
        F.max(when(shifted, after_date)).alias("latest_after"),
    )
    package_count = count_packages(
        tables["package_names"], campaign.keyword, campaign.exclude_ids
    )
    ordered_columns = [
        "packages",
        "eligible_at_start",
        *invoice_metrics.columns,
        *date_metrics.columns[1:],
    ]
    return cross_join_totals(package_count, invoice_metrics, date_metrics).select(
        *ordered_columns
    )


def filter_changed_dates(plan: DataFrame) -> DataFrame:
    """Return the plan rows whose ``after_date`` differs from ``before_date`` (null-safe)."""
    return plan.filter(~col("before_date").eqNullSafe(col("after_date")))


def apply_dates(
    services: DataFrame, plan: DataFrame, offers: DataFrame | None = None
) -> DataFrame:
    """Update ``date_renews`` to the plan's ``after_date``, leaving all other values unchanged.

    The plan must have at most one row per ``service_id``. See :func:`left_join_in_scope` for
    ``offers``.
    """
    updates = filter_changed_dates(plan).select(
        col("service_id").alias("id"), struct("after_date").alias("_new")
    )
    renewal_date = when(isnull("_new"), col("date_renews")).otherwise(
        col("_new.after_date")
    )
    return (
        left_join_in_scope(services, updates, offers)
        .withColumn("date_renews", renewal_date)
        .drop("_new")
    )


def get_before_after_dates(
    services: DataFrame, plan: DataFrame, offers: DataFrame, *flag_columns: str
) -> DataFrame:
    """Return every written service with its dates before and after the plan, plus plan flags."""
    planned = plan.select("service_id", struct("before_date", *flag_columns)).toDF(
        "id", "_plan"
    )
    after_date = col("date_renews")
    return left_join_in_scope(services, planned, offers).select(
        col("id").alias("service_id"),
        when(isnull("_plan"), after_date)
        .otherwise(col("_plan.before_date"))
        .alias("before_date"),
        after_date.alias("after_date"),
        *(holds(col("_plan")[flag]).alias(flag) for flag in flag_columns),
    )


def renewal_dates(services: DataFrame, alias: str) -> DataFrame:
    """Select ``service_id`` and the renewal date, renamed to ``alias``, from a services table."""
    return services.select(
        col("id").alias("service_id"), col("date_renews").alias(alias)
    )


def with_written_dates(plan: DataFrame, services: DataFrame) -> DataFrame:
    """Replace the plan's ``after_date`` with the actual date in the written services table."""
    return plan.drop("after_date").join(
        renewal_dates(services, "after_date"), "service_id", "left"
    )


def verify_written_dates(plan: DataFrame, services: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any written date differs from the planned ``after_date``."""
    written = with_written_dates(
        plan.withColumn("planned", col("after_date")), services
    )
    if mismatch_count := written.filter(
        ~col("planned").eqNullSafe(col("after_date"))
    ).count():
        raise ReconciliationError(
            f"{mismatch_count} written dates are not the planned ones"
        )
