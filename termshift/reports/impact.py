"""Reports on the impact of an extension on clients, revenue and the billing calendar."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from termshift.campaigns import Extension, validate_days
from termshift.defaults import AS_OF, DAYS, KEYWORD
from termshift.functions.dates import (
    add_days,
    catch_up_by_days,
    catch_up_by_months,
    days_between,
    timestamp_ntz_literal,
)
from termshift.functions.rules import (
    cycle_days,
    cycle_months,
    gap_days,
    holds,
    is_active,
    limit_days,
    not_canceled,
)
from termshift.operators.joins import prepare_for_skew_join
from termshift.operators.renewals import (
    get_campaign_unpaid_links,
    plan_extension,
    reset_reason,
)
from termshift.operators.scope import eligible, with_plan
from termshift.operators.unpaid import get_renewal_links
from termshift.sources.schemas import MONEY_SUM_TYPE, TIMESTAMP_TYPE
from termshift.sources.warehouse import open_tables


def _sum_if(amount: Column | str, condition: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(when(condition, amount).otherwise(0))


def client_impact_notices(
    spark: SparkSession, data_dir: str, campaign: Extension = Extension()
) -> DataFrame:
    """Summarize an extension per client, including services its resets shorten or make overdue."""
    tables = open_tables(spark, data_dir)
    plan = plan_extension(tables, campaign, get_campaign_unpaid_links(tables, campaign))
    before = col("before_date")
    after = col("after_date")
    now = timestamp_ntz_literal(campaign.as_of)
    was_reset = reset_reason().isNotNull()
    return (
        plan.filter(was_reset | col("shifted"))
        .groupBy("client_id")
        .agg(
            count("*").alias("services"),
            count_if("shifted").alias("extended"),
            count_if(was_reset).alias("reset"),
            count_if(after < before).alias("shortened"),
            count_if((after <= now) & ~holds(before <= now)).alias("newly_overdue"),
            _sum_if(days_between(before, after), before.isNotNull()).alias("net_days"),
            F.min(after).alias("next_renewal"),
        )
    )


def extension_overshoot(
    spark: SparkSession, data_dir: str, campaign: Extension = Extension()
) -> DataFrame:
    """Find services that the extension itself would push past the abnormal-date limit.

    The next cleanup would flag their renewal date as abnormal and reset it, costing the client the
    whole paid cycle. ``safe_days`` is the longest extension that stays within the limit.
    """
    tables = open_tables(spark, data_dir)
    plan = plan_extension(tables, campaign, get_campaign_unpaid_links(tables, campaign))
    safe_days = limit_days() - gap_days("after_fixes")
    crosses_limit = (
        col("has_plan") & (safe_days >= 0) & (gap_days("after_date") > limit_days())
    )
    return plan.filter(crosses_limit).select(
        "service_id",
        "client_id",
        "after_date",
        safe_days.alias("safe_days"),
        gap_days("after_date").alias("days_at_risk"),
    )


def paid_cycles_reset(
    spark: SparkSession, data_dir: str, campaign: Extension = Extension()
) -> DataFrame:
    """Find services that the cleanups would reset although their latest renewal invoice is paid.

    A reset always rolls back the latest cycle, even if the open invoice is an older one, so these
    clients would be billed twice for the same period. A service is excluded if the reset removes
    no time, the shift restores all of it, or the service ends before the next bill.
    """
    tables = open_tables(spark, data_dir)
    plan = plan_extension(tables, campaign, get_campaign_unpaid_links(tables, campaign))
    loses_time = ~holds(
        col("before_date") <= greatest("date_last_renewed", "after_date")
    )
    next_bill_date = greatest(timestamp_ntz_literal(campaign.as_of), "after_date")
    rebilled = plan.filter(loses_time & not_canceled(next_bill_date))
    resets = rebilled.select(
        "service_id", "client_id", reset_reason().alias("reason")
    ).dropna()
    invoices = tables["invoices"].filter(is_active() & col("date_billed").isNotNull())
    invoice_struct = struct("date_billed", "id", "currency", "total", "paid")
    latest_invoices = (
        get_renewal_links(tables["service_invoices"])
        .join(prepare_for_skew_join(resets), "service_id")
        .join(invoices.drop("client_id"), col("invoice_id") == col("id"))
        .groupBy(*resets.columns)
        .agg(F.max(invoice_struct).alias("latest"))
        .select(*resets.columns, "latest.*")
    )
    return latest_invoices.filter(
        (col("paid") >= col("total")) & (col("paid") > 0)
    ).select(*resets.columns, col("id").alias("invoice_id"), "currency", "paid")


def extension_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    days: int = DAYS,
) -> DataFrame:
    """Calculate the cost of an extension's free days per package and currency.

    Services whose plan has no price or no known cycle length are counted as ``unpriced``.
    """
    tables = open_tables(spark, data_dir)
    service_counts = (
        eligible(tables, keyword, as_of).groupBy("package_id", "plan_id").count()
    )
    is_priced = holds(cycle_days() > 0) & col("price").isNotNull()
    cost = col("count") * col("price").cast("double") * days / cycle_days()
    return (
        with_plan(service_counts, tables, "left")
        .groupBy("package_id", "currency")
        .agg(
            F.sum("count").alias("services"),
            _sum_if("count", ~is_priced).alias("unpriced"),
            _sum_if(cost, is_priced).alias("cost"),
        )
    )


def renewal_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    days: int = DAYS,
) -> DataFrame:
    """Count daily renewals before and after an extension, and those deferred as of each day."""
    validate_days(days)
    services = eligible(open_tables(spark, data_dir), keyword, as_of)
    daily_counts = services.groupBy(
        col("date_renews").cast("date").alias("old_day")
    ).count()
    offset = col("offset")
    return (
        daily_counts.withColumn("offset", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("old_day", offset).alias("renewal_day"))
        .agg(
            _sum_if("count", offset == 0).alias("due_before"),
            _sum_if("count", offset == days).alias("due_after"),
            _sum_if("count", offset < days).alias("deferred"),
        )
        .filter(col("due_before") + col("due_after") > 0)
    )


def _count_bills_between(start_date: Column, end_date: Column) -> Column:
    """Count a plan's bills from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    first_due = start_date.cast(TIMESTAMP_TYPE)
    cutoff = date_sub(end_date, 1).cast(TIMESTAMP_TYPE)
    return (
        when(start_date >= end_date, 0)
        .when(
            cycle_months().isNull(),
            catch_up_by_days(first_due, cycle_days(), cutoff)["cycles"],
        )
        .otherwise(catch_up_by_months(first_due, cycle_months(), cutoff)["cycles"])
    )


def billing_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    months: int = 12,
) -> DataFrame:
    """Forecast eligible services' billing per month and currency, before and after an extension.

    Shows when the free days affect revenue. Overdue cycles are all billed in the first month, and
    billing stops at a scheduled cancellation. Plans without a price or a cycle are excluded.
    Services with the same plan, renewal date and end date are projected as a single cohort.
    """
    validate_days(days)
    tables = open_tables(spark, data_dir)
    first_month = trunc(lit(as_of.date()), "month")
    renews_at = col("date_renews")
    canceled_at = col("date_canceled")
    month = col("month")
    # A service is still billed on its cancellation date if it renews at an earlier time of day.
    is_last_day_billable = not_canceled(
        add_days(renews_at, days_between(renews_at, canceled_at))
    )
    end_date = date_add(canceled_at.cast("date"), is_last_day_billable.cast("int"))
    cohorts = (
        eligible(tables, keyword, as_of)
        .groupBy("plan_id", renews_at.cast("date").alias("due"), end_date.alias("ends"))
        .count()
    )

    def count_bills_before(cutoff: Column) -> Column:
        return _count_bills_between(
            date_add("due", col("shift")), least(cutoff, "ends")
        )

    prior_bill_count = when(month > first_month, count_bills_before(month)).otherwise(0)
    amount = col("price") * (col("count") * col("bills"))
    return (
        with_plan(cohorts, tables)
        .filter((cycle_days() > 0) & col("price").isNotNull())
        .withColumn("shift", explode(lit([0, days])))
        .withColumn("ahead", explode(lit(list(range(months))).cast("array<int>")))
        .withColumn("month", add_months(first_month, col("ahead")))
        .withColumn(
            "bills", count_bills_before(add_months(month, 1)) - prior_bill_count
        )
        .groupBy("month", "currency")
        .agg(
            _sum_if(amount, col("shift") == 0)
            .cast(MONEY_SUM_TYPE)
            .alias("billed_before"),
            _sum_if(amount, col("shift") == days)
            .cast(MONEY_SUM_TYPE)
            .alias("billed_after"),
            F.max("bills").alias("bills"),
        )
        .filter(col("bills") > 0)
        .drop("bills")
    )
