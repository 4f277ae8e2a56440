"""Reports on which services are eligible for an extension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when, xxhash64

from termshift.campaigns import Extension
from termshift.defaults import AS_OF, DAYS, KEYWORD
from termshift.functions.dates import add_days
from termshift.functions.rules import holds, is_active, not_canceled
from termshift.operators.ordering import numbered
from termshift.operators.packages import with_listed_flag, with_listing_name
from termshift.operators.renewals import get_campaign_unpaid_links, plan_extension
from termshift.operators.scope import (
    get_all_services,
    eligible,
    get_offers,
    summarize_renewals_by_package,
    with_keyword_flag,
    with_offer,
)
from termshift.sources.warehouse import open_tables


def eligible_services(
    spark: SparkSession, data_dir: str, campaign: Extension = Extension()
) -> DataFrame:
    """Return all services an extension would shift, including those omitted from listings.

    If ``eligible_at_start`` is false, the service has no renewal date until the unpaid invoice
    cleanup sets one.
    """
    tables = open_tables(spark, data_dir)
    plan = plan_extension(tables, campaign, get_campaign_unpaid_links(tables, campaign))
    return plan.filter("shifted").select(
        "service_id",
        "client_id",
        "package_id",
        "before_date",
        "after_date",
        "eligible_at_start",
    )


def eligible_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the eligible service count and the earliest and latest renewal date per package.

    The grand total row has a null ``package_id`` and is present even if no services are eligible.
    """
    package_summary = summarize_renewals_by_package(
        eligible(open_tables(spark, data_dir), keyword, as_of)
    )
    total = package_summary.agg(
        coalesce(F.sum("services"), lit(0)).alias("services"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    return package_summary.unionByName(total, allowMissingColumns=True)


def service_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List eligible services with their English package name, numbered by renewal date."""
    tables = open_tables(spark, data_dir)
    services = with_listing_name(
        eligible(tables, keyword, as_of), tables["package_names"]
    )
    listing = services.select("service_id", "package_name", "date_renews")
    sort_cols = ["date_renews", "service_id", "package_name"]
    # Duplicate rows only come from duplicate catalog names, so there is no need to count them.
    return numbered(listing, sort_cols, "list_position", copies=lit(1))


def eligibility_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the reason each service is or is not eligible for an extension.

    ``eligible_unlisted`` services would be shifted but are omitted from listings because their
    package has no English name.
    """
    tables = open_tables(spark, data_dir)
    catalog = with_listed_flag(get_offers(tables), tables["package_names"])
    services = with_offer(
        get_all_services(tables), with_keyword_flag(catalog, tables, keyword), "left"
    )
    reason = (
        when(col("package_id").isNull(), "unknown_pricing")
        .when(~col("has_keyword"), "other_package")
        .when(~holds(is_active()), "not_active")
        .when(col("date_renews").isNull(), "no_renewal_date")
        .when(~not_canceled(as_of), "canceled")
        .when(~col("is_listed"), "eligible_unlisted")
        .otherwise("eligible")
    )
    return services.select("service_id", "package_id", reason.alias("reason"))


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    per_package: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic sample of eligible services, stratified by package, for manual review.

    Selects the services with the lowest seeded hash of their ID, so the sample is unbiased and
    independent of row order. Spark applies the per-package limit in each task before the shuffle,
    which keeps skewed packages cheap.
    """
    services = eligible(open_tables(spark, data_dir), keyword, as_of)
    package_counts = services.groupBy("package_id").agg(count("*").alias("population"))
    sample_window = Window.partitionBy("package_id").orderBy(
        xxhash64(lit(seed), "service_id")
    )
    ranked_services = services.withColumn("draw", row_number().over(sample_window))
    return (
        ranked_services.filter(col("draw") <= per_package)
        .join(package_counts, "package_id")
        .select(
            "service_id",
            "package_id",
            "population",
            "date_renews",
            add_days(col("date_renews"), days).alias("expected_date"),
        )
    )
