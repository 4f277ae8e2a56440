"""Compensation job: extend the renewal dates of services affected by a server outage."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from termshift.campaigns import Compensation
from termshift.operators import audit
from termshift.operators.images import build_before_images
from termshift.operators.ordering import replicate_rows
from termshift.operators.packages import require_packages
from termshift.operators.renewals import get_before_after_dates
from termshift.operators.scope import get_keyword_offers
from termshift.operators.servers import (
    count_server_matches,
    with_server_position,
    plan_compensation,
    summarize_compensation,
)
from termshift.plans.steps import HISTORY, history_log, prepare, write_and_reconcile
from termshift.sources.schemas import CATALOG_TABLES
from termshift.sources.stored import Rows
from termshift.sources.warehouse import Run, Warehouse, open_tables, open_warehouse

DEFAULT_COMPENSATION = Compensation()
_INPUT_TABLES = (*CATALOG_TABLES, "services", "service_fields")


def run_compensation(
    warehouse: Warehouse,
    campaign: Compensation,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> Run:
    """Apply a compensation to the current warehouse version and publish a new version.

    If no services are selected, the run is logged but no version is published.
    """
    run = warehouse.start("compensate", run_id, asdict(campaign), stop_after)
    tables = run.tables
    require_packages(tables["package_names"], campaign.keyword)
    history_id = prepare(
        run, _INPUT_TABLES, hits=lambda: count_server_matches(tables, campaign)
    )

    matches = run.output("hits")
    run_metadata = (history_id, campaign.as_of)
    plan = run.step("plan", plan_compensation(matches, campaign.days))
    audit_steps = _build_audit_steps(run, campaign, plan)

    def build_history_log() -> DataFrame:
        listings = replicate_rows(
            audit.compensation_listings(tables, matches, campaign.days), col("hits")
        )
        return history_log(run, *run_metadata, audit.listing_events(listings))

    if plan.isEmpty():
        run.parallel_steps(**audit_steps)
    else:
        plan_per_field = replicate_rows(plan, col("hits"))
        images = build_before_images(
            plan_per_field, *run_metadata, "compensate", shift_days=campaign.days
        )
        offers = get_keyword_offers(tables, campaign.keyword)
        write_and_reconcile(
            run, plan, images, offered=offers, run_logs=build_history_log, **audit_steps
        )
        run.publish(replace=["services"], append=HISTORY)
    _write_audit_log(run, campaign)
    return run


def _build_audit_steps(
    run: Run, campaign: Compensation, plan: DataFrame
) -> dict[str, Rows]:
    """Build the steps that feed the audit log. Both listings are numbered in a single sort."""
    listings = audit.compensation_listings(
        run.tables, run.output("hits"), campaign.days
    )
    return {
        "summary": lambda: summarize_compensation(run.tables, campaign, plan),
        "listings": lambda: with_server_position(listings, "event"),
    }


def _write_audit_log(run: Run, campaign: Compensation) -> DataFrame:
    packages = audit.package_events(run.tables, campaign.keyword)
    listings = audit.listing_events(run.output("listings"))
    return run.step(
        "audit_log", audit.build_run_log(run, run.output("summary"), packages, listings)
    )


def compensate_campaign(
    spark: SparkSession,
    data_dir: str,
    campaign: Compensation = DEFAULT_COMPENSATION,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run and publish a compensation.

    Returns every service with a ``selected`` flag and its renewal date before and after the run.
    """
    run = run_compensation(open_warehouse(spark, data_dir, out_dir), campaign, run_id)
    plan = run.output("plan").withColumn("selected", lit(True))
    offers = get_keyword_offers(run.tables, campaign.keyword)
    services = get_before_after_dates(run.result["services"], plan, offers, "selected")
    return services.select("service_id", "selected", "before_date", "after_date")


def compensate_campaign_summary(
    spark: SparkSession, data_dir: str, campaign: Compensation = DEFAULT_COMPENSATION
) -> DataFrame:
    """Return a single row of summary counts to review before running a compensation."""
    tables = open_tables(spark, data_dir)
    plan = plan_compensation(count_server_matches(tables, campaign), campaign.days)
    return summarize_compensation(tables, campaign, plan)


def compensate_campaign_audit_log(
    spark: SparkSession,
    data_dir: str,
    campaign: Compensation = DEFAULT_COMPENSATION,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Dry-run a compensation and write its audit log without modifying the billing tables.

    Returns the log's listings before and after the shift, each numbered in server order.
    """
    run = open_warehouse(spark, data_dir, out_dir).start(
        "compensate_dry", run_id, asdict(campaign)
    )
    matches = run.step("hits", count_server_matches(run.tables, campaign))
    run.parallel_steps(
        **_build_audit_steps(run, campaign, plan_compensation(matches, campaign.days))
    )
    listings = _write_audit_log(run, campaign).filter(col("list_position").isNotNull())
    return listings.select(
        "event",
        "list_position",
        "service_id",
        "server_id",
        "package_name",
        coalesce("before_date", "after_date").alias("date_renews"),
    )
