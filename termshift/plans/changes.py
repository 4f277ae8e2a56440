"""Jobs that process the CDC feed of changes made by other writers since the services snapshot.

A merge publishes ``service_deletions`` alongside ``services``. It holds a tombstone for each
service whose latest change is a delete, so a late-arriving older change cannot reinsert it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termshift.campaigns import validate_days
from termshift.defaults import AS_OF, DAYS, KEYWORD
from termshift.errors import NotFound
from termshift.functions.rules import is_delete
from termshift.operators.changes import (
    date_history,
    latest_changes,
    merge_latest_changes,
    plan_shifts_with_conflict_check,
)
from termshift.operators.images import build_before_images
from termshift.operators.scope import get_keyword_offers
from termshift.plans.steps import (
    HISTORY,
    history_entry,
    history_logs,
    next_history_id,
    write_and_reconcile,
)
from termshift.sources.warehouse import Run, Warehouse, open_warehouse

_DELETIONS_TABLE = "service_deletions"


def _write_latest_changes(run: Run, changes: DataFrame) -> DataFrame:
    tombstones = run.tables.get(_DELETIONS_TABLE)
    all_changes = changes if tombstones is None else changes.unionByName(tombstones)
    return run.step("latest_changes", latest_changes(all_changes))


def merge_changes(run: Run, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes, which may arrive out of order, and return the published services."""
    latest = _write_latest_changes(run, changes)
    run.parallel_steps(
        services=merge_latest_changes(run.tables["services"], latest),
        service_deletions=latest.filter(is_delete()),
    )
    return run.publish(replace=["services", _DELETIONS_TABLE])["services"]


def merge_service_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge the CDC feed into the services snapshot and return the merged table."""
    run = open_warehouse(spark, data_dir, out_dir).start("merge_changes", run_id)
    return merge_changes(run, run.tables["service_changes"])


def publish_with_conflict_check(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    days: int = DAYS,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply an extension planned on the snapshot to the current services, skipping conflicts.

    A service that has since been deleted, become ineligible or had its date changed is not shifted
    and is recorded in the run's ``held_back`` output. Returns the outcome for every planned service.
    """
    validate_days(days)
    parameters = {"keyword": keyword, "days": days, "as_of": as_of}
    run = open_warehouse(spark, data_dir, out_dir).start(
        "extend_checked", run_id, parameters
    )
    tables = run.tables
    latest = _write_latest_changes(run, tables["service_changes"])
    current_services = run.step(
        "merged", merge_latest_changes(tables["services"], latest)
    )
    plan = run.step(
        "plan",
        plan_shifts_with_conflict_check(tables, current_services, keyword, days, as_of),
    )
    is_applied = col("outcome") == "applied"
    history_metadata = (next_history_id(tables), as_of)
    before_images = build_before_images(
        plan.filter(is_applied), *history_metadata, "extend", shift_days=days
    )
    write_and_reconcile(
        run,
        plan,
        before_images,
        offered=get_keyword_offers(tables, keyword),
        onto=current_services,
        service_deletions=latest.filter(is_delete()),
        held_back=plan.filter(~is_applied),
        run_logs=lambda: history_logs(
            history_entry(run, *history_metadata), before_images
        ),
    )
    run.publish(replace=["services", _DELETIONS_TABLE], append=HISTORY)
    return plan.drop("before_date").withColumnRenamed("after_date", "published_date")


def _find_unmerged_services(*warehouses: Warehouse) -> DataFrame:
    """Return the latest pre-merge version of services from the first warehouse that has one."""
    for warehouse in filter(lambda warehouse: warehouse.has_version(0), warehouses):
        for version in range(warehouse.current_version(), -1, -1):
            if _DELETIONS_TABLE not in (tables := warehouse.tables(version)).published:
                return tables["services"]
    raise NotFound("every version of services has had changes merged into it")


def renewal_date_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish ``date_history``, the validity intervals of each service's renewal dates (SCD Type 2).

    The history starts from the services snapshot taken at ``as_of`` and supports point-in-time
    audits. It is unaffected by merging the changes into services.
    """
    run = open_warehouse(spark, data_dir, out_dir).start(
        "date_history", run_id, {"as_of": as_of}
    )
    services = _find_unmerged_services(run.warehouse, Warehouse(spark, data_dir))
    run.step(
        "date_history", date_history(services, run.tables["service_changes"], as_of)
    )
    return run.publish(replace=["date_history"])["date_history"]
