"""Batch jobs that process the campaign request queue.

Processed requests are published to ``applied_requests`` together with their changes, so later
runs in the same warehouse skip them. Each request is recorded as a separate run in the run
history, under the ``history_id`` assigned in that table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, row_number

from termshift.functions.dates import add_days
from termshift.operators import audit
from termshift.operators.images import build_before_images
from termshift.operators.renewals import with_written_dates
from termshift.operators.replay import get_cleanup_links, replay_dates
from termshift.operators.requests import (
    APPLIED_REQUESTS_TABLE,
    COMPENSATE,
    match_compensation_services,
    validate_requests,
    plan_grants,
    get_rejected_requests,
    get_request_targets,
    shift_kind,
)
from termshift.operators.unpaid import build_credits_per_link, void
from termshift.plans.steps import (
    HISTORY,
    history_logs,
    next_history_id,
    write_and_reconcile,
)
from termshift.sources.backups import ensure_backup
from termshift.sources.schemas import (
    BILLING_TABLES,
    CATALOG_TABLES,
    ID_TYPE,
    LEDGER_TABLE,
)
from termshift.sources.warehouse import Run, open_warehouse

# Maps each table that requests append to onto the step that produces its rows.
_REQUEST_APPEND_STEPS = HISTORY | {APPLIED_REQUESTS_TABLE: "applied"}
GRANT_APPEND_STEPS = _REQUEST_APPEND_STEPS | {"grants": "grants"}


def _build_applied_requests(run: Run, targets: DataFrame) -> DataFrame:
    """Build the run's ``applied_requests`` rows. Only the queue is sorted in a single partition."""
    requests = targets.select(
        "request_id",
        lit(run.id).alias("run_id"),
        col("requested_at").alias("run_at"),
        shift_kind(col("run_mode")).alias("job"),
        "keyword",
        "shift_days",
    ).distinct()
    queue_position = (
        row_number().over(Window.orderBy("run_at", "request_id")).cast(ID_TYPE)
    )
    return requests.withColumn(
        "history_id", queue_position + (next_history_id(run.tables) - 1)
    )


def _build_request_images(changes: DataFrame, applied_requests: DataFrame) -> DataFrame:
    """Build before-images from changes with ``request_id``, ``kind`` and ``before_date``."""
    metadata_cols = (col("history_id"), col("run_at"), col("kind"))
    return build_before_images(
        changes.join(applied_requests, "request_id"),
        *metadata_cols,
        shift_days=col("shift_days")
    )


def grant_compensations(
    run: Run, requests: DataFrame, placements: DataFrame | None = None
) -> list[str]:
    """Write and reconcile the grants for pending compensation requests.

    Returns the tables the caller must replace when appending ``GRANT_APPEND_STEPS``:
    ``["services"]``, or an empty list if there are no grants. See
    :func:`match_compensation_services` for ``placements``.
    """
    pending_targets = get_request_targets(requests, run.tables)
    targets = run.step("targets", pending_targets.filter(col("run_mode") == COMPENSATE))
    grants, applied_requests = run.parallel_steps(
        grants=lambda: match_compensation_services(targets, run.tables, placements),
        applied=lambda: _build_applied_requests(run, targets),
    ).values()

    service_window = Window.partitionBy("service_id").orderBy(
        "requested_at", "request_id"
    )
    prior_shift_days = F.sum("shift_days").over(service_window) - col("shift_days")
    changes = grants.select(
        "request_id",
        "service_id",
        lit("compensate").alias("kind"),
        add_days(col("date_renews"), prior_shift_days).alias("before_date"),
    )
    images = run.step("before_images", _build_request_images(changes, applied_requests))
    log_step = {"run_logs": lambda: history_logs(applied_requests, images)}
    if grants.isEmpty():
        run.parallel_steps(**log_step)
        return []
    write_and_reconcile(run, plan_grants(grants), images, offered=targets, **log_step)
    return ["services"]


def validate_campaign_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Parse user input into run parameters and quarantine invalid requests.

    Returns the validation result for each request. Rejected requests are written to the run's
    ``quarantine`` with their raw values.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("validate_requests", run_id)
    requests = run.tables["campaign_requests"]
    validation_results = run.step(
        "verdicts", validate_requests(requests, run.tables["package_names"])
    )
    run.step("quarantine", get_rejected_requests(requests, validation_results))
    return validation_results


def batch_compensation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Apply all pending compensation requests in a single run.

    Compensations only add days, so their order does not matter and the table is rewritten once.
    Returns the affected services with the total days granted to each.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("batch_compensation", run_id)
    tables = run.tables
    ensure_backup(
        run, [*CATALOG_TABLES, "services", "service_fields", "campaign_requests"]
    )
    tables_to_replace = grant_compensations(run, tables["campaign_requests"])
    services = run.publish(tables_to_replace, append=GRANT_APPEND_STEPS)["services"]

    grants = run.output("grants")
    summary = run.output("reconciliation") if tables_to_replace else None
    run.step("audit_log", audit.build_run_log(run, summary, audit.grant_events(grants)))
    return with_written_dates(plan_grants(grants), services).select(
        "service_id", "requests", "total_days", "before_date", "after_date"
    )


def replay_request_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Replay all pending requests in order, applying each to the result of the previous ones.

    Returns every service with its before and after dates and its shift, reset and credit counts.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("replay_queue", run_id)
    tables = run.tables
    ensure_backup(run, [*BILLING_TABLES, "campaign_requests"])

    targets = run.step(
        "targets", get_request_targets(tables["campaign_requests"], tables)
    )
    cleanup_links, applied_requests = run.parallel_steps(
        unpaid_links=lambda: get_cleanup_links(targets, tables),
        applied=lambda: _build_applied_requests(run, targets),
    ).values()
    plan = run.parallel_steps(
        plan=lambda: replay_dates(targets, cleanup_links, tables),
        credits=lambda: build_credits_per_link(
            cleanup_links, tables[LEDGER_TABLE], col("requested_at")
        ),
        invoices=void(tables["invoices"], cleanup_links),
    )["plan"]
    changes = plan.select("service_id", "date_last_renewed", inline("images"))
    images = run.step("before_images", _build_request_images(changes, applied_requests))
    write_and_reconcile(
        run,
        plan,
        images,
        offered=targets,
        summary=plan.agg(
            *(F.sum(name).alias(name) for name in ("shifts", "resets", "credits"))
        ),
        run_logs=lambda: history_logs(applied_requests, images),
    )
    run.publish(
        replace=["services", "invoices"],
        append=_REQUEST_APPEND_STEPS | {LEDGER_TABLE: "credits"},
    )
    audit_events = audit.replay_events(applied_requests, cleanup_links, plan)
    run.step(
        "audit_log", audit.build_run_log(run, run.output("summary"), *audit_events)
    )
    return plan.drop("date_last_renewed", "images")
