"""Selectively revert published changes using stored run records, preserving later changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from termshift.campaigns import Extension
from termshift.defaults import FEED_END, KEYWORD
from termshift.errors import NotFound
from termshift.functions.rules import is_credit
from termshift.operators import audit
from termshift.operators.images import build_before_images
from termshift.operators.joins import union_by_name
from termshift.operators.recovery import (
    classify_revocations,
    plan_reversal,
    plan_revocation,
)
from termshift.operators.renewals import (
    apply_dates,
    renewal_dates,
    verify_written_dates,
    with_written_dates,
)
from termshift.operators.requests import APPLIED_REQUESTS_TABLE
from termshift.operators.unpaid import set_status
from termshift.plans.changes import merge_changes
from termshift.plans.extend import STANDING, run_extension
from termshift.plans.queue import replay_request_queue
from termshift.plans.steps import (
    HISTORY,
    history_entry,
    history_logs,
    prepare,
    write_and_reconcile,
)
from termshift.sources.backups import ensure_backup
from termshift.sources.schemas import (
    MUTABLE_TABLES,
    ID_TYPE,
    LEDGER_TABLE,
    MONEY_TYPE,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    schema,
)
from termshift.sources.warehouse import Run, Warehouse, open_warehouse

# Warehouse table that tracks which applied requests have been revoked.
REVOKED_REQUESTS_TABLE = "revoked_requests"

_REVERSED_ROWS_SCHEMA = schema(
    table_name=TEXT_TYPE,
    row_id=ID_TYPE,
    outcome=TEXT_TYPE,
    date_renews=TIMESTAMP_TYPE,
    client_id=ID_TYPE,
    amount=MONEY_TYPE,
    currency=TEXT_TYPE,
)


def _revoke(run: Run, condition: Column, as_of: datetime) -> DataFrame:
    """Revoke the applied requests matching ``condition``, skipping any already revoked."""
    tables = run.tables
    if not tables.has(APPLIED_REQUESTS_TABLE):
        raise NotFound(f"no request has been applied in {run.warehouse.folder}")
    to_revoke = tables.not_yet_in(
        REVOKED_REQUESTS_TABLE,
        tables[APPLIED_REQUESTS_TABLE].filter(condition),
        "request_id",
    )
    requests = to_revoke.select("request_id", "history_id", lit(run.id).alias("run_id"))
    run_metadata = (prepare(run, ["services"], revoked=requests), as_of)

    classified_shifts = classify_revocations(
        run.output("revoked"), tables["before_images"]
    )
    outcomes = run.step("outcomes", classified_shifts)
    plan = run.step("plan", plan_revocation(outcomes, tables["services"]))
    images = build_before_images(
        plan, *run_metadata, "extend", shift_days=col("shift_days")
    )
    entry = history_entry(run, *run_metadata)
    write_and_reconcile(run, plan, images, run_logs=lambda: history_logs(entry, images))
    published = run.publish(
        replace=["services"], append=HISTORY | {REVOKED_REQUESTS_TABLE: "revoked"}
    )

    audit_events = [
        audit.events("REQUEST", run.output("revoked"), "request_id"),
        audit.date_change_events(plan),
        audit.skipped_service_events(
            outcomes.filter(col("outcome") != "revoked"), "request_id"
        ),
    ]
    run.step(
        "audit_log",
        audit.build_run_log(run, run.output("reconciliation"), *audit_events),
    )
    outcomes_with_dates = outcomes.join(
        renewal_dates(published["services"], "final_date"), "service_id", "left"
    )
    return outcomes_with_dates.select(*outcomes.columns, "final_date")


def revoke_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    request_ids: Sequence[int],
    as_of: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Revoke the days granted by the given applied requests in the warehouse at ``data_dir``.

    Their resets, voids and credits are preserved, as are all changes from other requests. Affected
    services are identified from the requests' before-images. A request is revoked at most once and
    is never reapplied. Returns each shift with its outcome and the service's final date.
    """
    parameters = {"request_ids": sorted(request_ids), "as_of": as_of}
    run = Warehouse(spark, data_dir).start("revoke", run_id, parameters)
    return _revoke(run, col("request_id").isin(*request_ids), as_of)


def revoke_applied_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = FEED_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the queue, then revoke all requests for ``keyword`` (case-insensitive exact match).

    Returns the same output as :func:`revoke_requests`.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    replay_request_queue(spark, data_dir, out_dir=warehouse.folder)
    run = warehouse.start("revoke", parameters={"keyword": keyword, "as_of": as_of})
    return _revoke(run, lower("keyword") == keyword.lower(), as_of)


def _reverse(run: Run) -> None:
    warehouse = run.warehouse
    tables = run.tables
    original_run_id = run.parameters["of_run"]
    ensure_backup(run, MUTABLE_TABLES)
    extension_plan = warehouse.step_output(original_run_id, "plan")
    plan = run.step("plan", plan_reversal(extension_plan, tables["services"]))
    is_reverted = col("outcome") == "reverted"
    reverted_dates = run.step(
        "reverted_dates", plan.filter(is_reverted).drop("outcome")
    )
    new_tables = {"services": apply_dates(tables["services"], reverted_dates)}
    audit_events = [
        audit.date_change_events(reverted_dates),
        audit.skipped_service_events(plan.filter(~is_reverted)),
    ]

    if warehouse.has_step(original_run_id, "credits"):
        voided_ids = (
            warehouse.step_output(original_run_id, "unpaid_links")
            .select("invoice_id")
            .distinct()
        )
        reopened_ids, credits = run.parallel_steps(
            reopened=voided_ids,
            withdrawn=warehouse.step_output(original_run_id, "credits"),
        ).values()
        is_void = col("status") == "void"
        new_tables["invoices"] = set_status(
            tables["invoices"], reopened_ids, "active", among=is_void
        )
        new_tables[LEDGER_TABLE] = set_status(
            tables[LEDGER_TABLE], credits.select("id"), "void", is_credit()
        )
        audit_events += [
            audit.events("REOPENED", reopened_ids, "invoice_id"),
            audit.voided_credit_events(credits),
        ]

    outputs = run.parallel_steps(**new_tables, summary=plan.groupBy("outcome").count())
    verify_written_dates(reverted_dates, outputs["services"])
    run.publish(replace=new_tables)
    run.step("audit_log", audit.build_run_log(run, outputs["summary"], *audit_events))


def reverse_run(spark: SparkSession, data_dir: str, *, of_run: str) -> DataFrame:
    """Reverse a published extension, including its cleanups, in the warehouse at ``data_dir``.

    Reverts dates not modified since the run, reactivates the invoices it voided and marks its
    ledger credits as void. Unlike a restore, this preserves all later changes. The operation is
    idempotent. Returns the outcome for each row changed by the original run.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.published_job(of_run) != "extend":
        raise NotFound(f"'{of_run}' is no published extension in {warehouse.folder}")
    run = warehouse.run_once(
        "reverse", f"{of_run}.reversal", _reverse, {"of_run": of_run}
    )

    dates = with_written_dates(run.output("plan"), run.result["services"])
    column_mapping = {"service_id": "row_id", "after_date": "date_renews"}
    outcomes_by_table = {"services": dates.withColumnsRenamed(column_mapping)}
    if "reopened" in run.steps:
        credits = run.output("withdrawn").select("client_id", "amount", "currency")
        invoices = run.output("reopened").toDF("row_id")
        outcomes_by_table["invoices"] = invoices.withColumn("outcome", lit("reopened"))
        outcomes_by_table[LEDGER_TABLE] = credits.withColumn(
            "outcome", lit("withdrawn")
        )
    outcome_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in outcomes_by_table.items()
    )
    return union_by_name(outcome_dfs).to(_REVERSED_ROWS_SCHEMA)


def reverse_campaign(
    spark: SparkSession,
    data_dir: str,
    campaign: Extension = STANDING,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish an extension, merge later changes from other writers, then reverse the extension.

    Returns the same output as :func:`reverse_run`.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    extension_run = run_extension(warehouse, campaign)
    merge_changes(
        warehouse.start("merge_changes"), extension_run.result["service_changes"]
    )
    return reverse_run(spark, warehouse.folder, of_run=extension_run.id)
