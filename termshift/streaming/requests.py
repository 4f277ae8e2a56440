"""Streaming job that processes compensation requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termshift.operators.renewals import renewal_dates
from termshift.operators.requests import validate_requests, get_rejected_requests
from termshift.operators.servers import server_fields
from termshift.plans.queue import GRANT_APPEND_STEPS, grant_compensations
from termshift.session import run_in_parallel
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import Run, open_warehouse
from termshift.streaming.feeds import DEFAULT_BATCHES, open_feed
from termshift.streaming.runner import BATCH_COLUMN, run_foreach_batch

_QUARANTINE_TABLE = "request_quarantine"


def _process_request_batch(placements: DataFrame, run: Run) -> None:
    requests = run.output("batch").drop(BATCH_COLUMN)

    def get_new_rejections() -> DataFrame:
        validation_df = validate_requests(requests, run.tables["package_names"])
        rejected_df = get_rejected_requests(requests, validation_df).distinct()
        return run.tables.not_yet_in(_QUARANTINE_TABLE, rejected_df, "request_id")

    results = run_in_parallel(
        run.spark,
        {
            "granted": lambda: grant_compensations(run, requests, placements),
            "refused": lambda: run.step("quarantine", get_new_rejections),
        },
    )
    run.publish(
        replace=results["granted"],
        append=GRANT_APPEND_STEPS | {_QUARANTINE_TABLE: "quarantine"},
    )


def stream_compensation_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply each valid compensation request to every matching service exactly once.

    Each micro-batch publishes services together with the ``grants`` ledger, and rewrites services
    only if it adds a grant. Rejected requests go to ``request_quarantine``. Server IDs are parsed
    once per call. Returns the ledger joined with each service's current renewal date.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    requests = open_feed(warehouse, "campaign_requests", feed_dir, batches)
    server_fields_df = server_fields(warehouse.tables()).select(
        "service_id", "server_number"
    )
    placements = materialize(server_fields_df.sortWithinPartitions("server_number"))
    run_foreach_batch(
        warehouse,
        "compensation_requests",
        requests,
        "append",
        partial(_process_request_batch, placements),
    )

    tables = warehouse.tables()
    grants_df = tables["grants"].join(
        renewal_dates(tables["services"], "final_date"), "service_id"
    )
    return grants_df.select("request_id", "service_id", "shift_days", "final_date")
