"""Streaming jobs over invoices and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from termshift.functions.dates import hour_start
from termshift.functions.rules import is_credit, is_open_invoice, is_part_paid
from termshift.operators.joins import union_by_name
from termshift.operators.scope import active_services
from termshift.operators.unpaid import get_renewal_links
from termshift.sources.schemas import MONEY_SUM_TYPE
from termshift.sources.warehouse import Run, open_warehouse
from termshift.streaming.feeds import DEFAULT_BATCHES, open_feed
from termshift.streaming.runner import BATCH_COLUMN, run_foreach_batch
from termshift.streaming.tables import (
    StreamTable,
    upsert_aggregate,
    key_range_filter,
    recompute_affected_keys,
    with_batch_column,
    upsert,
)

CREDIT_TOTALS = StreamTable("credit_totals", key=("hour_start", "currency"))
UNPAID_WATCH = StreamTable("unpaid_watch", key=("service_id",))

# Join state: all invoices seen so far, and the renewal links whose invoice has not arrived yet.
SEEN_INVOICES = StreamTable("seen_invoices")
PENDING_LINKS_TABLE = "waiting_links"
OPEN_LINKS = StreamTable("open_links")


def stream_credit_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate account credits by hour and currency, so excessive refunds show up immediately."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    totals_df = (
        open_feed(warehouse, "client_transactions", feed_dir, batches)
        .filter(is_credit())
        .groupBy(hour_start(col("date_added")).alias("hour_start"), "currency")
        .agg(
            count("*").alias("credits"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount"),
            F.max("amount").alias("largest"),
        )
    )
    return upsert_aggregate(warehouse, CREDIT_TOTALS, totals_df)


def _build_watchlist(open_links: DataFrame) -> DataFrame:
    return open_links.groupBy("service_id", "client_id").agg(
        count("*").alias("open_invoices"),
        count_if("debt.is_part_paid").alias("part_paid"),
        F.min("debt.date_due").alias("oldest_due"),
    )


def _refresh_watchlist(run: Run) -> None:
    batch_df = run.output("batch")
    is_link = col("service_id").isNotNull()
    run.step("arrived", batch_df.filter(~is_link).drop("service_id"))
    invoices_df = SEEN_INVOICES.with_step(run, "arrived").filter(
        key_range_filter(batch_df, "invoice_id")
    )
    links_df = batch_df.filter(is_link).select("service_id", "invoice_id")
    if run.tables.has(PENDING_LINKS_TABLE):
        links_df = links_df.unionByName(run.tables[PENDING_LINKS_TABLE])

    is_pending = isnull(BATCH_COLUMN)
    is_open = col("debt").isNotNull()
    live_links_df = run.step(
        "live_links",
        links_df.join(invoices_df, "invoice_id", "left").filter(is_pending | is_open),
    )

    def build_open_links() -> DataFrame:
        unpaid_df = live_links_df.filter(is_open).drop(BATCH_COLUMN)
        services_df = active_services(run.tables).filter(
            key_range_filter(unpaid_df, "service_id")
        )
        open_links_df = unpaid_df.distinct().join(
            services_df.select("service_id", "client_id"), "service_id"
        )
        return with_batch_column(run, open_links_df.sortWithinPartitions("service_id"))

    pending_df = live_links_df.filter(is_pending).select(*links_df.columns).distinct()
    run.parallel_steps(completed=build_open_links, **{PENDING_LINKS_TABLE: pending_df})
    updates = recompute_affected_keys(
        run, UNPAID_WATCH, OPEN_LINKS, "completed", _build_watchlist
    )
    upsert(run, {SEEN_INVOICES: "arrived"} | updates, replace=(PENDING_LINKS_TABLE,))


def stream_unpaid_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a watchlist of active services with open renewal invoices.

    Invoices and their links are separate streams, and either may arrive arbitrarily late. A
    stream-stream join would keep every link in state forever and could not split a skewed invoice
    key, so both are stored as Parquet: a link only until its invoice arrives, a closed invoice as
    just its id. Each batch reads stored invoices and services only in the id ranges it affects.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    links_df = get_renewal_links(
        open_feed(warehouse, "service_invoices", feed_dir, batches)
    )
    debt = when(
        is_open_invoice(), struct(is_part_paid().alias("is_part_paid"), "date_due")
    )
    invoices_df = open_feed(warehouse, "invoices", feed_dir, batches).select(
        col("id").alias("invoice_id"), debt.alias("debt")
    )
    events_df = union_by_name([links_df, invoices_df])
    run_foreach_batch(
        warehouse,
        UNPAID_WATCH.name,
        events_df,
        "append",
        _refresh_watchlist,
        ["invoice_id"],
    )
    return UNPAID_WATCH.read(warehouse.tables())
