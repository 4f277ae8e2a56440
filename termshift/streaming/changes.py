"""Streaming jobs over service changes from other writers. Events may be late or duplicated."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from termshift.defaults import FEED_END, KEYWORD
from termshift.functions.rules import (
    gap_days,
    is_active,
    is_delete,
    limit_days,
    will_renew,
)
from termshift.operators.changes import change_bursts, latest_changes
from termshift.operators.joins import union_by_name
from termshift.operators.scope import (
    get_all_services,
    get_keyword_offers,
    get_offers,
    with_offer,
    with_plan,
)
from termshift.sources.warehouse import Run, open_warehouse
from termshift.streaming.feeds import DEFAULT_BATCHES, first_deliveries, open_feed
from termshift.streaming.runner import (
    run_until_caught_up,
    run_foreach_batch,
    get_checkpoint_location,
)
from termshift.streaming.tables import (
    StreamTable,
    upsert_aggregate,
    key_range_filter,
    recompute_affected_keys,
    with_batch_column,
    upsert,
)

SERVICE_MIRROR = StreamTable("service_mirror", key=("service_id",))
# Each eligible service's package and renewal date, and the service count per package and date.
ELIGIBILITY_STATE = StreamTable("eligible_standings", key=("service_id",))
RENEWAL_COUNTS = StreamTable(
    "renewal_counts", key=("package_id", "date_renews"), summed="services"
)
CHANGE_TIMES = StreamTable("change_times")
CHANGE_BURSTS = StreamTable("change_bursts", key=("service_id",))

_SUMMARY_TABLE = "eligible_summary"


def stream_service_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each changed service's latest state. An older change never overwrites a newer one."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    state_columns = ("status", "date_renews", "date_last_renewed", "date_canceled")
    changes_df = open_feed(warehouse, "service_changes", feed_dir, batches).select(
        "service_id", "change_id", "op", "changed_at", *state_columns
    )
    latest_df = latest_changes(
        first_deliveries(changes_df, "change_id"), count("*").alias("changes")
    )
    mirror_df = latest_df.select(
        "service_id",
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_delete().alias("deleted"),
        *(when(~is_delete(), col(name)).alias(name) for name in state_columns),
        "changes",
    )
    return upsert_aggregate(warehouse, SERVICE_MIRROR, mirror_df)


def _to_partial_summaries(counts_df: DataFrame) -> DataFrame:
    """Convert counts per package and date to partial summaries. Retractions get null dates."""
    renewal_date = when(col("services") > 0, col("date_renews"))
    return counts_df.select(
        "package_id",
        "services",
        renewal_date.alias("earliest"),
        renewal_date.alias("latest"),
    )


def _publish_eligibility_updates(run: Run, updates_df: DataFrame) -> None:
    """Publish service eligibility updates along with the resulting counts and summary."""
    new_state_df = run.step(
        "standings",
        with_batch_column(run, updates_df.sortWithinPartitions("service_id")),
    )
    delta_dfs = [new_state_df.withColumn("services", lit(1))]
    if (state_df := run.tables.get(ELIGIBILITY_STATE.name)) is not None:
        affected_df = state_df.filter(
            key_range_filter(new_state_df, "service_id")
        ).join(new_state_df, "service_id", "left_semi")
        delta_dfs.append(
            ELIGIBILITY_STATE.fold(affected_df).withColumn("services", lit(-1))
        )
    net_deltas_df = RENEWAL_COUNTS.fold(
        union_by_name(delta_dfs).dropna(subset="package_id")
    )
    stored_deltas_df = run.step(
        "moves", net_deltas_df.sortWithinPartitions("package_id")
    )

    partials_df = _to_partial_summaries(stored_deltas_df)
    if (summary_df := run.tables.get(_SUMMARY_TABLE)) is not None:
        retractions_df = stored_deltas_df.filter(col("services") < 0).join(
            summary_df.drop("services"), "package_id"
        )
        is_boundary_date = col("date_renews").isin(col("earliest"), col("latest"))
        # Safe to collect: the result is bounded by the size of the package catalog.
        stale_package_ids = (
            retractions_df.filter(is_boundary_date)
            .agg(collect_set("package_id"))
            .first()[0]
        )
        is_stale = col("package_id").isin(stale_package_ids)
        recomputed_df = RENEWAL_COUNTS.fold(
            RENEWAL_COUNTS.with_step(run, "moves").filter(is_stale)
        )
        partials_df = (
            union_by_name([summary_df, partials_df])
            .filter(~is_stale)
            .unionByName(_to_partial_summaries(recomputed_df))
        )
    totals_df = partials_df.groupBy("package_id").agg(
        F.sum("services"), F.min("earliest"), F.max("latest")
    )
    run.step(_SUMMARY_TABLE, totals_df.toDF(*partials_df.columns))
    upsert(
        run,
        {ELIGIBILITY_STATE: "standings", RENEWAL_COUNTS: "moves"},
        replace=(_SUMMARY_TABLE,),
    )


def stream_eligible_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = FEED_END,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the count and renewal date range of services eligible for extension, per package.

    Services are read once. After that, each change retracts its service from the count for its old
    package and date and adds it to the new one. A package is recomputed only on a retraction at its
    earliest or latest date. A warehouse is tied to one ``keyword`` and ``as_of`` and rejects others.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    changes_df = open_feed(warehouse, "service_changes", feed_dir, batches).select(
        "service_id",
        "change_id",
        "op",
        "pricing_id",
        "status",
        "date_renews",
        "date_canceled",
    )

    def compute_eligibility(
        run: Run, services_df: DataFrame, exists: Column
    ) -> DataFrame:
        service_offers_df = with_offer(
            services_df, get_keyword_offers(run.tables, keyword), "left"
        )
        eligible_package_id = when(
            exists & is_active() & will_renew(as_of), col("package_id")
        )
        return service_offers_df.select(
            "service_id", eligible_package_id.alias("package_id"), "date_renews"
        )

    def initialize_state(run: Run) -> None:
        snapshot_df = compute_eligibility(run, get_all_services(run.tables), lit(True))
        _publish_eligibility_updates(run, snapshot_df.dropna(subset="package_id"))

    def process_batch(run: Run) -> None:
        _publish_eligibility_updates(
            run, compute_eligibility(run, run.output("batch"), ~is_delete())
        )

    warehouse.run_once(
        _SUMMARY_TABLE,
        f"{_SUMMARY_TABLE}-base",
        initialize_state,
        {"keyword": keyword, "as_of": as_of},
    )
    run_foreach_batch(
        warehouse, _SUMMARY_TABLE, latest_changes(changes_df), "update", process_batch
    )
    return warehouse.tables()[_SUMMARY_TABLE]


def stream_abnormal_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append an alert for each change that leaves an active service's renewal abnormally far ahead.

    Deduplication runs after the filter, so only changes that raised an alert are kept in state.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    tables = warehouse.tables()
    changes_df = open_feed(warehouse, "service_changes", feed_dir, batches)
    alerts_df = (
        with_plan(
            with_offer(
                changes_df.filter(~is_delete() & is_active()), get_offers(tables)
            ),
            tables,
        )
        .select(
            "change_id",
            "service_id",
            "changed_at",
            gap_days().alias("gap_days"),
            limit_days().alias("limit_days"),
        )
        .filter(col("gap_days") > col("limit_days"))
        .transform(first_deliveries, "change_id")
    )
    path = f"{get_checkpoint_location(warehouse, 'abnormal_alerts')}/alerts"
    run_until_caught_up(
        warehouse,
        "abnormal_alerts",
        alerts_df.writeStream.format("parquet").option("path", path),
    )
    return spark.read.schema(alerts_df.schema).parquet(path)


def stream_change_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track bursts of changes to each service, which are likely to conflict with a campaign.

    A late-arriving change can merge two bursts, so all of a service's bursts are replaced together.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    changes_df = open_feed(warehouse, "service_changes", feed_dir, batches)
    events_df = changes_df.select(
        "service_id", "change_id", "changed_at", "date_renews"
    )

    def process_batch(run: Run) -> None:
        upsert(
            run,
            recompute_affected_keys(
                run, CHANGE_BURSTS, CHANGE_TIMES, "batch", change_bursts
            ),
        )

    run_foreach_batch(
        warehouse,
        CHANGE_BURSTS.name,
        events_df,
        "append",
        process_batch,
        sorted_by=["service_id"],
    )
    return CHANGE_BURSTS.read(warehouse.tables())
