"""Change data capture (CDC) for external writes to services, ordered by ``change_id``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, struct, when

from termshift.functions.dates import add_days, timestamp_ntz_literal, time_bucket
from termshift.functions.rules import holds, is_active, is_delete, will_renew
from termshift.operators.joins import prepare_for_skew_join, union_by_name
from termshift.operators.ordering import add_sequence_columns
from termshift.operators.scope import eligible, with_keyword_flag
from termshift.operators.sessions import sessionize_events
from termshift.sources.schemas import ID_TYPE, SERVICE_STATE_FIELDS
from termshift.sources.scratch import materialize
from termshift.sources.tables import Tables


def latest_changes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest change per service, plus ``extra_aggs`` computed over all its changes.

    Uses an aggregate instead of a window so that partial aggregation reduces a hot key to one row
    per task before the shuffle. Also supports streaming DataFrames.
    """
    value_cols = [name for name in changes.columns if name != "service_id"]
    latest = max_by(struct(*value_cols), "change_id").alias("latest")
    aggregated = changes.groupBy("service_id").agg(latest, *extra_aggs)
    return aggregated.select("*", "latest.*").drop("latest")


def merge_latest_changes(services: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per service to the services table as an upsert or delete.

    ``last_change_id`` tracks the last change applied to each row. Only newer changes are applied,
    so the merge is idempotent and tolerates out-of-order batches.
    """
    if "last_change_id" not in services.columns:
        services = services.withColumn("last_change_id", lit(None).cast(ID_TYPE))
    incoming = changes.select(
        col("service_id").alias("id"),
        struct(
            *SERVICE_STATE_FIELDS,
            col("change_id").alias("last_change_id"),
            is_delete().alias("deletes")
        ).alias("_change"),
    )
    change = col("_change")
    should_apply = change.isNotNull() & ~holds(
        change["last_change_id"] <= col("last_change_id")
    )
    merged_cols = {
        name: when(should_apply, change[name]).otherwise(col(name))
        for name in (*SERVICE_STATE_FIELDS, "last_change_id")
    }
    non_deleted = services.join(incoming, "id", "full").filter(
        ~(should_apply & change["deletes"])
    )
    return non_deleted.withColumns(merged_cols).drop("_change")


def plan_shifts_with_conflict_check(
    snapshot: Tables, current: DataFrame, keyword: str, days: int, as_of: datetime
) -> DataFrame:
    """Check each service eligible in the snapshot against its current row to get an ``outcome``.

    ``before_date`` is the current renewal date. ``after_date`` is the planned date if the shift
    applies, and the current date otherwise.
    """
    current_state = with_keyword_flag(current, snapshot, keyword).select(
        col("id").alias("service_id"),
        col("date_renews").alias("before_date"),
        holds(col("has_keyword") & is_active() & will_renew(as_of)).alias(
            "still_eligible"
        ),
    )
    outcome = (
        when(col("still_eligible").isNull(), "deleted")
        .when(~col("still_eligible"), "ineligible")
        .when(col("before_date") != col("date_renews"), "date_moved")
        .otherwise("applied")
    )
    planned_date = add_days(col("date_renews"), days)
    services = eligible(snapshot, keyword, as_of).join(
        current_state, "service_id", "left"
    )
    return services.select(
        "service_id",
        outcome.alias("outcome"),
        planned_date.alias("planned_date"),
        "before_date",
        when(outcome == "applied", planned_date)
        .otherwise(col("before_date"))
        .alias("after_date"),
    )


def date_history(
    services: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Build an SCD Type 2 history of each service's renewal date, numbered by ``version_no``."""
    snapshot_rows = services.select(
        col("id").alias("service_id"),
        lit(None).cast(ID_TYPE).alias("change_id"),
        timestamp_ntz_literal(snapshot_at).alias("changed_at"),
        lit(True).alias("present"),
        "date_renews",
    )
    change_rows = changes.select(
        "service_id",
        "change_id",
        "changed_at",
        (~is_delete()).alias("present"),
        "date_renews",
    )
    partition_by = ["service_id"]
    order_by = ["change_id"]
    same_date = col("date_renews").eqNullSafe(col("previous.date_renews"))
    is_unchanged = holds(col("present") & col("previous.present") & same_date)
    states = add_sequence_columns(
        union_by_name([snapshot_rows, change_rows]), partition_by, order_by
    )
    transitions = materialize(states.filter(~is_unchanged).select(*change_rows.columns))
    return (
        add_sequence_columns(
            transitions, partition_by, order_by, counted=col("present")
        )
        .filter("present")
        .select(
            "service_id",
            col("position").cast("int").alias("version_no"),
            "date_renews",
            col("changed_at").alias("valid_from"),
            col("following.changed_at").alias("valid_to"),
        )
    )


def change_bursts(
    changes: DataFrame, gap_seconds: int = 1800, at_least: int = 3
) -> DataFrame:
    """Sessionize distinct changes per service and return sessions with ``at_least`` changes.

    Consecutive changes in a session are at most ``gap_seconds`` apart.
    """
    session_buckets = sessionize_events(
        changes, ["service_id"], "changed_at", gap_seconds
    )
    return (
        changes.withColumn("cell", time_bucket(col("changed_at"), gap_seconds))
        .join(prepare_for_skew_join(session_buckets), ["service_id", "cell"])
        .groupBy("service_id", col("session_start").alias("first_at"))
        .agg(
            F.max("changed_at").alias("last_at"),
            count("*").alias("changes"),
            count_distinct("date_renews").alias("renewal_dates"),
        )
        .filter(col("changes") >= at_least)
    )
