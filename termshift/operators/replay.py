"""Compute the result of replaying the request queue in order, using a fixed number of passes.

Applying requests one at a time would rewrite the tables per request. Two invariants avoid that:

* No request changes a service's status or package, so each request's scope is known up front.
* Services affect each other only through voided invoices, and an invoice is voided by the first
  request that cleans up any of its services.

The replay therefore reduces to a fold over each service's own requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from termshift.functions.rules import is_active, is_part_paid, not_canceled
from termshift.operators.images import RESET_KINDS, SHIFT_KINDS
from termshift.operators.joins import prepare_for_skew_join
from termshift.operators.renewals import build_extension_steps
from termshift.operators.requests import (
    COMPENSATE,
    EXTEND,
    match_compensation_services,
    shift_kind,
)
from termshift.operators.scope import (
    active_services,
    get_all_services,
    get_offers,
    with_offer,
    with_plan,
)
from termshift.operators.unpaid import unpaid_links
from termshift.sources.scratch import materialize
from termshift.sources.tables import Tables

_IMAGE_TYPE = "struct<request_id: bigint, kind: string, before_date: timestamp_ntz>"


def get_cleanup_links(targets: DataFrame, tables: Tables) -> DataFrame:
    """Return the unpaid links that the queue cleans up, with ``request_id`` and ``requested_at``.

    A link is assigned to its service's first cleanup request, unless an earlier request voided the
    invoice.
    """
    first_request = F.min(struct("requested_at", "request_id")).alias("turn")
    first_cleanups = (
        targets.filter("fix_unpaid").groupBy("pricing_id").agg(first_request)
    )
    links = materialize(
        unpaid_links(
            tables, with_offer(active_services(tables), first_cleanups), "turn"
        )
    )
    voiding_requests = links.groupBy("invoice_id").agg(F.min("turn").alias("turn"))
    return (
        links.join(prepare_for_skew_join(voiding_requests), ["invoice_id", "turn"])
        .select("*", "turn.*")
        .drop("turn")
    )


def replay_dates(
    targets: DataFrame, cleanup_links: DataFrame, tables: Tables
) -> DataFrame:
    """Return one row per service with its dates before and after the replay and its change counts.

    ``images`` holds each change's before-image (``request_id``, ``kind``, ``before_date``) in order.
    """
    request_struct = struct(
        "requested_at", "request_id", "run_mode", "fix_abnormal", "shift_days"
    )
    # Both collected arrays are bounded by the queue length.
    extensions = (
        targets.filter(col("run_mode") == EXTEND)
        .groupBy("pricing_id")
        .agg(collect_set(request_struct).alias("extensions"))
    )
    compensations = (
        match_compensation_services(targets, tables)
        .withColumns({"run_mode": lit(COMPENSATE), "fix_abnormal": lit(False)})
        .groupBy("service_id")
        .agg(collect_list(request_struct).alias("compensations"))
    )
    cleanups = cleanup_links.groupBy("service_id").agg(
        F.min("request_id").alias("cleaned_by"),
        count_if(is_part_paid()).alias("credits"),
    )

    services = (
        get_all_services(tables)
        .join(compensations, "service_id", "left")
        .join(cleanups, "service_id", "left")
    )
    services = with_offer(services, with_plan(get_offers(tables), tables), "left")
    services = with_offer(services, extensions, "left")
    request_arrays = array(when(is_active(), col("extensions")), "compensations")
    sorted_requests = sort_array(flatten(array_compact(request_arrays)))
    initial_state = _build_state(
        col("date_renews"), array().cast(f"array<{_IMAGE_TYPE}>")
    )
    resets = F.filter("state.images", lambda image: image["kind"].isin(*RESET_KINDS))
    shifts = F.filter(
        "state.images",
        lambda image: image["kind"].isin(*SHIFT_KINDS)
        & image["before_date"].isNotNull(),
    )
    return services.withColumn(
        "state", aggregate(sorted_requests, initial_state, _apply_request)
    ).select(
        "service_id",
        col("date_renews").alias("before_date"),
        "state.after_date",
        size(shifts).cast("bigint").alias("shifts"),
        size(resets).cast("bigint").alias("resets"),
        coalesce("credits", lit(0)).alias("credits"),
        "date_last_renewed",
        "state.images",
    )


def _build_state(after_date: Column, images: Column) -> Column:
    return struct(after_date.alias("after_date"), images.alias("images"))


def _apply_request(state: Column, request: Column) -> Column:
    """Apply one request to a service's replay state.

    A compensation is treated as an extension that skips cleanups and ignores cancellations.
    """
    is_compensation = request["run_mode"] == COMPENSATE
    steps = build_extension_steps(
        state["after_date"],
        reset_unpaid=request["request_id"] == col("cleaned_by"),
        reset_abnormal=request["fix_abnormal"],
        shift=is_compensation | not_canceled(request["requested_at"]),
        days=request["shift_days"],
    )

    def build_image(
        condition: Column, kind: Column | str, before_date: Column
    ) -> Column:
        return when(
            condition,
            struct(request["request_id"], lit(kind), before_date).cast(_IMAGE_TYPE),
        )

    request_kind = shift_kind(request["run_mode"])
    images = array(
        build_image(steps["unpaid_fixed"], "unpaid", state["after_date"]),
        build_image(steps["abnormal_fixed"], "abnormal", steps["after_unpaid"]),
        build_image(
            is_compensation | steps["shifted"], request_kind, steps["after_fixes"]
        ),
    )
    return _build_state(
        steps["after_date"], concat(state["images"], array_compact(images))
    )
