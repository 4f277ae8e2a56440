"""Build audit log events for a run's findings and changes, using one schema for all jobs."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    struct,
    to_json,
    upper,
    when,
)

from termshift.campaigns import Extension
from termshift.functions.dates import add_days
from termshift.functions.rules import gap_days
from termshift.operators.images import RESET_KINDS, image_target_date
from termshift.operators.joins import union_by_name
from termshift.operators.packages import match_packages, with_listing_name
from termshift.operators.renewals import filter_changed_dates
from termshift.sources.schemas import (
    ID_TYPE,
    MONEY_TYPE,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    schema,
)
from termshift.sources.tables import Tables
from termshift.sources.warehouse import Run

# ``detail`` is a JSON object holding any additional event-specific fields.
AUDIT_SCHEMA = schema(
    run_id=TEXT_TYPE,
    event=TEXT_TYPE,
    list_position=ID_TYPE,
    request_id=ID_TYPE,
    service_id=ID_TYPE,
    invoice_id=ID_TYPE,
    balance=MONEY_TYPE,
    server_id=TEXT_TYPE,
    package_id=ID_TYPE,
    package_name=TEXT_TYPE,
    before_date=TIMESTAMP_TYPE,
    after_date=TIMESTAMP_TYPE,
    detail=TEXT_TYPE,
)


def events(
    event: Column | str, df: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Build one audit event per row, with the selected and derived columns."""
    return df.select(
        lit(event).alias("event"),
        *columns,
        *(column.alias(name) for name, column in derived.items()),
    )


def _to_json(*columns: Column | str, **constants: object) -> Column:
    literals = (
        lit(value).alias(name) for name, value in constants.items() if value is not None
    )
    return to_json(struct(*columns, *literals))


def _build_run_event(
    run: Run, event: str, *columns: Column, **constants: object
) -> DataFrame:
    return events(
        event,
        run.spark.range(1, numPartitions=1),
        detail=_to_json(*columns, **constants),
    )


def build_run_log(
    run: Run, summary: DataFrame | None, *event_dfs: DataFrame
) -> DataFrame:
    """Build a run's full audit log: START, PARAMETERS, ``event_dfs``, optional COUNTERS and END."""
    start_detail = {
        "job": run.job,
        "keyword": run.parameters.get("keyword"),
        "at": run.started_at.isoformat(),
        "version": run.base_version,
        "folder": run.folder,
    }
    if summary is not None:
        event_dfs += (events("COUNTERS", summary, detail=_to_json(*summary.columns)),)
    log = union_by_name(
        [
            _build_run_event(run, "START", **start_detail),
            _build_run_event(run, "PARAMETERS", **run.parameters),
            *event_dfs,
            _build_run_event(run, "END", current_timestamp().alias("at")),
        ]
    )
    return log.withColumn("run_id", lit(run.id)).to(AUDIT_SCHEMA)


def package_events(tables: Tables, keyword: str, exclude_ids: str = "") -> DataFrame:
    """Build a PACKAGE event for each package in a run's scope."""
    packages = match_packages(tables["package_names"], keyword, exclude_ids)
    return events("PACKAGE", packages, "package_id", package_name=col("name"))


def unpaid_events(unpaid_links: DataFrame, *columns: str) -> DataFrame:
    """Build an UNPAID event with the outstanding balance for each unpaid service-invoice link."""
    balance_cols = {
        "balance": col("total") - col("paid"),
        "detail": _to_json("total", "paid", "currency"),
    }
    return events(
        "UNPAID", unpaid_links, "service_id", "invoice_id", *columns, **balance_cols
    )


def extension_events(
    run: Run, campaign: Extension, unpaid_links: DataFrame, plan: DataFrame
) -> Iterator[DataFrame]:
    """Yield events for an extension's findings, applied or skipped fixes, and before/after listings."""
    yield package_events(run.tables, campaign.keyword, campaign.exclude_ids)

    base_cols = ("service_id", "before_date")
    yield unpaid_events(unpaid_links)
    if campaign.fix_unpaid:
        unpaid_fixes = unpaid_links.join(
            plan.dropna(subset="unpaid_links"), "service_id"
        )
        yield events(
            "UNPAID_FIX", unpaid_fixes, *base_cols, after_date=col("after_unpaid")
        )
    else:
        yield _build_run_event(run, "FIX_SKIPPED", fix="unpaid")

    abnormal = plan.filter("abnormal").withColumn("before_date", col("after_unpaid"))
    abnormal_detail = _to_json(
        "date_last_renewed", gap_days("before_date").alias("gap_days"), "term", "period"
    )
    yield events("ABNORMAL", abnormal, *base_cols, detail=abnormal_detail)
    if campaign.fix_abnormal:
        yield events(
            "ABNORMAL_FIX", abnormal, *base_cols, after_date=col("after_fixes")
        )
    else:
        yield _build_run_event(run, "FIX_SKIPPED", fix="abnormal")

    shifted_services = with_listing_name(
        plan.filter("shifted"), run.tables["package_names"]
    )
    listing_cols = ("service_id", "package_id", "package_name")
    yield events(
        "BEFORE", shifted_services, *listing_cols, before_date=col("after_fixes")
    )
    yield events("AFTER", shifted_services, *listing_cols, "after_date")


def grant_events(grants: DataFrame) -> DataFrame:
    """Build GRANT events linking each request to the services it applied to."""
    return events(
        "GRANT", grants, "request_id", "service_id", detail=_to_json("shift_days")
    )


def date_change_events(plan: DataFrame) -> DataFrame:
    """Build a MOVED event for each date the plan changes."""
    return events(
        "MOVED", filter_changed_dates(plan), "service_id", "before_date", "after_date"
    )


def skipped_service_events(skipped_services: DataFrame, *columns: str) -> DataFrame:
    """Build a SPARED event for each skipped service, including its ``outcome``."""
    return events(
        "SPARED", skipped_services, "service_id", *columns, detail=_to_json("outcome")
    )


def voided_credit_events(credits: DataFrame) -> DataFrame:
    """Build a WITHDRAWN event for each voided credit."""
    credit_detail = _to_json("id", "client_id", "amount", "currency")
    return events("WITHDRAWN", credits, "invoice_id", detail=credit_detail)


def replay_events(
    applied_requests: DataFrame, cleaned_links: DataFrame, plan: DataFrame
) -> list[DataFrame]:
    """Build events for a replay's applied requests, cleaned-up unpaid links and date changes."""
    return [
        events("REQUEST", applied_requests, "request_id"),
        unpaid_events(cleaned_links, "request_id"),
        date_change_events(plan),
    ]


def compensation_listings(
    tables: Tables, matched_services: DataFrame, days: int
) -> DataFrame:
    """List the matched services before and after the date shift, distinguished by ``event``.

    Only the BEFORE listing includes package names, so it omits packages that have no name.
    """
    before = with_listing_name(matched_services, tables["package_names"]).withColumn(
        "event", lit("BEFORE")
    )
    shifted_date = add_days(col("date_renews"), days)
    return union_by_name(
        [
            before,
            matched_services.withColumns(
                {"event": lit("AFTER"), "date_renews": shifted_date}
            ),
        ]
    )


def listing_events(listings: DataFrame) -> DataFrame:
    """Convert each compensation listing row to an audit event."""
    is_before = col("event") == "BEFORE"
    date = col("date_renews")
    date_cols = {
        "before_date": when(is_before, date),
        "after_date": when(~is_before, date),
    }
    return listings.withColumns(date_cols)


def build_logs_from_images(runs: DataFrame, images: DataFrame) -> DataFrame:
    """Reconstruct full audit logs from the runs' row images.

    ``runs`` must contain each run's ``history_id``, ``job``, ``keyword`` and ``shift_days``.
    """
    runs = runs.select(
        col("history_id").alias("run_id"), "job", "keyword", "shift_days"
    )
    is_reset = col("kind").isin(*RESET_KINDS)
    key_cols = ("run_id", "service_id")
    fix_event = concat(upper("kind"), lit("_FIX"))
    after_date = coalesce(image_target_date(), "before_date")
    return union_by_name(
        [
            events("START", runs, "run_id", detail=_to_json("job", "keyword")),
            events(
                fix_event,
                images.filter(is_reset),
                *key_cols,
                "before_date",
                after_date=after_date,
            ),
            events("BEFORE", images.filter(~is_reset), *key_cols, "before_date"),
            events(
                "PARAMETERS",
                runs,
                "run_id",
                detail=_to_json(col("shift_days").alias("days")),
            ),
            events("AFTER", images.filter(~is_reset), *key_cols, after_date=after_date),
            events("END", runs, "run_id"),
        ]
    ).to(AUDIT_SCHEMA)
