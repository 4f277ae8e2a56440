"""Parse text logs from earlier runs and render audit logs in the same format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get_json_object,
    isnull,
    lit,
    translate,
    when,
)

from termshift.functions import log_lines
from termshift.functions.dates import parse_time
from termshift.functions.rules import server_number
from termshift.operators.ordering import numbered

# Text log sections, in output order.
_SECTIONS = (
    "START",
    "REQUEST",
    "PACKAGE",
    "UNPAID",
    "UNPAID_FIX",
    "ABNORMAL",
    "ABNORMAL_FIX",
    "FIX_SKIPPED",
    "GRANT",
    "MOVED",
    "SPARED",
    "REOPENED",
    "WITHDRAWN",
    "BEFORE",
    "PARAMETERS",
    "AFTER",
    "COUNTERS",
    "END",
)


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse event lines into ``event``, ``well_formed`` and typed fields (null if malformed)."""
    line = col("line")
    event = col("event")
    labels = col("labels")
    is_fix = event.endswith("_FIX")

    def get_raw_timestamp(listing_event: str, fix_ts: Column) -> Column:
        listing_ts = when(
            event == listing_event, log_lines.extract_listing_timestamp(line)
        ).otherwise("NULL")
        return when(is_fix, fix_ts).otherwise(listing_ts)

    fix_before, fix_after = log_lines.extract_fix_timestamps(line)
    raw_fields = {
        "labels": when(is_fix, "").otherwise(log_lines.extract_listing_labels(line)),
        "before": get_raw_timestamp("BEFORE", fix_before),
        "after": get_raw_timestamp("AFTER", fix_after),
    }
    parsed_fields = {
        "service_id": log_lines.service_id(line),
        "server_id": log_lines.server_id(labels),
        "package_name": log_lines.package_name(labels),
        "before_date": parse_time(col("before")),
        "after_date": parse_time(col("after")),
    }
    well_formed = (
        col("service_id").isNotNull()
        & log_lines.are_known_labels(labels)
        & log_lines.is_valid_timestamp(col("before"), col("before_date"))
        & log_lines.is_valid_timestamp(col("after"), col("after_date"))
    )
    return (
        lines.withColumn("event", log_lines.event(line))
        .dropna(subset="event")
        .withColumns(raw_fields)
        .withColumns(parsed_fields)
        .select(
            *lines.columns,
            "event",
            well_formed.alias("well_formed"),
            *(when(well_formed, col(name)).alias(name) for name in parsed_fields),
        )
    )


def get_finished_runs(logs: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each run whose log contains the end marker."""
    return logs.filter(col("line") == log_lines.END_LINE).select("run_id").distinct()


def format_log_lines(audit_log: DataFrame) -> DataFrame:
    """Format audit events as ``run_id``, ``line_no`` and ``line`` for :func:`parse_events`."""
    event, detail = col("event"), col("detail")
    before = col("before_date")
    after = col("after_date")
    renewal_date = coalesce(before, after)
    fields = {
        "sid": col("service_id"),
        "request": col("request_id"),
        "invoice": col("invoice_id"),
        "balance": col("balance"),
        "server_id": col("server_id"),
        "id": when(event == "PACKAGE", col("package_id")),
        "package": col("package_name"),
        "detail": detail,
    }
    job, keyword, days = (
        get_json_object(detail, path) for path in ("$.job", "$.keyword", "$.days")
    )
    title = concat_ws(
        " | ", job, concat(lit("keyword "), translate(keyword, "\r\n", "  "))
    )
    line = (
        when(event == "START", format_string("=== START | %s ===", title))
        .when(event == "END", log_lines.END_LINE)
        .when(event == "PARAMETERS", concat(lit("days: "), days))
        .when(
            event.isin("UNPAID_FIX", "ABNORMAL_FIX", "MOVED"),
            log_lines.format_event_line(
                event, {"before": before, "after": after}, **fields
            ),
        )
        .when(
            event.isin("BEFORE", "AFTER", "ABNORMAL"),
            log_lines.format_event_line(event, {"date_renews": renewal_date}, **fields),
        )
        .otherwise(log_lines.format_event_line(event, {}, **fields))
    )
    lines = audit_log.select(
        "run_id",
        array_position(lit(list(_SECTIONS)), event).alias("section"),
        server_number(col("server_id")).alias("server_number"),
        when(isnull("server_id"), renewal_date).alias("date_renews"),
        "service_id",
        "package_id",
        line.alias("line"),
    ).dropna(subset="line")
    return numbered(lines, lines.columns, "line_no", restart=True)[
        "run_id", "line_no", "line"
    ]
