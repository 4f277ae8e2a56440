"""Parse and validate queued campaign requests and match them to the services they affect.

User input is always treated as data and is never interpolated into SQL or a regular expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lit, when

from termshift import defaults
from termshift.functions.dates import add_days
from termshift.functions.rules import holds, will_renew
from termshift.functions.text import (
    DAYS_PATTERN,
    parse_id_list,
    is_yes,
    trim_input,
    parse_integer,
)
from termshift.operators.joins import coarse_range_filter
from termshift.operators.packages import match_keywords
from termshift.operators.scope import active_services, get_offers, with_offer
from termshift.operators.servers import server_fields
from termshift.sources.tables import Tables

EXTEND = 1
COMPENSATE = 2

# Warehouse table that tracks which requests have already been applied.
APPLIED_REQUESTS_TABLE = "applied_requests"

_AFFECTED_SERVICE_COLUMNS = (
    "request_id",
    "requested_at",
    "shift_days",
    "service_id",
    "client_id",
    "date_renews",
)


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse raw user input into run parameters. Malformed values become null."""

    def trim_column(name: str) -> Column:
        return trim_input(col(name))

    keyword = trim_column("keyword")
    is_extension = trim_column("run_mode") == str(EXTEND)
    return requests.select(
        "request_id",
        "requested_at",
        when(keyword == "", defaults.KEYWORD).otherwise(keyword).alias("keyword"),
        parse_integer(trim_column("run_mode"), f"[{EXTEND}{COMPENSATE}]")
        .cast("int")
        .alias("run_mode"),
        parse_integer(trim_column("sid_min")).alias("sid_min"),
        parse_integer(trim_column("sid_max")).alias("sid_max"),
        when(is_extension, parse_id_list(col("exclude_ids"))).alias("excluded"),
        parse_integer(trim_column("shift_days"), DAYS_PATTERN)
        .cast("int")
        .alias("shift_days"),
        (is_extension & is_yes(col("fix_unpaid"))).alias("fix_unpaid"),
        (is_extension & is_yes(col("fix_abnormal"))).alias("fix_abnormal"),
        is_yes(col("confirm")).alias("confirmed"),
    )


def _with_packages(requests: DataFrame, package_names: DataFrame) -> DataFrame:
    """Left-join parsed requests to matching packages, flagging non-excluded matches as ``kept``."""
    parsed = _parse_requests(requests)
    matched = parsed.join(match_keywords(parsed, package_names), "keyword", "left")
    is_excluded = holds(array_contains("excluded", col("package_id")))
    return matched.withColumn(
        "kept", col("package_id").isNotNull() & ~is_excluded
    ).drop("excluded")


def _request_verdict(any_matched: Column, any_included: Column) -> Column:
    has_valid_range = holds(col("sid_min") <= col("sid_max"))
    return (
        when(col("run_mode").isNull(), "bad_mode")
        .when((col("run_mode") == COMPENSATE) & ~has_valid_range, "bad_range")
        .when(~any_matched, "no_packages")
        .when(~any_included, "all_excluded")
        .when(col("shift_days").isNull(), "bad_days")
        .when(~col("confirmed"), "declined")
        .otherwise("ok")
    )


def validate_requests(requests: DataFrame, package_names: DataFrame) -> DataFrame:
    """Return one row per request with its ``verdict`` and, if ``ok``, its run parameters."""
    matched = _with_packages(requests, package_names)
    group_columns = [
        name for name in matched.columns if name not in ("package_id", "kept")
    ]
    validated = (
        matched.groupBy(*group_columns)
        .agg(count("package_id").alias("matched"), count_if("kept").alias("packages"))
        .withColumn(
            "verdict", _request_verdict(col("matched") > 0, col("packages") > 0)
        )
    )
    output_columns = ("keyword", "packages", "shift_days", "fix_unpaid", "fix_abnormal")
    return validated.select(
        "request_id",
        "verdict",
        *(
            when(col("verdict") == "ok", col(name)).alias(name)
            for name in output_columns
        ),
    )


def get_rejected_requests(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the raw requests that failed validation, with their ``verdict``."""
    rejected = verdicts.filter(col("verdict") != "ok").select("request_id", "verdict")
    return requests.join(rejected, "request_id")


def get_request_targets(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the parameters of each pending ``ok`` request, one row per targeted ``pricing_id``.

    A package without offers yields a null ``pricing_id``, so no ``ok`` request is dropped. The
    result size depends only on the queue and the catalog. Materialize it before joining to
    services so that Spark has size statistics and can broadcast it if it is small.
    """
    pending = tables.not_yet_in(APPLIED_REQUESTS_TABLE, requests, "request_id")
    matched = _with_packages(pending, tables["package_names"]).filter("kept")
    accepted = matched.filter(_request_verdict(lit(True), lit(True)) == "ok")
    targets = accepted.join(get_offers(tables), "package_id", "left")
    return targets.drop("confirmed", "kept", "package_id", "plan_id")


def shift_kind(run_mode: Column) -> Column:
    """Map a request's run mode to the shift kind recorded in the run history."""
    return when(run_mode == EXTEND, "extend").otherwise("compensate")


def _get_targeted_services(targets: DataFrame, tables: Tables) -> DataFrame:
    """Filter active services to the targeted offers before any shuffle."""
    return with_offer(
        active_services(tables), targets.select("pricing_id"), "left_semi"
    )


def match_extension_services(targets: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per extension request and service eligible at the time of the request."""
    matched = with_offer(
        active_services(tables), targets.filter(col("run_mode") == EXTEND)
    )
    return matched.filter(will_renew(col("requested_at"))).select(
        *_AFFECTED_SERVICE_COLUMNS
    )


def match_compensation_services(
    targets: DataFrame, tables: Tables, parsed_fields: DataFrame | None = None
) -> DataFrame:
    """Return one row per compensation request and active service in its server range.

    Only fields in a requested range and services of a requested package are shuffled. When
    processing many batches, pass the :func:`server_fields` output as ``parsed_fields`` to parse it
    only once.
    """
    requests = targets.filter(col("run_mode") == COMPENSATE)
    server_number = col("server_number")
    ranges = requests.select("sid_min", "sid_max").distinct().collect()
    fields = server_fields(tables) if parsed_fields is None else parsed_fields
    servers = (
        fields.filter(coarse_range_filter(server_number, ranges))
        .select("service_id", server_number)
        .distinct()
    )
    matched = with_offer(
        _get_targeted_services(requests, tables).join(servers, "service_id"), requests
    )
    in_range = server_number.between(col("sid_min"), col("sid_max"))
    return matched.filter(in_range).select(*_AFFECTED_SERVICE_COLUMNS).distinct()


def plan_grants(grants: DataFrame) -> DataFrame:
    """Sum the compensation days granted to each service and compute its new renewal date."""
    totals = grants.groupBy("service_id", col("date_renews").alias("before_date")).agg(
        count("*").alias("requests"), F.sum("shift_days").alias("total_days")
    )
    return totals.withColumn(
        "after_date", add_days(col("before_date"), col("total_days"))
    )
