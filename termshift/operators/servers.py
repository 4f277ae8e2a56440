"""Match services by their free-text ``server_id`` field and plan outage compensation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from termshift.campaigns import Compensation
from termshift.functions.dates import add_days, days_between
from termshift.functions.rules import holds, server_number
from termshift.operators.joins import cross_join_totals
from termshift.operators.ordering import numbered
from termshift.operators.packages import count_packages
from termshift.operators.scope import get_services_in_scope
from termshift.sources.tables import Tables


def server_fields(tables: Tables) -> DataFrame:
    """Return ``service_id``, raw ``server_id`` and parsed ``server_number`` per server field."""
    fields = tables["service_fields"].filter(col("key") == "server_id")
    return fields.select(
        "service_id",
        col("value").alias("server_id"),
        server_number(col("value")).alias("server_number"),
    )


def _get_fields_in_range(tables: Tables, campaign: Compensation) -> DataFrame:
    in_range = col("server_number").between(campaign.sid_min, campaign.sid_max)
    return server_fields(tables).filter(in_range)


def _join_services_in_scope(
    fields: DataFrame, tables: Tables, campaign: Compensation
) -> DataFrame:
    services = get_services_in_scope(tables, campaign.keyword).select(
        "service_id", "package_id", "date_renews"
    )
    return fields.join(services, "service_id")


def match_server_fields(tables: Tables, campaign: Compensation) -> DataFrame:
    """Return the server fields in the campaign's range that belong to in-scope services.

    Duplicate fields are preserved. No date filter is applied, because an outage affects a service
    regardless of its dates.
    """
    return _join_services_in_scope(
        _get_fields_in_range(tables, campaign), tables, campaign
    )


def count_server_matches(tables: Tables, campaign: Compensation) -> DataFrame:
    """Count each distinct :func:`match_server_fields` row as ``hits``, aggregating pre-join."""
    fields = _get_fields_in_range(tables, campaign)
    field_counts = fields.groupBy(*fields.columns).agg(count("*").alias("hits"))
    return _join_services_in_scope(field_counts, tables, campaign)


def plan_compensation(matches: DataFrame, days: int) -> DataFrame:
    """Return one row per matched service, adding ``days`` once regardless of its match count."""
    by_service = matches.groupBy("service_id", col("date_renews").alias("before_date"))
    match_counts = by_service.agg(F.sum("hits").alias("hits"))
    return match_counts.withColumn("after_date", add_days(col("before_date"), days))


def summarize_compensation(
    tables: Tables, campaign: Compensation, plan: DataFrame
) -> DataFrame:
    """Return a single row of summary metrics for a compensation.

    Null dates count as neither matched nor mismatched.
    """
    shift_matches = days_between("before_date", "after_date") == campaign.days
    date_metrics = plan.agg(
        coalesce(F.sum("hits"), lit(0)).alias("updated"),
        count("*").alias("distinct_services"),
        F.sum(col("hits") * holds(shift_matches).cast("bigint")).alias("matched"),
        F.sum(col("hits") * holds(~shift_matches).cast("bigint")).alias("mismatched"),
    )
    return cross_join_totals(
        count_packages(tables["package_names"], campaign.keyword), date_metrics
    )


def with_server_position(matches: DataFrame, *partition_columns: str) -> DataFrame:
    """Expand each match into ``hits`` rows and assign a ``list_position`` ordered by server number.

    ``matches`` must include ``package_name``. If a partition column is given, numbering restarts
    at 1 for each of its values.
    """
    sort_columns = [
        *partition_columns,
        "server_number",
        "service_id",
        "server_id",
        "package_name",
    ]
    selected = matches.select(*sort_columns, "date_renews", "hits")
    ranked = numbered(
        selected,
        sort_columns,
        "list_position",
        copies=col("hits"),
        restart=bool(partition_columns),
    )
    return ranked.drop("hits")
