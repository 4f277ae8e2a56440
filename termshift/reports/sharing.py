"""Reports on services connected by shared invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from termshift.defaults import KEYWORD
from termshift.operators.graph import find_nearest_seeds, find_connected_services
from termshift.operators.scope import (
    active_services,
    get_all_services,
    with_keyword_flag,
)
from termshift.operators.unpaid import get_renewal_links, unpaid_links
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables


def shared_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each service to its connected component in the graph of shared renewal invoices.

    If a campaign is batched by these groups, no batch voids an invoice that another depends on.
    """
    tables = open_tables(spark, data_dir)
    services = get_all_services(tables).select("service_id", "client_id")
    links = get_renewal_links(tables["service_invoices"]).join(
        services, "service_id", "left_semi"
    )
    connected_services = materialize(
        services.join(find_connected_services(links), "service_id")
    )
    group_stats = connected_services.groupBy("label").agg(
        F.min("service_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("client_id").alias("group_clients"),
    )
    service_groups = connected_services.join(materialize(group_stats), "label")
    return services.join(service_groups, "service_id", "left").select(
        "service_id",
        coalesce("group_id", "service_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_clients", lit(1)).alias("group_clients"),
    )


def void_cascade(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Find the services the unpaid cleanup would affect if it cascaded through voided invoices.

    Wave 0 contains keyword-matched services with an open renewal invoice; each later wave shares an
    open invoice with the previous one. ``origin_id`` is the nearest service in wave 0.
    """
    tables = open_tables(spark, data_dir)
    services = with_keyword_flag(active_services(tables), tables, keyword)
    links = materialize(
        unpaid_links(tables, services, "has_keyword")
        .select("service_id", "invoice_id", "has_keyword")
        .distinct()
    )
    invoice_counts = links.groupBy("service_id").agg(count("*").alias("open_invoices"))
    seeds = links.filter("has_keyword").select("service_id").distinct()
    return find_nearest_seeds(links, seeds).join(invoice_counts, "service_id")
