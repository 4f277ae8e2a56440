"""Select the services in a campaign's scope and enrich them with catalog data.

``services.pricing_id`` references ``package_pricing``, not ``pricings``. To avoid ambiguity,
``pricings.id`` is exposed as ``plan_id`` here and downstream.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from termshift.functions.rules import gap_days, holds, is_active, will_renew
from termshift.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    union_by_name,
)
from termshift.operators.packages import filter_matching_names
from termshift.sources.tables import Tables


def get_all_services(tables: Tables) -> DataFrame:
    """Return all services, with ``id`` renamed to ``service_id``."""
    return tables["services"].withColumnRenamed("id", "service_id")


def active_services(tables: Tables) -> DataFrame:
    """Return the active services across all packages."""
    return get_all_services(tables).filter(is_active())


def get_offers(tables: Tables) -> DataFrame:
    """Return ``pricing_id``, ``package_id`` and ``plan_id`` for every subscription offer."""
    return tables["package_pricing"].select(
        col("id").alias("pricing_id"), "package_id", col("pricing_id").alias("plan_id")
    )


def get_keyword_offers(
    tables: Tables, keyword: str, exclude_ids: str = ""
) -> DataFrame:
    """Return the offers for packages that match the keyword."""
    matching_names = filter_matching_names(
        tables["package_names"], keyword, exclude_ids
    )
    return get_offers(tables).join(matching_names, "package_id", "left_semi")


def with_offer(services: DataFrame, offers: DataFrame, how: str = "inner") -> DataFrame:
    """Join services to offers on ``pricing_id``, dropping unmatched services by default."""
    return services.join(broadcast_if_small(offers), "pricing_id", how)


def with_plan(services: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join on ``plan_id`` to add ``term``, ``period``, ``price``, ``currency`` and ``has_plan``."""
    plans = tables["pricings"].select(
        col("id").alias("plan_id"),
        "term",
        "period",
        "price",
        "currency",
        lit(True).alias("has_plan"),
    )
    return services.join(broadcast_if_small(plans), "plan_id", how)


def with_keyword_flag(services: DataFrame, tables: Tables, keyword: str) -> DataFrame:
    """Add a ``has_keyword`` flag that is true when the service's package matches the keyword."""
    flags = get_keyword_offers(tables, keyword).select(
        "pricing_id", lit(True).alias("has_keyword")
    )
    return with_offer(services, flags, "left").fillna(False, ["has_keyword"])


def left_join_in_scope(
    services: DataFrame, updates: DataFrame, offers: DataFrame | None
) -> DataFrame:
    """Left-join services on ``id`` to ``updates`` that cover only active services of ``offers``.

    If ``offers`` is broadcastable and ``updates`` is not, out-of-scope services bypass the join and
    its shuffle. If ``offers`` is None, ``updates`` may reference any service.
    """
    if offers is None or is_broadcastable(updates) or not is_broadcastable(offers):
        return services.join(updates, "id", "left")
    flags = offers.select("pricing_id", lit(True).alias("_offered")).distinct()
    flagged = with_offer(services, flags, "left").select(*services.columns, "_offered")
    in_scope = holds(is_active() & col("_offered"))
    joined = flagged.filter(in_scope).join(updates, "id", "left")
    return union_by_name([joined, flagged.filter(~in_scope)]).drop("_offered")


def get_services_in_scope(
    tables: Tables, keyword: str, exclude_ids: str = ""
) -> DataFrame:
    """Return one row per active service whose package matches the keyword, with ``package_id``."""
    return with_offer(
        active_services(tables), get_keyword_offers(tables, keyword, exclude_ids)
    )


def eligible(
    tables: Tables, keyword: str, as_of: datetime, exclude_ids: str = ""
) -> DataFrame:
    """Return the in-scope services that are eligible for an extension at ``as_of``."""
    return get_services_in_scope(tables, keyword, exclude_ids).filter(will_renew(as_of))


def summarize_renewals_by_package(services: DataFrame) -> DataFrame:
    """Return the service count and the earliest and latest renewal dates per package."""
    return services.groupBy("package_id").agg(
        count("*").alias("services"),
        F.min("date_renews").alias("earliest"),
        F.max("date_renews").alias("latest"),
    )


def compute_renewal_gaps(tables: Tables) -> DataFrame:
    """Compute ``gap_days`` between the last and next renewal for active services with both dates."""
    dated_services = active_services(tables).dropna(
        subset=["date_renews", "date_last_renewed"]
    )
    return dated_services.withColumn("gap_days", gap_days())
