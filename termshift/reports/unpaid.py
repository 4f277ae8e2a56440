"""Reports on open renewal invoices: outstanding balances and the impact of the unpaid cleanup."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    spark_partition_id,
    when,
)

from termshift.defaults import AS_OF, KEYWORD
from termshift.functions.dates import days_between, timestamp_ntz_literal
from termshift.functions.rules import holds, is_active, is_open_invoice, is_part_paid
from termshift.operators.joins import prepare_for_skew_join
from termshift.operators.scope import (
    get_all_services,
    get_services_in_scope,
    with_keyword_flag,
)
from termshift.operators.unpaid import (
    get_renewal_links,
    get_unpaid_invoices,
    unpaid_links,
)
from termshift.sources.schemas import MONEY_TYPE, MONEY_SUM_TYPE
from termshift.sources.warehouse import open_tables

# Inclusive upper bound, in days past due, of each age band except the last.
AGE_BANDS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}

# Sketches are merged in this many groups first, so no task receives one from every input split.
_SKETCH_GROUPS = 64


def _load_unpaid_links(spark: SparkSession, data_dir: str, keyword: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return unpaid_links(tables, get_services_in_scope(tables, keyword))


def unpaid_renewals(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Return open renewal invoices for active services matching the keyword, one row per link."""
    balance = (col("total") - col("paid")).cast(MONEY_TYPE).alias("balance")
    return _load_unpaid_links(spark, data_dir, keyword).select(
        "service_id", "invoice_id", "client_id", "currency", "total", "paid", balance
    )


def unpaid_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate the debt the unpaid cleanup would write off, by currency and days past due."""
    days_past_due = days_between("date_due", timestamp_ntz_literal(as_of))
    age_band = when(days_past_due.isNull(), "unknown")
    for label, upper_bound in AGE_BANDS.items():
        age_band = age_band.when(days_past_due <= upper_bound, label)
    return (
        get_unpaid_invoices(_load_unpaid_links(spark, data_dir, keyword))
        .groupBy("currency", age_band.otherwise("over_90").alias("age_band"))
        .agg(
            count("*").alias("invoices"),
            count_distinct("billed_to").alias("debtors"),
            F.sum("paid").cast(MONEY_SUM_TYPE).alias("paid"),
            F.sum(col("total") - col("paid")).cast(MONEY_SUM_TYPE).alias("balance"),
        )
    )


def duplicate_refund_exposure(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Find invoices that per-link refunds would credit more than once, with the excess amount."""
    paid, link_count = col("paid"), col("links")
    return (
        _load_unpaid_links(spark, data_dir, keyword)
        .filter(is_part_paid())
        .groupBy("invoice_id", "currency", "paid")
        .agg(
            count("*").alias("links"),
            count_distinct("service_id").alias("services"),
            count_distinct("client_id").alias("credited_clients"),
        )
        .filter(link_count > 1)
        .withColumns(
            {
                "refund_once": paid,
                "refund_per_link": (paid * link_count).cast(MONEY_SUM_TYPE),
                "excess": (paid * (link_count - 1)).cast(MONEY_SUM_TYPE),
            }
        )
        .drop("paid")
    )


def void_side_effects(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Find services whose renewal invoice would be voided without a date reset, with the reason."""
    tables = open_tables(spark, data_dir)
    voided_ids = (
        unpaid_links(tables, get_services_in_scope(tables, keyword))
        .select("invoice_id")
        .distinct()
    )
    links = get_renewal_links(tables["service_invoices"])
    voided_links = links.join(
        prepare_for_skew_join(voided_ids), "invoice_id", "left_semi"
    )
    reason = (
        when(~holds(is_active()), "not_active")
        .when(~col("has_keyword"), "other_package")
        .when(col("date_last_renewed").isNull(), "never_renewed")
    )
    services = with_keyword_flag(get_all_services(tables), tables, keyword)
    skipped_services = services.withColumn("reason", reason).dropna(subset="reason")
    affected_links = voided_links.join(skipped_services, "service_id")
    return affected_links.select(
        "invoice_id", "service_id", "client_id", "reason", "date_renews"
    ).distinct()


def approx_frequent_debtors(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find a cleanup's heavy hitters: clients with at least ``share`` of all open invoices.

    Uses a single pass with a fixed-size frequent-items sketch; client IDs are never shuffled. The
    sketch overcounts by at most 3.5 / sketch_size of all rows and is sized to keep that under a
    quarter of ``share``, so no heavy hitter is missed and no client far below it is reported.
    """
    sketch_size = math.ceil(14 / share)
    num_candidates = math.ceil(2 / share)
    sketches = (
        open_tables(spark, data_dir)["invoices"]
        .filter(is_open_invoice())
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(client_id, {sketch_size})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("rows").alias("all_open"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
    debtors = merged_sketch.select(
        top_k.alias("client_id", "open_invoices"), "all_open"
    )
    return debtors.filter(col("open_invoices") / col("all_open") >= share)
