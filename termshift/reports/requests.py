"""Batch previews of pending requests, each evaluated independently against the current tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    sort_array,
)

from termshift.operators.requests import (
    match_compensation_services,
    match_extension_services,
    get_request_targets,
)
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables


def _get_pending_requests_and_services(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the pending ``ok`` requests and their matches, one row per request and service."""
    tables = open_tables(spark, data_dir)
    targets = materialize(get_request_targets(tables["campaign_requests"], tables))
    matched_services = match_extension_services(targets, tables).unionByName(
        match_compensation_services(targets, tables)
    )
    return (
        targets.select("request_id", "run_mode", "shift_days").distinct(),
        matched_services,
    )


def request_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected service and client counts and the renewal date range per valid request."""
    valid_requests, matched_services = _get_pending_requests_and_services(
        spark, data_dir
    )
    totals = matched_services.groupBy("request_id").agg(
        count("*").alias("services"),
        count_distinct("client_id").alias("reached_clients"),
        F.min("date_renews").alias("earliest"),
        F.max("date_renews").alias("latest"),
    )
    return (
        valid_requests.drop("shift_days").join(totals, "request_id", "left").fillna(0)
    )


def request_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of valid requests that would shift the same services, with their Jaccard index.

    Services are first counted by their set of matching requests, and only the distinct sets are
    exploded into pairs. The number of sets depends on the queue, not on the number of services.
    """
    valid_requests, matched_services = _get_pending_requests_and_services(
        spark, data_dir
    )
    request_sets = materialize(
        matched_services.groupBy("service_id")
        .agg(sort_array(collect_list("request_id")).alias("requests"))
        .groupBy("requests")
        .count()
    )
    exploded_sets = request_sets.withColumn("request_id", explode("requests"))
    service_counts = exploded_sets.groupBy("request_id").agg(
        F.sum("count").alias("size")
    )
    request_stats = service_counts.join(valid_requests, "request_id").select(
        "request_id", "size", "shift_days"
    )
    higher_ids = F.filter("requests", lambda other_id: other_id > col("request_id"))
    shared_count = col("shared_services")
    return (
        exploded_sets.withColumn("request_b", explode(higher_ids))
        .groupBy(col("request_id").alias("request_a"), "request_b")
        .agg(F.sum("count").alias("shared_services"))
        .join(request_stats.toDF("request_a", "size_a", "days_a"), "request_a")
        .join(request_stats.toDF("request_b", "size_b", "days_b"), "request_b")
        .select(
            "request_a",
            "request_b",
            shared_count,
            (shared_count / (col("size_a") + col("size_b") - shared_count)).alias(
                "overlap"
            ),
            (col("days_a") + col("days_b")).alias("combined_days"),
        )
    )
