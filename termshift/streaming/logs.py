"""Streaming reconciliation of run logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from termshift.functions import log_lines
from termshift.functions.dates import days_between, parse_time
from termshift.sources.warehouse import open_warehouse
from termshift.streaming.feeds import DEFAULT_BATCHES, open_feed
from termshift.streaming.tables import StreamTable, upsert_aggregate

LOGGED_SHIFTS = StreamTable("logged_shifts", key=("run_id", "service_id"))


def stream_log_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Pair the BEFORE and AFTER log lines per run and service to compute the actual date shift.

    Keeping the lowest-numbered line of each type is an aggregation unaffected by duplicates or
    arrival order, so it needs neither a join nor deduplication state.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    line = col("line")
    listings_df = (
        open_feed(warehouse, "run_logs", feed_dir, batches)
        .filter(
            log_lines.has_listing_prefix(line, "BEFORE")
            | log_lines.has_listing_prefix(line, "AFTER")
        )
        .withColumn("service_id", log_lines.service_id(line))
        .dropna(subset="service_id")
        .withColumn("stamp", log_lines.extract_listing_timestamp(line))
        .withColumn("date", parse_time(col("stamp")))
        .filter(log_lines.is_valid_timestamp(col("stamp"), col("date")))
    )

    def get_first_line(prefix: str) -> Column:
        return F.min(
            when(log_lines.has_listing_prefix(line, prefix), struct("line_no", "date"))
        )

    pairing_status = (
        when(col("after").isNull(), "before_only")
        .when(col("before").isNull(), "after_only")
        .otherwise("both")
    )
    pairs_df = (
        listings_df.groupBy("run_id", "service_id")
        .agg(
            get_first_line("BEFORE").alias("before"),
            get_first_line("AFTER").alias("after"),
        )
        .select(
            "run_id",
            "service_id",
            pairing_status.alias("pairing"),
            col("before.date").alias("before_date"),
            col("after.date").alias("after_date"),
            days_between("before.date", "after.date").alias("moved_days"),
        )
    )
    return upsert_aggregate(warehouse, LOGGED_SHIFTS, pairs_df)
