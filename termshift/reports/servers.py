"""Reports on services by server: outage impact and server ID data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    rint,
    sequence,
    when,
)

from termshift.campaigns import Compensation
from termshift.functions.text import parse_leading_number
from termshift.operators.packages import with_listing_name
from termshift.operators.scope import active_services
from termshift.operators.servers import (
    count_server_matches,
    with_server_position,
    server_fields,
    match_server_fields,
)
from termshift.sources.warehouse import open_tables

MAX_SERVER_NUMBER = 999_999_999

# 2^14 registers per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def services_in_server_range(
    spark: SparkSession, data_dir: str, campaign: Compensation = Compensation()
) -> DataFrame:
    """Return active services matching the keyword and server range, one row per matching field."""
    matched_fields = match_server_fields(open_tables(spark, data_dir), campaign)
    return matched_fields.select(
        "service_id", "server_id", "server_number", "date_renews"
    )


def server_listing(
    spark: SparkSession, data_dir: str, campaign: Compensation = Compensation()
) -> DataFrame:
    """List a compensation's services in server order, with package names, for confirmation."""
    tables = open_tables(spark, data_dir)
    named_services = with_listing_name(
        count_server_matches(tables, campaign), tables["package_names"]
    )
    return with_server_position(named_services).drop("server_number")


def server_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active services whose server ID could make a compensation skip or wrongly match them."""
    tables = open_tables(spark, data_dir)
    raw_id = col("server_id")
    field_stats = (
        server_fields(tables)
        .groupBy("service_id")
        .agg(
            count("*").alias("field_rows"),
            F.min("server_number").alias("lowest"),
            F.max("server_number").alias("highest"),
            bool_or(raw_id.isNotNull() & parse_leading_number(raw_id).isNull()).alias(
                "not_numeric"
            ),
            bool_or(~raw_id.rlike(r"\A[0-9]+\z")).alias("untidy"),
        )
    )
    problem = (
        when(col("lowest").isNull(), "missing")
        .when(col("lowest") != col("highest"), "conflicting")
        .when(col("not_numeric"), "not_numeric")
        .when(col("untidy"), "untidy")
        .when(col("field_rows") > 1, "repeated")
    )
    return (
        active_services(tables)
        .join(field_stats, "service_id", "left")
        .select(
            "service_id", problem.alias("problem"), "field_rows", "lowest", "highest"
        )
        .dropna(subset="problem")
        .fillna(0, ["field_rows"])
    )


def approx_clients_per_server_range(
    spark: SparkSession, data_dir: str, *, servers: int = 13
) -> DataFrame:
    """Estimate the distinct clients affected by an outage, per server and per server range.

    Each server starts a range of ``servers`` consecutive numbers. One HyperLogLog sketch is built
    per server and unioned into ranges, so services are scanned once regardless of range width.
    """
    tables = open_tables(spark, data_dir)
    server_number = col("server_number")
    service_servers = (
        server_fields(tables)
        .filter(
            server_number.between(0, MAX_SERVER_NUMBER)
            & (server_number == rint(server_number))
        )
        .select("service_id", server_number.cast("bigint").alias("server_number"))
        .distinct()
    )
    server_sketches = (
        service_servers.join(active_services(tables), "service_id")
        .groupBy("server_number")
        .agg(
            count("*").alias("services"),
            hll_sketch_agg("client_id", _SKETCH_BITS).alias("clients"),
        )
    )
    is_range_start = col("offset") == 0
    return (
        server_sketches.withColumn(
            "offset", explode(sequence(lit(0), lit(servers - 1)))
        )
        .groupBy((server_number - col("offset")).alias("server_number"))
        .agg(
            F.max(when(is_range_start, col("services"))).alias("services"),
            F.max(when(is_range_start, hll_sketch_estimate("clients"))).alias(
                "server_clients"
            ),
            hll_sketch_estimate(hll_union_agg("clients")).alias("range_clients"),
        )
        .dropna(subset="services")
    )
