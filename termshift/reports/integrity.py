"""Data quality checks on a campaign's input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from termshift.operators.joins import union_by_name
from termshift.sources.schemas import BILLING_TABLES, LEDGER_TABLE
from termshift.sources.tables import Tables
from termshift.sources.warehouse import open_tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "services.pricing_id": "package_pricing.id",
    "package_pricing.pricing_id": "pricings.id",
    "package_pricing.package_id": "package_names.package_id",
    "service_fields.service_id": "services.id",
    "service_invoices.service_id": "services.id",
    "service_invoices.invoice_id": "invoices.id",
}

# Columns that should uniquely identify a row, although the database does not enforce it.
NATURAL_KEYS = {
    "package_names": ("package_id", "lang"),
    "service_fields": ("service_id", "key"),
    "service_invoices": ("service_id", "invoice_id", "type"),
}


def _summarize_check(
    check_name: str, key_counts: DataFrame, failed_count: Column
) -> DataFrame:
    """Aggregate per-key row counts (``count``) into a single summary row for a check."""
    return key_counts.agg(
        lit(check_name).alias("check_name"),
        coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
        coalesce(F.sum(failed_count), lit(0)).alias("rows_failed"),
        count_if(failed_count > 0).alias("keys_failed"),
    )


def _check_foreign_key(tables: Tables, source: str, target: str) -> DataFrame:
    def select_column(qualified_name: str, alias: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables[table].select(col(column).alias(alias))

    key_counts = select_column(source, "used").groupBy("used").count()
    joined = key_counts.join(
        select_column(target, "known").distinct(), col("used") == col("known"), "left"
    )
    return _summarize_check(source, joined, when(col("known").isNull(), col("count")))


def _check_duplicate_keys(
    tables: Tables, table: str, key_cols: tuple[str, ...]
) -> DataFrame:
    return _summarize_check(
        f"{table}.repeat", tables[table].groupBy(*key_cols).count(), col("count") - 1
    )


def load_billing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input schemas, then count orphaned foreign keys and duplicate natural keys.

    A schema mismatch raises an error. Invalid rows are only reported, never dropped or repaired: an
    orphaned key hides a service from campaigns, and a duplicate link is refunded twice.
    """
    tables = open_tables(spark, data_dir)
    tables.check(name for name in BILLING_TABLES if name != LEDGER_TABLE)
    orphan_checks = [
        _check_foreign_key(tables, source, target)
        for source, target in FOREIGN_KEYS.items()
    ]
    duplicate_checks = [
        _check_duplicate_keys(tables, table, key_cols)
        for table, key_cols in NATURAL_KEYS.items()
    ]
    return union_by_name([*orphan_checks, *duplicate_checks])
