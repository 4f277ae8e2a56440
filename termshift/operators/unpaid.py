"""Find and void unpaid renewal invoices, and refund partial payments as credits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from termshift.functions.dates import timestamp_ntz_literal
from termshift.functions.rules import (
    CREDIT_CODES,
    holds,
    is_open_invoice,
    is_part_paid,
    is_renewal_link,
)
from termshift.operators.ordering import numbered
from termshift.sources.schemas import SCHEMAS
from termshift.sources.tables import Tables


def get_renewal_links(service_invoices: DataFrame) -> DataFrame:
    """Return ``service_id`` and ``invoice_id`` for every renewal link, including duplicates."""
    return service_invoices.filter(is_renewal_link()).select("service_id", "invoice_id")


def open_invoices(invoices: DataFrame) -> DataFrame:
    """Return open invoices, with ``id`` as ``invoice_id`` and ``client_id`` as ``billed_to``."""
    return invoices.filter(is_open_invoice()).select(
        col("id").alias("invoice_id"),
        col("client_id").alias("billed_to"),
        "currency",
        "total",
        "paid",
        "date_due",
    )


def unpaid_links(tables: Tables, services: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the renewal links between ``services`` and open invoices, including duplicates.

    Rows contain the :func:`open_invoices` columns plus the service's ``service_id``, ``client_id``
    and ``extra_columns``. Few invoices are open, so that join runs first to reduce the row count.
    """
    links = get_renewal_links(tables["service_invoices"])
    open_links = links.join(open_invoices(tables["invoices"]), "invoice_id")
    return open_links.join(
        services.select("service_id", "client_id", *extra_columns), "service_id"
    )


def get_unpaid_invoices(unpaid: DataFrame) -> DataFrame:
    """Deduplicate unpaid links to one row per invoice, with the :func:`open_invoices` columns."""
    invoice_columns = [
        "invoice_id",
        "billed_to",
        "currency",
        "total",
        "paid",
        "date_due",
    ]
    return unpaid.select(*invoice_columns).distinct()


def set_status(
    table: DataFrame, ids: DataFrame, status: str, among: Column
) -> DataFrame:
    """Set ``status`` on the rows that match ``ids`` and satisfy the ``among`` predicate.

    The predicate is expected to be selective, so most rows bypass the join and its shuffle.
    """
    status_updates = ids.toDF("id").distinct().withColumn("_status", lit(status))
    candidates = table.filter(among).join(status_updates, "id", "left")
    updated = candidates.withColumn("status", coalesce("_status", "status")).drop(
        "_status"
    )
    return table.filter(~holds(among)).unionByName(updated)


def void(invoices: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Return the invoices table with every invoice referenced by ``unpaid`` set to ``void``."""
    return set_status(
        invoices, unpaid.select("invoice_id"), "void", among=is_open_invoice()
    )


def build_credits_per_link(
    unpaid: DataFrame, ledger: DataFrame, credited_at: datetime | Column
) -> DataFrame:
    """Build one credit per partially paid link, payable to the service's client.

    An invoice with multiple links is credited multiple times.
    """
    return _build_ledger_rows(unpaid, "client_id", ledger, credited_at)


def build_credits_per_invoice(
    unpaid: DataFrame, ledger: DataFrame, credited_at: datetime
) -> DataFrame:
    """Build one credit per partially paid invoice, payable to the billed client."""
    return _build_ledger_rows(
        get_unpaid_invoices(unpaid), "billed_to", ledger, credited_at
    )


def _build_ledger_rows(
    payments: DataFrame,
    payee_column: str,
    ledger: DataFrame,
    credited_at: datetime | Column,
) -> DataFrame:
    """Build credit rows with ``invoice_id`` and sequential ids after the ledger's maximum id."""
    refunds = payments.filter(is_part_paid()).select(
        timestamp_ntz_literal(credited_at).alias("date_added"),
        "invoice_id",
        col(payee_column).alias("client_id"),
        col("paid").alias("amount"),
        "currency",
    )
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    return (
        numbered(
            refunds, ["date_added", "invoice_id", "client_id"], "id", start=max_id + 1
        )
        .withColumns({column: lit(code) for column, code in CREDIT_CODES.items()})
        .select(*SCHEMAS["client_transactions"].names, "invoice_id")
    )
