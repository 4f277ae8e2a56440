"""Standalone jobs for the billing steps of the unpaid cleanup: refunding and voiding invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from termshift.defaults import AS_OF, KEYWORD
from termshift.functions.rules import holds, is_credit
from termshift.operators.joins import prepare_for_skew_join, union_by_name
from termshift.operators.scope import get_services_in_scope
from termshift.operators.unpaid import (
    build_credits_per_invoice,
    build_credits_per_link,
    unpaid_links,
    void,
)
from termshift.sources.schemas import LEDGER_TABLE, MONEY_SUM_TYPE
from termshift.sources.warehouse import open_warehouse


def partial_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Credit partial payments per unpaid link, as an extension does, and return the new ledger rows.

    An invoice with multiple links is refunded multiple times; use
    :func:`refund_once_per_invoice` to avoid duplicate refunds.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    run = warehouse.start(
        "refund_per_link", run_id, {"keyword": keyword, "as_of": as_of}
    )
    unpaid = unpaid_links(run.tables, get_services_in_scope(run.tables, keyword))
    credits = run.step(
        "credits",
        lambda: build_credits_per_link(unpaid, run.tables[LEDGER_TABLE], as_of),
    )
    run.publish(append={LEDGER_TABLE: "credits"})
    return credits.drop("invoice_id")


def refund_once_per_invoice(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Credit the billed client once for each partially paid renewal invoice.

    Returns the new credits, each with the client's total credits in that currency.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    run = warehouse.start(
        "refund_per_invoice", run_id, {"keyword": keyword, "as_of": as_of}
    )
    unpaid = unpaid_links(run.tables, get_services_in_scope(run.tables, keyword))
    credits = run.step(
        "credits",
        lambda: build_credits_per_invoice(unpaid, run.tables[LEDGER_TABLE], as_of),
    )
    ledger = run.publish(append={LEDGER_TABLE: "credits"})[LEDGER_TABLE]

    # Use a struct as a null-safe join key so that null currencies match.
    account_key = struct("client_id", "currency").alias("account")
    credit_totals = (
        ledger.filter(is_credit())
        .groupBy(account_key)
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("client_credits"))
    )
    new_credits = credits.select(
        "invoice_id", "client_id", "currency", "amount", account_key
    )
    return new_credits.join(prepare_for_skew_join(credit_totals), "account").drop(
        "account"
    )


def void_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Void the open renewal invoices of active services whose package matches the keyword.

    Returns every published invoice, with ``voided_now`` set on those that this run changed.
    """
    run = open_warehouse(spark, data_dir, out_dir).start(
        "void", run_id, {"keyword": keyword}
    )
    unpaid = unpaid_links(run.tables, get_services_in_scope(run.tables, keyword))
    voided_ids = run.step("voided", unpaid.select("invoice_id").distinct())
    run.step("invoices", void(run.tables["invoices"], voided_ids))
    published = run.publish(replace=["invoices"])["invoices"]

    invoices = published.select(
        col("id").alias("invoice_id"), "status", "total", "paid"
    )
    is_void = col("status") == "void"
    flags = voided_ids.withColumn("voided_now", lit(True))
    voided_invoices = invoices.filter(is_void).join(flags, "invoice_id", "left")
    return union_by_name([voided_invoices, invoices.filter(~holds(is_void))]).fillna(
        False
    )
