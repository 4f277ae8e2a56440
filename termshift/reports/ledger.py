"""Checks on the ledger of payments and credits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, struct, when

from termshift.functions.dates import timestamp_ntz_literal
from termshift.functions.rules import holds, is_credit, is_part_paid
from termshift.operators.joins import union_by_name
from termshift.operators.ordering import add_sequence_columns
from termshift.operators.sessions import sessionize_events
from termshift.sources.schemas import MONEY_SUM_TYPE
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables


def double_posted_credits(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 3600
) -> DataFrame:
    """Find sessions of equal credits to a client, each within ``gap_seconds`` of the previous one.

    Reruns and shared invoices cause these duplicates. ``excess`` sums all credits but the first.
    """
    ledger = open_tables(spark, data_dir)["client_transactions"]
    credits = ledger.filter(is_credit() & (col("amount") > 0))
    key_cols = ["client_id", "amount", "currency"]
    first_posting = F.min(struct("date_added", "id")).alias("first")
    sessions = (
        sessionize_events(credits, key_cols, "date_added", gap_seconds, first_posting)
        .groupBy(*key_cols, "session_start")
        .agg(
            F.min("first")["id"].alias("first_id"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("postings"),
        )
    )
    return sessions.filter(col("postings") > 1).select(
        "first_id",
        *key_cols,
        col("session_start").alias("first_at"),
        "last_at",
        "postings",
        (col("amount") * (col("postings") - 1)).cast(MONEY_SUM_TYPE).alias("excess"),
    )


def unrefunded_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments on voided invoices with no matching ledger credit, per client and amount.

    Ledger rows have no invoice reference, so each credit is matched to the latest unmatched void
    with the same client, currency and amount billed on or before it. Remaining voids are reported
    as ``unrefunded``, unless they predate the ledger or have no billing date. The refund status of
    those is unknown, so they are reported separately as ``before_ledger``.
    """
    tables = open_tables(spark, data_dir)
    ledger = tables["client_transactions"]
    ledger_start = timestamp_ntz_literal(
        ledger.agg(F.min("date_added")).first()[0] or datetime.max
    )

    def to_entries(
        df: DataFrame, amount_col: str, timestamp_col: str, is_void: bool
    ) -> DataFrame:
        return df.select(
            struct("client_id", "currency", col(amount_col).alias("amount")).alias(
                "account"
            ),
            col(timestamp_col).alias("at"),
            lit(not is_void).alias("is_credit"),
            "id",
        )

    voids = tables["invoices"].filter((col("status") == "void") & is_part_paid())
    void_entries = to_entries(voids, "paid", "date_billed", is_void=True)
    credit_entries = to_entries(
        ledger.filter(is_credit()), "amount", "date_added", is_void=False
    )
    balance_delta = when(col("is_credit"), -1).otherwise(
        holds(col("at") >= ledger_start).cast("int")
    )
    running_balances = add_sequence_columns(
        materialize(union_by_name([void_entries, credit_entries])),
        ["account"],
        ["at", "is_credit", "id"],
        balance_delta,
    )
    # If the minimum running balance is negative, its magnitude is the number of unmatched credits.
    unmatched_credits = -least(F.min("position"), lit(0))
    missing_refunds = {
        "unrefunded": F.sum(balance_delta) + unmatched_credits,
        "before_ledger": greatest(
            count_if(balance_delta == 0) - unmatched_credits, lit(0)
        ),
    }
    return (
        running_balances.groupBy("account")
        .agg(
            count_if(~col("is_credit")).alias("voids"),
            *(count.alias(name) for name, count in missing_refunds.items()),
        )
        .filter(col("unrefunded") + col("before_ledger") > 0)
        .select("account.*", "voids", *missing_refunds)
        .withColumns(
            {
                name: (col("amount") * col(name)).cast(MONEY_SUM_TYPE)
                for name in missing_refunds
            }
        )
    )
