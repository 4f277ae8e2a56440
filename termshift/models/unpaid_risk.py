"""Predict which new invoices will remain unpaid."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, rint, struct

from termshift.functions.dates import timestamp_ntz_literal
from termshift.functions.rules import is_active
from termshift.models.fitting import fit_risk, lift
from termshift.operators.joins import prepare_for_skew_join
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables

CUTOFF = datetime(2026, 4, 1)


def score_invoices(invoices: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on invoices billed before ``cutoff`` and predict ``risk`` for the later ones.

    The features are the unpaid rates of the client and the currency, and the invoice's size
    relative to others in its currency. Payments on later invoices never leak into the features.
    """
    valid_invoices = invoices.filter(
        is_active() & (col("total") > 0) & col("paid").isNotNull()
    ).select(
        col("id").alias("invoice_id"),
        "client_id",
        # Wrap the currency in a struct to make the join key null-safe.
        struct("currency").alias("currency"),
        "date_billed",
        # Multiples of 1/1024 sum exactly, so features do not depend on row order.
        (rint(log("total") * 1024) / 1024).alias("size"),
        (col("paid") < col("total")).alias("is_unpaid"),
    )
    history = valid_invoices.filter(col("date_billed") < timestamp_ntz_literal(cutoff))
    account_stats = materialize(
        history.groupBy("client_id", "currency").agg(
            count("*").alias("billed"),
            count_if("is_unpaid").alias("unpaid"),
            F.sum("size").alias("sizes"),
        )
    )
    totals = struct(
        *(F.sum(name).alias(name) for name in ("billed", "unpaid", "sizes"))
    )
    client_stats = account_stats.groupBy("client_id").agg(totals.alias("of_client"))
    currency_stats = materialize(
        account_stats.groupBy("currency").agg(totals.alias("of_currency"))
    )
    base_rate_df = currency_stats.agg(
        F.sum("of_currency.unpaid") / F.sum("of_currency.billed")
    )
    base_rate = base_rate_df.first()[0] or 0.0

    def with_features(df: DataFrame, in_history: bool) -> DataFrame:
        def unpaid_lift(stats_col: str, prior: float) -> Column:
            # Leave each training invoice out of its own group's totals to avoid target leakage.
            unpaid = col(f"{stats_col}.unpaid") - (col("is_unpaid") & in_history).cast(
                "int"
            )
            billed = col(f"{stats_col}.billed") - int(in_history)
            return lift(unpaid, billed * base_rate, prior)

        mean_size = col("of_currency.sizes") / col("of_currency.billed")
        features = {
            "client_lift": unpaid_lift("of_client", prior=0.5),
            "currency_lift": unpaid_lift("of_currency", prior=20),
            "relative_size": coalesce(col("size") - mean_size, lit(0.0)),
        }
        joined_df = df.join(prepare_for_skew_join(client_stats), "client_id", "left")
        return joined_df.join(currency_stats, "currency", "left").withColumns(features)

    feature_cols = ["client_lift", "currency_lift", "relative_size"]
    risk = fit_risk(with_features(history, in_history=True), feature_cols, "is_unpaid")
    new_invoices = with_features(
        valid_invoices.filter(col("date_billed") >= timestamp_ntz_literal(cutoff)),
        in_history=False,
    )
    return new_invoices.select("invoice_id", risk.alias("risk"), "is_unpaid")


def unpaid_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the non-payment probability and outcome of invoices billed on or after ``cutoff``.

    At-risk clients can then be reminded before a cleanup voids their invoices.
    """
    return score_invoices(open_tables(spark, data_dir)["invoices"], cutoff)
