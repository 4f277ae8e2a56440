"""Test the models for ranking quality on held-out data and for temporal data leakage."""

import random
from datetime import timedelta
from decimal import Decimal

import pandas as pd
import pytest

from termshift.models import cancellation_risk, unpaid_risk
from termshift.models.cancellation_risk import cancellation_risk_model
from termshift.models.gap_anomaly import renewal_gap_anomaly_model
from termshift.models.unpaid_risk import unpaid_risk_model
from termshift.operators.scope import get_all_services
from termshift.sources.warehouse import open_tables
from tests.brute_force import query
from tests.support import to_multiset, index_by_key, day, read_rows, make_service

# Maps each model to its minimum ROC AUC and a query for its expected rows and labels.
MODELS = {
    unpaid_risk_model: (
        0.66,
        """SELECT id, paid < total AS label FROM invoices
           WHERE status = 'active' AND total > 0 AND paid IS NOT NULL
               AND date_billed >= '2026-04-01'""",
    ),
    cancellation_risk_model: (
        0.62,
        """SELECT id, coalesce(date_canceled < '2026-06-30', false) AS label FROM services
           WHERE date_added < '2026-01-01' AND coalesce(date_canceled >= '2026-01-01', true)""",
    ),
    renewal_gap_anomaly_model: (
        0.90,
        """SELECT service_id AS id, coalesce(gap_days > limit_days, false) AS label FROM active
           WHERE gap_days IS NOT NULL""",
    ),
}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("model", MODELS)
def test_held_out_auc_meets_threshold(spark, large_dir, model):
    result = model(spark, large_dir).toArrow().to_pandas()
    *_, score_col, label_col = result.columns
    assert area_under_roc(result[score_col], result[label_col]) >= MODELS[model][0]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("model", MODELS)
def test_every_row_gets_a_score(request, spark, model, folder):
    data_dir = request.getfixturevalue(folder)
    result = model(spark, data_dir).toArrow()
    key_col, *_, score_col, label_col = result.column_names
    expected = {row["id"]: row["label"] for row in query(data_dir, MODELS[model][1])}
    assert index_by_key(result, key_col, label_col) == expected
    low, high = (0, 1) if score_col == "risk" else (-1e9, 1e9)
    assert all(low <= value <= high for value in result[score_col].to_pylist())


def test_unpaid_risk_ignores_post_cutoff_payments(spark, sample_dir, make_tables):
    invoices = read_rows(sample_dir, "invoices")
    for row in invoices:
        if (
            row["paid"]
            and row["date_billed"]
            and row["date_billed"] >= unpaid_risk.CUTOFF
        ):
            row["paid"] = Decimal(0)
    data_dirs = (sample_dir, make_tables(invoices=invoices))
    baseline, perturbed = (
        index_by_key(unpaid_risk_model(spark, path), "invoice_id", "risk")
        for path in data_dirs
    )
    assert perturbed == pytest.approx(baseline)


def test_cancellation_risk_ignores_post_cutoff_data(spark, sample_dir, make_tables):
    tables = {
        t: read_rows(sample_dir, t) for t in ("services", "package_pricing", "pricings")
    }
    rng = random.Random(8)
    cutoff = cancellation_risk.CUTOFF
    for row in tables["services"]:
        row.update(status="canceled", date_renews=None, date_last_renewed=None)
        if row["date_canceled"] is None or row["date_canceled"] >= cutoff:
            row["date_canceled"] = cutoff + timedelta(days=rng.randrange(400))
    baseline, perturbed = (
        index_by_key(cancellation_risk_model(spark, path), "service_id", "risk")
        for path in (sample_dir, make_tables(**tables))
    )
    assert perturbed == pytest.approx(baseline)


def test_cancellation_risk_training_data_includes_oldest_cancellation(
    spark, make_tables
):
    old_service = make_service(1, date_added=day(-9000), date_canceled=day(-8000))
    services = get_all_services(open_tables(spark, make_tables(services=[old_service])))
    snapshots = cancellation_risk.build_historical_snapshots(
        services, cancellation_risk.CUTOFF
    )
    assert to_multiset(snapshots.select("canceled")) == {(False,): 4, (True,): 1}


def test_outlier_renewal_date_scores_highest_without_a_pricing_plan(spark, make_tables):
    yearly = [make_service(n, pricing_id=77, date_renews=day(345)) for n in range(10)]
    monthly = [make_service(n, pricing_id=88) for n in range(10, 20)]
    outlier = make_service(99, pricing_id=88, date_renews=day(100))
    result = renewal_gap_anomaly_model(
        spark, make_tables(services=[*yearly, *monthly, outlier])
    )
    scores = index_by_key(result, "service_id", "score")
    assert scores.pop(99) > max(scores.values())
