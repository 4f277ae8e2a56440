"""Shared risk model helpers: group lift features and logistic regression on aggregated rows."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, rint

from termshift.sources.scratch import materialize

# Features are log-scaled, so this bin width separates values that differ by about 10%.
_GRID_STEP = 0.1


def lift(observed: Column, expected: Column, prior: float) -> Column:
    """Return the smoothed log ratio of observed to expected events, or 0 for an unseen group.

    ``prior`` is a pseudocount added to both, which shrinks groups with little history towards 0.
    """
    return coalesce(log((observed + prior) / (expected + prior)), lit(0.0))


def fit_risk(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Rows are first binned by feature value and counted. Each optimiser iteration then reads only the
    bins, whose number does not grow with the data, and scoring needs no model object.
    """
    binned_cols = [
        (rint(col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in feature_cols
    ]
    bin_counts = materialize(
        train_df.groupBy(
            *binned_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    positives, total = bin_counts.agg(
        F.sum(col("label") * col("count")), F.sum("count")
    ).first()
    if not total or positives in (0, total):
        return lit(((positives or 0) + 1) / ((total or 0) + 2))

    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(bin_counts)
    model = LogisticRegression(weightCol="count", regParam=1 / total, maxIter=30).fit(
        vectors
    )
    weights = model.coefficients.toArray().tolist()
    terms = (weight * col(name) for weight, name in zip(weights, feature_cols))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
