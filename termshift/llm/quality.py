"""A quality classifier learned by co-training from a few labels and all unlabelled documents.

One classifier uses only the text, the other only the page's metadata. In each round, both assign
pseudo-labels to the unlabelled documents they predict with high confidence, and each is refitted on
the other's. Pseudo-labels stay local to their tasks: only summed loss derivatives are shuffled.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from termshift.llm import arrays, logistic
from termshift.llm.frames import (
    collect_sample,
    select_with_id,
    text_or_empty,
    exclude_by_id,
)
from termshift.llm.quality_features import (
    METADATA_BUCKETS,
    TEXT_FEATURES,
    metadata_buckets,
    metadata_features,
    text_features,
)
from termshift.sources.scratch import materialize

METADATA_COLS = ("source", "lang", "n_chars")

_VIEWS = ("text", "metadata")
_WEIGHT_COUNTS = {"text": TEXT_FEATURES + 1, "metadata": METADATA_BUCKETS + 1}
_TEACHER = {"text": "metadata", "metadata": "text"}
# A pseudo-label also requires log-odds at least this far from the base rate. Otherwise, with
# imbalanced classes, an uninformative view would be confident about every document.
_MIN_EVIDENCE = 1.0
_FEATURE_SCHEMA = (
    "doc_id bigint, has_words boolean, metadata array<int>, text array<float>"
)

_log = logging.getLogger(__name__)


def _build_feature_matrix(view: str, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    if view == "text":
        return logistic.with_intercept(arrays.to_matrix(rows["text"], TEXT_FEATURES))
    return logistic.with_intercept(metadata_features(rows["metadata"]))


@dataclass(frozen=True)
class _ViewClassifier:
    """A linear classifier, with the slope and offset that calibrate its margins."""

    weights: np.ndarray
    slope: float
    offset: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (features @ self.weights) + self.offset


@dataclass(frozen=True)
class _PseudoLabelLoss:
    """Second-order expansion of the loss on ``count`` pseudo-labels around the weights ``at``."""

    count: float
    gradient: np.ndarray
    hessian: np.ndarray
    at: np.ndarray


def _fit_view(
    view: str, sample: pa.Table, pseudo_loss: _PseudoLabelLoss | None = None
) -> _ViewClassifier:
    """Fit and calibrate one view's classifier on the true labels and an optional pseudo-label loss.

    The total weight of the pseudo-labels is capped at that of the true labels.
    """
    features = _build_feature_matrix(view, sample)
    labels = sample["label"].to_numpy()
    precision = np.diag([*[1.0] * (_WEIGHT_COUNTS[view] - 1), 0.01])
    prior_mean = np.zeros(_WEIGHT_COUNTS[view])
    if pseudo_loss and pseudo_loss.count:
        loss_weight = min(1.0, len(labels) / pseudo_loss.count)
        precision = precision + loss_weight * pseudo_loss.hessian
        linear_term = loss_weight * (
            pseudo_loss.hessian @ pseudo_loss.at - pseudo_loss.gradient
        )
        prior_mean = logistic.invert_symmetric(precision) @ linear_term
    weights = logistic.fit_logistic(features, labels, precision, prior_mean)

    # Calibrate on approximate leave-one-out margins.
    margins = features @ weights
    probs = logistic.sigmoid(margins)
    _, hessian = logistic.loss_derivatives(features, labels, weights)
    variances = np.einsum(
        "ij,ij->i", features @ logistic.invert_symmetric(hessian + precision), features
    )
    loo_margins = margins + variances * (probs - labels) / (
        1 - variances * probs * (1 - probs)
    )
    return _ViewClassifier(weights, *logistic.calibrate(loo_margins, labels))


def _accumulate_pseudo_label_stats(
    views: dict[str, _ViewClassifier],
    low: float,
    high: float,
    batches: Iterator[pa.RecordBatch],
):
    totals = {
        view: np.zeros(1 + size + size**2) for view, size in _WEIGHT_COUNTS.items()
    }
    for batch in batches:
        features = {view: _build_feature_matrix(view, batch) for view in _VIEWS}
        for student, teacher in _TEACHER.items():
            log_odds = views[teacher].log_odds(features[teacher])
            is_confident = (log_odds <= low) | (log_odds >= high)
            gradient, hessian = logistic.loss_derivatives(
                features[student][is_confident],
                log_odds[is_confident] >= high,
                views[student].weights,
            )
            totals[student] += np.concatenate(
                [[is_confident.sum()], gradient, hessian.ravel()]
            )
    for view, total in totals.items():
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "view": pa.repeat(view, len(indices)),
                "cell": indices,
                "value": total[indices],
            }
        )


def _compute_pseudo_label_losses(
    unlabelled: DataFrame, views: dict[str, _ViewClassifier], low: float, high: float
) -> dict[str, _PseudoLabelLoss]:
    """Compute each view's loss on the other view's pseudo-labels.

    A document is pseudo-labelled if its log-odds are at most ``low`` or at least ``high``.
    """
    accumulate_stats = partial(_accumulate_pseudo_label_stats, views, low, high)
    sums = (
        unlabelled.mapInArrow(accumulate_stats, "view string, cell long, value double")
        .groupBy("view", "cell")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    losses = {}
    for view, size in _WEIGHT_COUNTS.items():
        view_sums = sums[sums["view"] == view]
        total = np.zeros(1 + size + size**2)
        total[view_sums["cell"]] = view_sums["value"]
        (count,), gradient, hessian = np.split(total, [1, 1 + size])
        losses[view] = _PseudoLabelLoss(
            count, gradient, hessian.reshape(size, size), views[view].weights
        )
        _log.info("the %s view learns from %d pseudo-labels", view, count)
    return losses


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        features = arrays.to_list_array(text_features(chunk["text"]))
        yield chunk.drop_columns("text").append_column("text", features)


def _score(
    views: dict[str, _ViewClassifier], prior: float, batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        text_log_odds, metadata_log_odds = (
            views[view].log_odds(_build_feature_matrix(view, batch)) for view in _VIEWS
        )
        # Log-odds add for independent views. Both include the prior, so subtract it once.
        combined = logistic.sigmoid(text_log_odds + metadata_log_odds - prior)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_score": logistic.sigmoid(text_log_odds),
                "metadata_score": logistic.sigmoid(metadata_log_odds),
                "score": np.where(batch["has_words"], combined, 0.0),
            }
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: Sequence[str] = METADATA_COLS,
    label_col: str = "quality",
    num_rounds: int = 3,
    confidence: float = 0.95,
    min_score: float = 0.5,
    max_labelled_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Score every document, given ``labels`` (1 good, 0 bad) for a subset of their ids.

    Returns ``doc_id``, the calibrated ``text_score`` and ``metadata_score``, the combined
    ``score``, and ``keep`` (``score >= min_score``). At most ``max_labelled_rows`` true labels are
    used. Pseudo-labels come from all unlabelled documents for which a view reaches ``confidence``.
    An uninformative view is calibrated to the base rate, so it does not degrade the score.

    Null, empty or blank text scores 0. Null metadata is treated as its own category. Null labels
    and labels for unknown documents are ignored, and conflicting labels resolve to bad. Training
    requires examples of both classes; without them, every non-blank text scores 0.5. Duplicate rows
    are preserved, rows without an id are dropped, and other columns are ignored. Empty input gives
    an empty result.
    """
    featurized = select_with_id(
        docs,
        id_col,
        "doc_id",
        has_words=text_or_empty(text_col).rlike(r"[^\x20\x09-\x0D]"),
        metadata=metadata_buckets(docs, metadata_cols),
        text=make_valid_utf8(text_or_empty(text_col)),
    ).mapInArrow(_featurize, _FEATURE_SCHEMA)
    doc_labels = (
        select_with_id(
            labels,
            id_col,
            "doc_id",
            label=col(label_col).cast("boolean").cast("double"),
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    examples = materialize(featurized.join(doc_labels, "doc_id", "left"))

    non_blank = examples.where("has_words")
    labelled = non_blank.where(col("label").isNotNull())
    sample = collect_sample(
        labelled, "doc_id", labelled.count(), max_labelled_rows, seed
    )
    if len(sample["label"].unique()) < 2:
        prior = 0.0
        views = {
            view: _ViewClassifier(np.zeros(_WEIGHT_COUNTS[view]), 0.0, 0.0)
            for view in _VIEWS
        }
    else:
        prior = logistic.prior_log_odds(sample["label"].to_numpy())
        log_odds_threshold = math.log(confidence / (1 - confidence))
        low = min(-log_odds_threshold, prior - _MIN_EVIDENCE)
        high = max(log_odds_threshold, prior + _MIN_EVIDENCE)
        unlabelled = non_blank.where(col("label").isNull()).select(*_VIEWS)
        views = {view: _fit_view(view, sample) for view in _VIEWS}
        for _ in range(num_rounds):
            pseudo_losses = _compute_pseudo_label_losses(unlabelled, views, low, high)
            views = {
                view: _fit_view(view, sample, pseudo_losses[view]) for view in _VIEWS
            }

    scores = examples.drop("label").mapInArrow(
        partial(_score, views, prior),
        "doc_id bigint, text_score double, metadata_score double, score double",
    )
    return scores.withColumn("keep", col("score") >= min_score)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows that ``score_quality`` rejects, preserving all columns."""
    scores = score_quality(docs, labels, id_col=id_col, **options)
    return exclude_by_id(
        docs, id_col, materialize(scores.where(~col("keep")).select("doc_id"))
    )
