"""A positive-unlabelled (PU) quality classifier trained on trusted documents and the unlabelled corpus.

Let p be the class prior, the fraction of good documents. A classifier's risk is p times its loss on the trusted
documents as positives, plus its loss on the bad documents as negatives. An unbiased estimate of the second term
is the loss on the whole corpus as negatives minus p times the same loss on the trusted documents; this estimate
is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior
comes from best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

The model is a logistic regression on how far each text statistic falls outside the trusted documents' range,
which makes the risk convex. Texts are read once. Each Newton step aggregates the statistics of all documents,
without sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwind.llm import batches
from ledgerwind.llm.corpus import drop_null_doc_ids
from ledgerwind.llm.frames import materialize_table
from ledgerwind.llm.text_statistics import STATISTICS, compute_text_statistics

# Each ramp feature rises from 0 at a knot to 1 at twice the knot, in standard deviations of the trusted documents.
_KNOTS = np.array([1.0, 2.0, 4.0])
_MIN_SPREAD = 0.02
_NUM_TERMS = 1 + 2 * len(_KNOTS) * len(STATISTICS)
_RANK_BINS = 256
_MAX_NEWTON_STEPS = 12


@dataclass(frozen=True)
class QualityModel:
    """The trusted documents' feature means and standard deviations, the ramp weights, and the class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept plus each statistic's ramp features on both sides of the mean."""
        z_scores = (features - self.centre) / self.spread
        ramps = np.clip(np.hstack([z_scores, -z_scores])[:, :, None] / _KNOTS - 1, 0, 1)
        return np.hstack(
            [np.ones((len(features), 1)), ramps.reshape(len(features), _NUM_TERMS - 1)]
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each document is good."""
        return self.terms(features) @ self.weights


def score_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a ``score``, the probability that its text resembles the ``trusted`` documents.

    Every row with a non-null ``doc_id`` is scored, including duplicates. Null text is treated as empty.
    If there are no trusted documents, no model can be fitted and every score is 1.
    """
    examples = materialize_table(
        build_training_examples(documents, trusted), "text-statistics"
    )
    return score_examples(examples, fit_quality_model(examples))


def build_training_examples(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``features`` and ``trusted`` flag."""
    trusted_flags = (
        drop_null_doc_ids(trusted)
        .select(col("doc_id").cast("long"), lit(True).alias("trusted"))
        .distinct()
    )
    return (
        compute_text_statistics(documents)
        .join(trusted_flags, "doc_id", "left")
        .fillna({"trusted": False})
    )


def score_examples(examples: DataFrame, model: QualityModel | None) -> DataFrame:
    """Return ``doc_id`` and ``score`` for rows from ``compute_text_statistics``, which need not be the training data."""
    if model is None:
        return examples.select("doc_id", lit(1.0).alias("score"))

    def score(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _sigmoid(model.logits(_to_feature_matrix(batch))),
                }
            )

    return examples.select("doc_id", "features").mapInArrow(
        score, "doc_id long, score double"
    )


def fit_quality_model(examples: DataFrame) -> QualityModel | None:
    """Fit the model to materialized ``build_training_examples`` output. Return None if no document is trusted."""
    count, total, sum_squares = _sums(
        examples, lambda x: np.hstack([x**0, x, x**2]).sum(axis=0)
    )[0].reshape(3, -1)
    if not count.any():
        return None
    std = np.sqrt(
        np.maximum(sum_squares / count - (total / count) ** 2, 0) + _MIN_SPREAD**2
    )
    model = QualityModel(total / count, std, np.zeros(_NUM_TERMS), 1.0)
    # Regularize more strongly when there are few trusted documents, because the risk estimate is noisier.
    ridge = np.diag(np.append(1e-6, np.full(_NUM_TERMS - 1, 5e-5 + 0.1 / count[0])))
    losses = _compute_mean_losses(examples, model)
    return _minimise_risk(
        examples,
        replace(model, prior=_estimate_class_prior(examples, model, losses, ridge)),
        losses,
        ridge,
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batches.flatten_lists(batch["features"])[0]
        .astype(np.float64)
        .reshape(-1, len(STATISTICS))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sums(
    examples: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate a fixed-length, additive feature summary over the trusted documents and over the whole corpus."""

    def aggregate_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trusted = unlabelled = summarise(np.zeros((0, len(STATISTICS))))
        for batch in batch_iter:
            features = _to_feature_matrix(batch)
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            trusted = trusted + summarise(features[is_trusted])
            unlabelled = unlabelled + summarise(features[~is_trusted])
        sums = {
            "trusted": np.float64(trusted),
            "corpus": np.float64(trusted + unlabelled),
        }
        yield pa.record_batch({"entry": np.arange(len(trusted))} | sums)

    partial_sums = examples.select("features", "trusted").mapInArrow(
        aggregate_partition, "entry long, trusted double, corpus double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .sum("trusted", "corpus")
        .toArrow()
        .sort_by("entry")
    )
    return np.array([column.to_numpy() for column in totals.columns[1:]])


def _compute_mean_losses(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Return three mean logistic losses: trusted as positives, trusted as negatives, and the corpus as negatives.

    Each loss is a flat vector of its value, gradient and Hessian, so that losses can be added and scaled.
    """

    def summarise(features: np.ndarray) -> np.ndarray:
        terms = model.terms(features)
        logits = terms @ model.weights
        probs = _sigmoid(logits)
        hessian = (terms.T * (probs * (1 - probs))) @ terms
        return np.hstack(
            [
                terms.sum(axis=0),
                np.logaddexp(0, logits).sum(),
                probs @ terms,
                hessian.ravel(),
            ]
        )

    trusted, corpus = (sums / sums[0] for sums in _sums(examples, summarise))
    # The positive-label loss equals the negative-label loss minus the logit.
    mean_logit = np.hstack(
        [
            trusted[:_NUM_TERMS] @ model.weights,
            trusted[:_NUM_TERMS],
            np.zeros(_NUM_TERMS**2),
        ]
    )
    return np.array(
        [trusted[_NUM_TERMS:] - mean_logit, trusted[_NUM_TERMS:], corpus[_NUM_TERMS:]]
    )


def _unpack_loss(loss: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    return (
        loss[0],
        loss[1 : 1 + _NUM_TERMS],
        loss[1 + _NUM_TERMS :].reshape(_NUM_TERMS, _NUM_TERMS),
    )


def _estimate_class_prior(
    examples: DataFrame,
    initial_model: QualityModel,
    losses: np.ndarray,
    ridge: np.ndarray,
) -> float:
    """Estimate the class prior as the ratio of the corpus fraction to the trusted fraction in the top-ranked bins.

    Documents are ranked by a least-squares fit of the density ratio. The losses of the zero-weight
    ``initial_model`` already contain the moments needed for that fit.
    """
    hessian = _unpack_loss(losses[2])[2]
    gradient = _unpack_loss(losses[1])[1]
    ranker = replace(
        initial_model, weights=np.linalg.solve(4 * hessian + 200 * ridge, 2 * gradient)
    )

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        density_ratios = np.maximum(ranker.logits(features), 0)
        return np.histogram(1 / (1 + density_ratios), _RANK_BINS, (0, 1))[0]

    trusted, corpus = np.cumsum(_sums(examples, compute_histogram), axis=1)
    sampling_error = trusted[-1] ** -0.5 + corpus[-1] ** -0.5
    trusted, corpus = (
        trusted[trusted > 0] / trusted[-1],
        corpus[trusted > 0] / corpus[-1],
    )
    best_bin = np.argmin((corpus + 1.4 * sampling_error) / trusted)
    return min(1.0, float(corpus[best_bin] / trusted[best_bin]))


def _minimise_risk(
    examples: DataFrame, model: QualityModel, losses: np.ndarray, ridge: np.ndarray
) -> QualityModel:
    """Minimise the non-negative risk with damped Newton steps, starting from ``model`` and its precomputed ``losses``."""
    risk, step, predicted_risk = _newton_step(model, losses, ridge)
    for _ in range(_MAX_NEWTON_STEPS):
        if risk - predicted_risk <= 0.02 * risk:
            break
        trial_model = replace(model, weights=model.weights + step)
        trial_result = _newton_step(
            trial_model, _compute_mean_losses(examples, trial_model), ridge
        )
        if trial_result[0] < risk:
            model, (risk, step, predicted_risk) = trial_model, trial_result
        else:
            step = step / 2
    return model


def _newton_step(
    model: QualityModel, losses: np.ndarray, ridge: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the regularized risk of ``model``, the step that minimises its quadratic approximation, and that minimum.

    ``positive + max(0, negative)`` is the maximum of ``positive + multiplier * negative`` over multipliers in
    [0, 1], so the step is taken from the multiplier with the highest minimum.
    """
    positive = model.prior * losses[0]
    negative = losses[2] - model.prior * losses[1]
    positive += np.hstack(
        [
            model.weights @ ridge @ model.weights / 2,
            ridge @ model.weights,
            ridge.ravel(),
        ]
    )
    candidates = []
    for multiplier in np.linspace(0, 1, 101) ** 2:
        value, gradient, hessian = _unpack_loss(positive + multiplier * negative)
        step = -np.linalg.solve(hessian, gradient)
        candidates.append((step, value + gradient @ step / 2))
    return positive[0] + max(0.0, negative[0]), *max(
        candidates, key=lambda candidate: candidate[1]
    )
