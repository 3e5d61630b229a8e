"""Train a positive-unlabelled (PU) quality classifier on trusted documents and a corpus, with no negative labels.

The corpus is a mixture of good (positive) and bad (negative) documents. The corpus loss minus the class prior times
the loss on trusted documents is an unbiased estimate of the loss on negatives. That estimate is kept non-negative, as in
Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017). The prior is found by best bin
estimation, from Garg et al., "Mixture proportion estimation and PU learning" (2021).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from lakeloom.llm.documents import (
    with_doc_key,
    materialize_and_release_shuffle,
    hash_to_uniform,
    with_results,
)
from lakeloom.llm.text_profile import profile_text
from lakeloom.operators.joins import distinct_keys, lookup

# Each feature is a (numerator, denominator) pair of counts from the text profile.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_pauses", "word_chars"),
    ("n_outcries", "word_chars"),
    ("n_words", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
STEPS = 300
LEARNING_RATE = 0.1
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-4
SCORE_BINS = 1000
# Tolerated probability of underestimating the class prior.
PRIOR_RISK = 0.1

# Maps the logits of the positive and unlabelled rows to the gradient of the risk with respect to each.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over text features. `prior` is the estimated fraction of good documents in its corpus."""

    bias: float = 0.0
    weights: Sequence[float] = ()
    prior: float | None = None

    def probability(self, profile: Column) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _build_features(profile))
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model with `docs` as the unlabelled corpus and the rows whose `doc_id` is in `trusted` as positives.

    The weights are fitted on at most `sample_size` rows from each set, sampled by hash; the prior is estimated from all
    rows. Null, duplicate and unmatched ids in `trusted` have no effect. With no positives, all texts with words score 0.5.
    """
    sample_key = hash_to_uniform("doc_id", "text").alias("draw")
    profiles = docs.select("doc_id", sample_key, profile_text("text").alias("profile"))
    labels = distinct_keys(trusted, "doc_id").withColumn("trusted", lit(True))
    corpus = materialize_and_release_shuffle(
        lookup(profiles, labels, "doc_id", "left"), "profiles"
    )
    n_trusted, n_total = corpus.agg(
        *map(approx_count_distinct, (expr("IF(trusted, draw, NULL)"), "draw"))
    ).first()
    if not n_trusted:
        return QualityModel()

    samples = _sample_features(
        corpus.filter("trusted"), n_trusted, sample_size
    ), _sample_features(corpus, n_total, sample_size)
    prior = _estimate_prior(
        corpus, QualityModel(*_run_gradient_descent(_logistic_loss_gradients, *samples))
    )
    return QualityModel(
        *_run_gradient_descent(partial(_non_negative_risk_gradients, prior), *samples),
        prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` between 0 and 1 to each input row, based only on its text.

    Text that is null or has no words scores 0. Duplicate rows get the same score, and empty input produces no rows.
    """
    profile = col("profile")
    score = when(profile.n_words > 0, model.probability(profile)).otherwise(0.0)
    return with_results(
        with_doc_key(docs).withColumn("profile", profile_text("row.text")), score=score
    )


def _build_features(profile: Column) -> list[Column]:
    """Build the feature columns. Adding each ratio's square root lets a linear model penalize both extremes."""
    ratios = [
        profile[numerator] / greatest(profile[denominator], lit(1))
        for numerator, denominator in RATIO_FEATURES
    ]
    return [*ratios, *map(sqrt, ratios), log1p(profile.n_words)]


def _sample_features(df: DataFrame, n_distinct: int, sample_size: int) -> np.ndarray:
    """Collect features for the `sample_size` rows with the lowest `draw`. Pre-filtering limits the rows tasks send."""
    sampled = (
        df.filter(col("draw") < (2 * sample_size + 50) / n_distinct)
        .orderBy("draw")
        .limit(sample_size)
    )
    features = (
        sampled.select(array(_build_features(col("profile"))))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    return features.flatten().to_numpy().reshape(len(features), -1)


def _estimate_prior(corpus: DataFrame, discriminator: QualityModel) -> float:
    """Estimate the class prior as the fraction of the corpus above a score threshold divided by that of the positives.

    Assumes only good documents exceed the threshold, which is chosen to minimize the ratio's upper confidence bound.
    """
    bins = floor(discriminator.probability(col("profile")) * SCORE_BINS).alias("bin")
    histogram = sorted(
        corpus.groupBy(bins).agg(count("trusted"), count("*")).collect(), reverse=True
    )
    _, positive_counts, corpus_counts = np.cumsum(histogram, axis=0).T
    error_bound = sum(
        np.sqrt(np.log(4 / PRIOR_RISK) / (2 * counts[-1]))
        for counts in (positive_counts, corpus_counts)
    )
    positive_fraction, corpus_fraction = (
        counts[positive_counts > 0] / counts[-1]
        for counts in (positive_counts, corpus_counts)
    )
    best_bin = np.argmin((corpus_fraction + error_bound) / positive_fraction)
    return float(corpus_fraction[best_bin] / positive_fraction[best_bin])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for classifying positive versus unlabelled rows."""
    return -_sigmoid(-positive), _sigmoid(unlabelled)


def _non_negative_risk_gradients(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nnPU risk gradients. A negative-class risk below zero signals overfitting, so that step only raises it."""
    negative_class_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    )
    positive_grad = -prior * _sigmoid(positive)
    unlabelled_grad = _sigmoid(unlabelled)
    if negative_class_risk < 0:
        return -positive_grad, -unlabelled_grad
    return positive_grad - prior * _sigmoid(-positive), unlabelled_grad


def _run_gradient_descent(
    gradient_fn: GradientFn, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[float, list[float]]:
    """Fit the bias and weights on standardized features by gradient descent with momentum and learning rate decay."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 1e-3
    samples = [
        np.column_stack((np.ones(len(features)), (features - mean) / scale))
        for features in (positive, unlabelled)
    ]
    weights, velocity = np.zeros((2, len(mean) + 1))
    for step in range(STEPS):
        logit_grads = gradient_fn(*(features @ weights for features in samples))
        gradient = sum(
            logit_grad @ features / len(features)
            for logit_grad, features in zip(logit_grads, samples)
        )
        velocity = MOMENTUM * velocity + gradient + WEIGHT_DECAY * weights
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * velocity
    unscaled_weights = weights[1:] / scale
    return float(weights[0] - unscaled_weights @ mean), unscaled_weights.tolist()
