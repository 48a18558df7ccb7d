"""Learn a Bradley-Terry quality score from pairwise preferences and filter documents by score quantile.

A document's *strength* is a weighted sum of its text features. The probability that it is preferred to another is
the sigmoid of their difference in strength. The weights minimise logistic loss over pairwise feature differences.
Fitting uses at most `max_pairs` pairs, sampled by hash. Scores and quantiles are computed over all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
    zip_with,
)

from fraudloom.llm import arrays
from fraudloom.llm.tables import (
    expand_struct,
    materialize,
    pack,
    unpack,
    sanitized_text,
)
from fraudloom.llm.text_features import FEATURES, extract_features
from fraudloom.operators.narrowing import get_prefilter_rejects, narrowed

MAX_PAIRS = 100_000
_PAIRS_PER_EXAMPLE = 4
_RIDGE = 1.0
# Quantiles are exact over quantized log-odds, so only a bounded histogram is collected to the driver.
_LOG_ODDS_LIMIT, _STEPS_PER_UNIT = 100, 1000


@dataclass(frozen=True)
class QualityModel:
    """Models the log-odds of high quality as `weights · features + bias`. An unfitted model gives even odds."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds, clipped to a fixed range. Text with no words gets the minimum."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        total = aggregate(terms, lit(self.bias), lambda acc, term: acc + term)
        return least(greatest(total, lit(-_LOG_ODDS_LIMIT)), lit(_LOG_ODDS_LIMIT))


def featurize(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `features` for each input row. Features depend only on the text."""
    return materialize(
        documents.select(
            col("doc_id").cast("long"),
            extract_features(sanitized_text()).alias("features"),
        )
    )


def fit_preferences(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model on (`winner`, `loser`) id pairs, centred so the average document in the pairs has zero log-odds.

    Duplicate pairs count each time. Pairs with a null id, an unknown id or a document with no words are dropped.
    """
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = pairs.join(
            _deduplicate_features(features_df).toDF(side, f"{side}_features"), side
        )
    sample = (
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    winners = _to_feature_matrix(sample["winner_features"])
    losers = _to_feature_matrix(sample["loser_features"])
    return _fit_bradley_terry(winners, losers) if len(sample) else QualityModel()


def fit_labels(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model on (`doc_id`, `quality`) labels, treating every 1 as preferred to every 0.

    Each example is paired with a few from the other class. Platt scaling (Platt, 1999) then calibrates the score to
    the probability of label 1. Other label values and documents with conflicting labels are ignored. If either class
    is missing, an unfitted model is returned.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    examples = materialize(
        mean_labels.join(_deduplicate_features(features_df), "doc_id")
    )
    class_dfs = [examples.filter(col("quality") == label) for label in (1, 0)]
    class_counts = [df.count() for df in class_dfs]
    if not all(class_counts):
        return QualityModel()
    max_per_class = max(max_pairs // _PAIRS_PER_EXAMPLE, 1)
    samples = (
        df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_per_class).toArrow()
        for df in class_dfs
    )
    pos, neg = (_to_feature_matrix(sample["features"]) for sample in samples)
    indices = np.arange(min(_PAIRS_PER_EXAMPLE * max(len(pos), len(neg)), max_pairs))
    model = _fit_bradley_terry(
        pos[indices % len(pos)],
        neg[np.random.default_rng(0).permutation(indices) % len(neg)],
    )
    return _calibrate(model, pos, neg, *class_counts)


def compute_grade_threshold(
    features_df: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> int:
    """Return the grade (quantized log-odds) at the `reject_fraction` quantile. Documents tied with it are kept.

    The default fraction is that of documents with negative log-odds, so nothing is rejected from a clean corpus.
    """
    if reject_fraction is not None and not 0 <= reject_fraction < 1:
        raise ValueError("the share to reject is at least 0 and less than 1")
    histogram = features_df.groupBy(
        _grade(model.log_odds(col("features"))).alias("grade")
    ).count()
    grades, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("grade").columns
    )
    n_rejected = (
        counts[grades < 0].sum()
        if reject_fraction is None
        else math.floor(reject_fraction * counts.sum())
    )
    return int(
        np.append(grades, 0)[
            np.searchsorted(np.cumsum(counts), n_rejected, side="right")
        ]
    )


def score_documents(
    df: DataFrame, model: QualityModel, min_grade: int, features: Column | None = None
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `kept` flag that is true when the row's grade is at least `min_grade`.

    Features are extracted from `text` unless `features` is given. Null texts and texts with no words get the lowest
    score. Identical texts get the same score regardless of id.
    """
    features = extract_features(sanitized_text()) if features is None else features
    df = pack(df, features=features).select(
        "row", expand_struct(struct(model.log_odds(col("features"))))
    )
    df = df.toDF("row", "log_odds")
    log_odds = col("log_odds")
    output_columns = {
        "score": 1 / (1 + exp(-log_odds)),
        "kept": _grade(log_odds) >= min_grade,
    }
    return unpack(df.withColumns(output_columns), *output_columns)


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Fit a model on `labels` and keep rows scoring at or above the `reject_fraction` quantile. No text is shuffled.

    Rows that may share an id with a rejected row are rescored from their text, and those that pass are materialized,
    so reading the result runs no Python UDFs. `documents` must not change between reads.
    """
    features_df = featurize(documents)
    model = fit_labels(features_df, labels)
    min_grade = compute_grade_threshold(features_df, model, reject_fraction)
    rejected_ids = materialize(
        score_documents(features_df, model, min_grade, col("features"))
        .filter(~col("kept"))
        .select("doc_id")
    )
    packed_df = pack(documents, doc_id=col("doc_id").cast("long"), text=col("text"))
    revalidated_df = materialize(
        unpack(
            score_documents(
                narrowed(packed_df, rejected_ids, "doc_id"), model, min_grade
            ).filter("kept")
        )
    )
    return unpack(get_prefilter_rejects(packed_df, rejected_ids, "doc_id")).union(
        revalidated_df
    )


def _grade(log_odds: Column) -> Column:
    return floor(log_odds * _STEPS_PER_UNIT)


def _deduplicate_features(features_df: DataFrame) -> DataFrame:
    return (
        features_df.filter(size("features") > 0)
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_list_array(features)[0].reshape(-1, len(FEATURES))


def _fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    differences = winners - losers
    # Floor the scale so a feature that barely varies within pairs does not get a huge weight.
    scales = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    ones = np.ones(len(differences))
    weights = (
        _fit_logistic_regression(differences / scales, ones, ones, _RIDGE) / scales
    )
    return QualityModel(
        tuple(weights.tolist()), -float((winners + losers).mean(axis=0) / 2 @ weights)
    )


def _calibrate(
    model: QualityModel, pos: np.ndarray, neg: np.ndarray, n_pos: int, n_neg: int
) -> QualityModel:
    """Apply Platt scaling, weighting the sampled examples to match the full class counts `n_pos` and `n_neg`."""
    weights = np.array(model.weights)
    sample_sizes = [len(pos), len(neg)]
    strengths = np.vstack([pos, neg]) @ weights + model.bias
    targets = np.repeat([(n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)], sample_sizes)
    sample_weights = np.repeat([n_pos / len(pos), n_neg / len(neg)], sample_sizes)
    slope, intercept = _fit_logistic_regression(
        np.column_stack([strengths, np.ones(sum(sample_sizes))]),
        targets,
        sample_weights,
        1e-6,
    )
    return QualityModel(
        tuple((slope * weights).tolist()), float(slope * model.bias + intercept)
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the logistic loss using Newton's method with step halving. The loss is convex, so this converges."""

    def loss(candidate: np.ndarray) -> float:
        margins = inputs @ candidate
        return (
            sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge * candidate @ candidate / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        prev_loss = loss(weights)
        gradient = inputs.T @ (sample_weights * (probs - targets)) + ridge * weights
        hessian = (
            inputs.T * (sample_weights * probs * (1 - probs))
        ) @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - loss(weights) <= 1e-10 * (1 + prev_loss):
            return weights
