"""Fraud scoring with a logistic regression trained on analyst verdicts.

The model is stored as a human-readable table of feature weights. Scoring is one expression that needs no ML runtime.
"""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count_if,
    exp,
    hour,
    least,
    lit,
    log1p,
    minute,
    sin,
    tanh,
)

from fraudloom.functions.banking import rejected
from fraudloom.functions.times import timestamp_literal
from fraudloom.models.convergence import MOST_ITERATIONS, require_convergence
from fraudloom.models.features import add_behavioural_features
from fraudloom.operators.narrowing import add_prefilter_flag
from fraudloom.schemas import LONG, DOUBLE, TEXT, schema
from fraudloom.session import create_small_df
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.table import publish

log = logging.getLogger(__name__)

MODEL_SCHEMA = schema(feature=TEXT, weight=DOUBLE)
METRICS_SCHEMA = schema(fraud_count=LONG, cleared_count=LONG, area_under_roc=DOUBLE)
INTERCEPT = "intercept"

# Partial sums merge in nondeterministic order, which perturbs the weights' low bits. Rounding keeps scores reproducible.
_WEIGHT_DECIMALS = 4
_NON_FEATURE_COLUMNS = ("card_num", "terminal", "load_dt", "maybe_wanted")


def features() -> dict[str, Column]:
    """Return the model's feature expressions over the output of `add_behavioural_features`, with nulls imputed as 0."""
    time_angle = (hour("trans_date") + minute("trans_date") / 60) * (2 * math.pi / 24)
    amount_excess = col("amount_excess")
    idle_seconds = col("idle_seconds")
    feature_exprs = {
        "log_amount": least(log1p(F.abs(coalesce("amt", lit(0)))), lit(14.0)),
        "amount_excess": tanh(amount_excess / 2),
        "amount_doubled": amount_excess > math.log(2),
        "amount_fell": col("amount_fell"),
        "whole_hundreds": col("amt") % 100 == 0,
        "rejected": rejected(),
        "log_idle_seconds": log1p(idle_seconds),
        "first_use": idle_seconds.isNull(),
        "log_earlier_uses": log1p("earlier_uses"),
        "recent_uses": col("recent_uses"),
        "recent_rejections": col("recent_rejections"),
        "city_strangeness": 1 - col("city_share"),
        "new_city": col("city_share") == 0,
        "city_changed": col("city_changed"),
        "city_changed_recently": col("city_changed") & (col("recent_uses") > 0),
        "no_city": col("city").isNull(),
        "at_cash_machine": col("terminal_type") == "ATM",
        **{
            f"is_{oper_type.lower()}": col("oper_type") == oper_type
            for oper_type in ("PAYMENT", "WITHDRAW", "TRANSFER")
        },
        **{
            f"clock_{trig_fn.__name__}_{harmonic}": trig_fn(time_angle * harmonic)
            for trig_fn in (sin, cos)
            for harmonic in (1, 2, 3)
        },
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0))
        for name, expr in feature_exprs.items()
    }


def train(training_df: DataFrame) -> DataFrame:
    """Fit a model to transactions with behavioural features and an `is_fraud` label.

    If either class has no examples, fitting is skipped and the model gives every transaction the same score.
    """
    feature_exprs, weights = features(), {INTERCEPT: 0.0}
    label = col("is_fraud").cast("double")
    feature_vector = array_to_vector(array(*feature_exprs.values()))
    with Scratch(training_df.sparkSession) as scratch:
        training_df = scratch.pin(training_df)
        if all(_count_by_class(training_df)):
            estimator = LogisticRegression(
                regParam=0.002, maxIter=MOST_ITERATIONS, tol=1e-5
            )
            model = estimator.fit(
                training_df.select(
                    label.alias("label"), feature_vector.alias("features")
                )
            )
            require_convergence("the fraud score", model.summary.totalIterations)
            weights = {
                INTERCEPT: model.intercept,
                **dict(zip(feature_exprs, model.coefficients)),
            }
    rows = [
        (name, round(float(weight), _WEIGHT_DECIMALS))
        for name, weight in weights.items()
    ]
    return create_small_df(training_df.sparkSession, rows, MODEL_SCHEMA)


def score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Compute a `fraud_score` between 0 and 1 for each transaction from its features."""
    feature_exprs = {INTERCEPT: lit(1.0), **features()}
    margin = sum(
        feature_exprs[name] * weight for name, weight in sorted(model.collect())
    )
    return features_df.select(
        "trans_id", "trans_date", (1 / (1 + exp(-margin))).alias("fraud_score")
    )


def evaluate(
    scores: DataFrame, verdicts: DataFrame, score_col: str = "fraud_score"
) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the scored transactions that have a verdict."""
    labelled_df = scores.join(verdicts.dropna(), "trans_id")
    class_counts = _count_by_class(labelled_df)
    auc = None
    if all(class_counts):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        auc = evaluator.evaluate(
            labelled_df.withColumn("label", col("is_fraud").cast("double"))
        )
    return create_small_df(scores.sparkSession, [(*class_counts, auc)], METRICS_SCHEMA)


def train_and_score(
    transactions: DataFrame,
    terminals: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    location: str,
) -> DataFrame:
    """Train on the transactions before `cutoff` and score those at or after it.

    The tables `model`, `scores` and `quality` (holdout metrics) are published under `location`.
    """
    is_training = col("trans_date") < timestamp_literal(cutoff)
    with Scratch(transactions.sparkSession) as scratch:
        features_df = add_prefilter_flag(
            add_behavioural_features(transactions, terminals),
            verdicts.dropna(),
            "trans_id",
        )
        # Unlabelled transactions before the cutoff have already contributed to card features, so they can be dropped.
        features_df = scratch.pin(
            features_df.filter(~is_training | col("maybe_wanted")).drop(
                *_NON_FEATURE_COLUMNS
            )
        )
        model = publish(
            train(features_df.filter(is_training).join(verdicts.dropna(), "trans_id")),
            f"{location}/model",
        )
        scores = publish(
            score(features_df.filter(~is_training), model), f"{location}/scores"
        )
    log.info(
        "quality on the later verdicts: %s",
        publish(evaluate(scores, verdicts), f"{location}/quality").first(),
    )
    return scores


def _count_by_class(labelled_df: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled_df.agg(count_if("is_fraud"), count_if(~col("is_fraud"))).first()
    )
