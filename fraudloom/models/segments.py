"""Behavioural segmentation of cards using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from fraudloom.fraud.sequences import with_city
from fraudloom.functions.banking import rejected
from fraudloom.models.convergence import MOST_ITERATIONS, require_convergence
from fraudloom.schemas import LONG, DOUBLE, TEXT, schema
from fraudloom.session import run_concurrently, create_small_df
from fraudloom.storage.scratch import pin
from fraudloom.storage.table import publish

# One row per segment and feature: the feature's scaling parameters and the centroid's standardised coordinate.
MODEL_SCHEMA = schema(
    segment_no=LONG, feature=TEXT, mean=DOUBLE, deviation=DOUBLE, centre=DOUBLE
)

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def build_card_profiles(
    transactions: DataFrame, terminals: DataFrame, min_transactions: int = 5
) -> DataFrame:
    """Compute volume, mean log amount, rejection rate and city count for each card with enough positive amounts."""
    spending_df = with_city(
        transactions.filter(col("card_num").isNotNull() & (col("amt") > 0)), terminals
    )
    profiles = spending_df.groupBy("card_num").agg(
        count("*").alias("trans_count"),
        avg(log("amt")).alias("mean_log_amt"),
        (count_if(rejected()) / count("*")).alias("reject_share"),
        count_distinct("city").alias("city_count"),
    )
    return profiles.filter(col("trans_count") >= min_transactions)


def fit(profiles: DataFrame, num_segments: int = 4, num_runs: int = 5) -> DataFrame:
    """Standardise the profiles and keep the best of several k-means runs, numbering segments by increasing activity."""
    spark = profiles.sparkSession
    feature_exprs = _features()
    moments = (
        struct(avg(expr), stddev_pop(expr)).alias(name)
        for name, expr in feature_exprs.items()
    )
    feature_stats = profiles.agg(*moments).first().asDict()
    if any(mean is None for mean, _ in feature_stats.values()):
        return create_small_df(spark, [], MODEL_SCHEMA)
    scaled_features = array(
        *(
            _standardize(feature_exprs[name], *stats)
            for name, stats in feature_stats.items()
        )
    )
    centroids = _fit_best_centroids(
        profiles.select(scaled_features.alias("features")), num_segments, num_runs
    )
    rows = [
        (segment_no, name, *feature_stats[name], float(coordinate))
        for segment_no, centroid in enumerate(sorted(centroids))
        for name, coordinate in zip(feature_stats, centroid)
    ]
    return create_small_df(spark, rows, MODEL_SCHEMA)


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment_no` of the nearest centroid to each profile."""
    feature_exprs, squared_distances = _features(), {}
    for row in sorted(model.collect()):
        diff = (
            _standardize(feature_exprs[row.feature], row.mean, row.deviation)
            - row.centre
        )
        squared_distances[row.segment_no] = (
            squared_distances.get(row.segment_no, 0) + diff * diff
        )
    candidates = [
        struct(distance.alias("far"), lit(segment_no).alias("number"))
        for segment_no, distance in squared_distances.items()
    ]
    return profiles.withColumn(
        "segment_no", array_min(array(*candidates))["number"] if candidates else lit(0)
    )


def segment_cards(
    transactions: DataFrame, terminals: DataFrame, location: str
) -> DataFrame:
    """Fit a segmentation model, publish it at `location`, and assign cards to segments using the published model."""
    profiles = pin(build_card_profiles(transactions, terminals))
    return assign_segments(profiles, publish(fit(profiles), location))


def _fit_best_centroids(
    features_df: DataFrame, num_clusters: int, num_runs: int
) -> list[tuple[float, ...]]:
    # Spark's k-means fails with fewer distinct points than clusters. In that case the points are the optimal centroids.
    distinct_points = features_df.distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return [tuple(row.features) for row in distinct_points]
    features_df = features_df.select(array_to_vector("features").alias("features"))
    params = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "maxIter": MOST_ITERATIONS,
        "tol": 5e-3,
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(num_runs)]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    require_convergence("the card segments", best_model.summary.numIter)
    return [tuple(centroid) for centroid in best_model.clusterCenters()]


def _features() -> dict[str, Column]:
    return {
        "log_trans_count": log("trans_count"),
        "mean_log_amt": col("mean_log_amt"),
        "reject_share": col("reject_share"),
        "log_city_count": log1p("city_count"),
    }


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
