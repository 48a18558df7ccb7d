"""Tests that models are accurate on holdout data, reproducible and free of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date

from fraudloom.models import forecast, scoring
from fraudloom.models.features import add_behavioural_features
from fraudloom.models.convergence import ConvergenceError
from fraudloom.models.rule_discovery import discover_rules
from fraudloom.queries import learning
from fraudloom.sources.dataset import Dataset
from tests.builders import dataset, frame, make_transaction
from tests.helpers import to_multiset

CUTOFF = learning.TRAINING_CUTOFF
TERMINALS = [("T1", "POS", "Alpha"), ("T2", "ATM", "Beta")]


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def area_under_roc(scores_df, labels_df, score_column: str) -> float:
    labelled_rows = scores_df.join(labels_df.dropna(), "trans_id").collect()
    fraud_scores, legitimate_scores = (
        np.array([row[score_column] for row in labelled_rows if row.is_fraud is label])
        for label in (True, False)
    )
    return (np.sign(fraud_scores[:, None] - legitimate_scores).mean() + 1) / 2


def test_features_use_only_prior_transactions(spark, as_if_large):
    rows = [
        make_transaction("a", "2024-03-01 09:00", "K1", "9.00", "REJECT"),
        make_transaction("b", "2024-03-01 10:00", "K1", None, "REJECT", "T2"),
        make_transaction("c", "2024-03-01 10:01", "K1", "99.00"),
        make_transaction("d", "2024-03-01 10:02", None),
        make_transaction("e", None, "K1"),
    ]
    features = add_behavioural_features(
        frame(spark, "fact_transactions", rows),
        frame(spark, "dim_terminals", TERMINALS),
    )
    features = {row.trans_id: row for row in features.collect()}
    feature_names = [
        "earlier_uses",
        "city_share",
        "idle_seconds",
        "recent_uses",
        "recent_rejections",
        "city_changed",
    ]
    assert {
        trans_id: [row[name] for name in feature_names]
        for trans_id, row in features.items()
    } == {
        "a": [0, None, None, 0, 0, None],
        "b": [1, 0.0, 3600, 1, 1, True],
        "c": [2, 0.5, 60, 1, 1, True],
        "d": [None] * 6,
    }
    assert features["c"].amount_excess == pytest.approx(np.log(10))


def test_fraud_score_ranks_holdout_fraud_without_leakage(spark, data, tmp_path):
    scores_df = scoring.train_and_score(
        data.transactions, data.terminals, data.verdicts, CUTOFF, str(tmp_path / "all")
    )
    is_holdout = to_date("trans_date") >= CUTOFF.date()
    assert (
        scores_df.where(col("fraud_score").between(0, 1)).count()
        == data.transactions.where(is_holdout).count()
    )
    auc = area_under_roc(scores_df, data.verdicts, "fraud_score")
    assert auc >= 0.85
    assert spark.read.parquet(
        str(tmp_path / "all" / "quality")
    ).first().area_under_roc == pytest.approx(auc)

    on_or_before_cutoff = to_date("trans_date") <= CUTOFF.date()
    truncated_df = data.transactions.where(on_or_before_cutoff).repartition(5)
    training_labels_df = data.verdicts.join(
        data.transactions.where(~is_holdout), "trans_id", "left_semi"
    )
    rescored_df = scoring.train_and_score(
        truncated_df, data.terminals, training_labels_df, CUTOFF, str(tmp_path / "part")
    )
    assert to_multiset(rescored_df) == to_multiset(scores_df.where(on_or_before_cutoff))


def test_single_class_training_labels_give_constant_scores(spark, tmp_path):
    rows = [
        make_transaction("a", "2024-02-01", "K1"),
        make_transaction("b", "2024-02-12", "K1"),
        ("c", "2024-03-01"),
    ]
    data = dataset(
        spark,
        tmp_path,
        fact_transactions=rows,
        review_labels=[("a", True), ("b", False)],
    )
    assert to_multiset(
        learning.fraud_score_model(spark, data.folder), "fraud_score"
    ) == {(0.5,): 2}


def test_anomaly_scores_rank_fraud_without_labels(spark, data, request):
    scores_df = learning.transaction_anomaly_scores(spark, data.folder)
    assert not any("review_labels" in file for file in scores_df.inputFiles())
    assert area_under_roc(scores_df, data.verdicts, "anomaly_score") >= 0.75
    expected = to_multiset(scores_df)
    request.getfixturevalue("as_if_large")
    assert (
        to_multiset(learning.transaction_anomaly_scores(spark, data.folder)) == expected
    )


def test_edge_case_rows_get_finite_scores(spark, awkward):
    timestamped_df = Dataset(spark, awkward).transactions.dropna(subset="trans_date")
    for query, eligible_df in [
        (learning.transaction_anomaly_scores, timestamped_df.dropna(subset="card_num")),
        (
            learning.fraud_score_model,
            timestamped_df.where(to_date("trans_date") >= CUTOFF.date()),
        ),
    ]:
        rows = query(spark, awkward).collect()
        assert sorted(row.trans_id for row in rows) == sorted(
            row.trans_id for row in eligible_df.collect()
        )
        assert np.isfinite([row[-1] for row in rows]).all()


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(200):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_segmentation_cost_is_close_to_converged_k_means(spark, data):
    cards = learning.card_segments(spark, data.folder).toPandas()
    features = np.c_[
        np.log(cards.trans_count),
        cards.mean_log_amt,
        cards.reject_share,
        np.log1p(cards.city_count),
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = cards.segment_no.to_numpy()
    assert set(assignments) == {0, 1, 2, 3}
    squared_distances = (
        (
            points[:, None]
            - [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert squared_distances[range(len(assignments)), assignments].sum() <= 1.2 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize(
    "amounts", [["5"] * 9, ["5", "5", "7"], ["1", "1", "1.01", "1.02", "9999999999"]]
)
def test_few_distinct_card_profiles_each_get_their_own_segment(
    spark, tmp_path, amounts
):
    rows = [
        make_transaction(f"{card}-{n}", None, str(card), amount)
        for card, amount in enumerate(amounts)
        for n in range(5)
    ]
    excluded_rows = [
        make_transaction("x", None, "0", "-1"),
        make_transaction("y", None, "rare"),
        make_transaction("z", None, None),
    ]
    data = dataset(
        spark, tmp_path, fact_transactions=rows + excluded_rows, dim_terminals=TERMINALS
    )
    cards = learning.card_segments(spark, data.folder).orderBy("card_num").collect()
    assert [row[1:5] for row in cards] == [
        (5, pytest.approx(np.log(float(amount))), 0.0, 1) for amount in amounts
    ]
    assert [row.segment_no for row in cards] == [
        sorted(set(amounts)).index(amount) for amount in amounts
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data):
    daily_forecasts = learning.city_volume_forecast(spark, data.folder).toPandas()
    assert len(daily_forecasts) >= 100 and (daily_forecasts.forecast_count >= 0).all()
    errors = (
        daily_forecasts[["forecast_count", "last_week_count"]]
        .sub(daily_forecasts.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= 0.95 * errors.last_week_count


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    week_start = date(2024, 2, 19)
    counts_by_offset = {-3: 2, -2: 4, -1: 6, 0: 50}
    tuesdays = [
        week_start + timedelta(days=1, weeks=offset)
        for offset, count in counts_by_offset.items()
        for _ in range(count)
    ]
    rows = [make_transaction(str(i), str(day), None) for i, day in enumerate(tuesdays)]
    rows += [
        make_transaction("new city", datetime(2024, 2, 20), None, terminal="T2"),
        make_transaction("untimed", None, None),
    ]
    tables = frame(spark, "fact_transactions", rows), frame(
        spark, "dim_terminals", TERMINALS
    )
    assert to_multiset(
        forecast.forecast_city_volume(*tables, week_start, training_weeks=3)
    ) == {
        (
            "Alpha",
            week_start + timedelta(days=day),
            *((50, 6, 8.0) if day == 1 else (0, 0, 0.0)),
        ): 1
        for day in range(7)
    }


def test_discovered_rules_generalise_to_holdout_labels(spark, data):
    rules = (
        learning.fraud_rule_discovery(spark, data.folder).orderBy("rule_no").collect()
    )
    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1))
    assert all(
        rule.rule_text.count(" AND ") < 3 and rule.new_fraud_count >= 3
        for rule in rules
    )
    assert rules[0].later_precision_rate >= 0.8 and rules[0].later_coverage_rate >= 0.4


def test_rule_discovery_continues_while_thresholds_are_met(spark, data):
    rules_df = discover_rules(
        data.evidence,
        data.verdicts,
        learning.TRAINING_CUTOFF,
        least_found=1,
        least_precision=0.2,
    )
    assert rules_df.count() > 8


def test_training_raises_convergence_error_at_max_iterations(spark, data, monkeypatch):
    for module in ("convergence", "scoring"):
        monkeypatch.setattr(f"fraudloom.models.{module}.MOST_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        learning.fraud_score_model(spark, data.folder)


def test_rule_discovery_finds_injected_pattern_and_skips_already_flagged_fraud(
    spark, tmp_path
):
    def make_daily_transactions(card, amount, result, count):
        timestamps = (
            datetime(2024, 2, 8, 10) + timedelta(days=day) for day in range(count)
        )
        return [
            make_transaction(f"{card}-{amount}-{ts}", ts, card, amount, result)
            for ts in timestamps
        ]

    unflagged_fraud = make_daily_transactions(None, "30000", "SUCCESS", 6)
    flagged_fraud = make_daily_transactions("K1", "1", "REJECT", 6)
    legitimate = make_daily_transactions(None, "6000", "SUCCESS", 8)
    data = dataset(
        spark,
        tmp_path,
        fact_transactions=unflagged_fraud + flagged_fraud + legitimate,
        review_labels=[
            (row[0], row not in legitimate)
            for row in unflagged_fraud[:5] + flagged_fraud + legitimate
        ],
        bank_cards=[("K1", "A1")],
        bank_accounts=[("A1", "2020-01-01", "C1")],
        bank_clients=[("C1",)],
    )
    rules = to_multiset(learning.fraud_rule_discovery(spark, data.folder))
    assert rules == {(1, "amount of 20000 or more", 6, 4, 4, 4, 1.0, 1.0, 1.0, 1.0): 1}
