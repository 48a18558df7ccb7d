"""Test that sliced windows and salted joins match reference results and spread a hot key across partitions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median_low

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id, when

from fraudloom.operators.medians import add_median_and_mad
from fraudloom.operators.ordering import SlicedOrder
from fraudloom.operators.skew import join_dimension
from fraudloom.operators.trailing import RollingSum, compute_rolling_sums
from fraudloom.session import overridden
from tests.builders import frame
from tests.helpers import to_multiset

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate skewed records: about half share one key, and about half of those share one minute."""
    rng = random.Random(0)
    start = datetime(2024, 3, 10, 1)

    def make_record(index: int) -> tuple:
        time = start + timedelta(
            minutes=rng.choice([90, rng.randrange(300)]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        return (
            rng.choice(["hot", f"key{rng.randrange(400)}"]),
            time,
            f"{index:x}",
            rng.choice([None, *range(-3, 9)]),
        )

    return [make_record(index) for index in range(ROW_COUNT)]


@pytest.fixture(scope="module")
def rows(spark, records):
    return frame(
        spark, "key string, time timestamp_ntz, id string, value long", records
    )


@pytest.fixture(scope="module")
def timelines(records) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for record in sorted(records):
        by_key[record[0]].append(record)
    return list(by_key.values())


@pytest.fixture
def many_tasks(spark, as_if_large):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        yield


@pytest.fixture(params=["whole", "cut"])
def sizing(request):
    if request.param == "cut":
        request.getfixturevalue("many_tasks")


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_lags_and_running_aggregates_span_slice_boundaries(rows, timelines, sizing):
    order = SlicedOrder.fit(rows, ["key"], ["time", "id"])
    result_df = order.with_running(
        order.with_previous(rows, ["id", "value"], depth=3),
        sums={"place": lit(1), "total": col("value")},
        maxima={"peak": col("prev1_value")},
    )
    expected = Counter()
    for timeline in timelines:
        padded = [(None,) * 4] * 3 + timeline
        for row_number, (_, _, row_id, _) in enumerate(timeline, start=1):
            values = [row[3] for row in timeline[:row_number] if row[3] is not None]
            previous_max = max(
                (row[3] for row in timeline[: row_number - 1] if row[3] is not None),
                default=None,
            )
            total = sum(values) if values else None
            expected[
                row_id,
                padded[row_number + 1][2],
                padded[row_number - 1][3],
                row_number,
                total,
                previous_max,
            ] = 1
    assert (
        to_multiset(
            result_df, "id", "prev1_id", "prev3_value", "place", "total", "peak"
        )
        == expected
    )


def test_hot_key_is_split_across_partitions_despite_timestamp_ties(rows, many_tasks):
    order = SlicedOrder.fit(rows, ["key"], ["time", "id"])
    assert order.most_cuts > 64
    assert (
        get_max_partition_rows(order.with_previous(rows.repartition("key"), ["value"]))
        < ROW_COUNT / 12
    )


def test_duplicate_rows_stay_in_same_slice(rows, many_tasks):
    rows = rows.select("key", "time")
    sliced = SlicedOrder.fit(rows, ["key"], ["time"])
    unsliced = SlicedOrder(["key"], ["time"])
    assert to_multiset(
        sliced.release(sliced.with_previous(rows, ["time"], 3))
    ) == to_multiset(unsliced.with_previous(rows, ["time"], 3))


def test_lag_raises_on_rows_removed_after_fit_or_excessive_depth(rows, many_tasks):
    order = SlicedOrder.fit(rows, ["key"], ["time", "id"])
    with pytest.raises(PySparkException, match="rows were removed"):
        order.with_previous(rows.filter("value = 1"), ["id"], depth=3).collect()
    with pytest.raises(ValueError, match="reach"):
        order.with_previous(rows, ["id"], depth=order.reach + 1)


def test_rolling_sums_include_both_bounds_and_timestamp_ties(rows, timelines, sizing):
    window_length = timedelta(minutes=20)
    sums = {
        "total": RollingSum(col("value"), window_length),
        "at_once": RollingSum(lit(1), timedelta(0)),
    }
    expected = Counter(
        (
            row_id,
            sum(
                other[3] or 0
                for other in timeline
                if time - window_length <= other[1] <= time
            ),
            sum(other[1] == time for other in timeline),
        )
        for timeline in timelines
        for _, time, row_id, _ in timeline
    )
    assert (
        to_multiset(
            compute_rolling_sums(
                rows, SlicedOrder.fit(rows, ["key"], ["time", "id"]), sums
            ),
            "id",
            *sums,
        )
        == expected
    )


def test_median_and_mad_are_exact(rows, timelines, sizing):
    non_null_df = rows.dropna()
    result_df = add_median_and_mad(
        non_null_df, SlicedOrder.fit(non_null_df, ["key"], ["value", "id"])
    )
    expected = Counter()
    for timeline in timelines:
        if values := [row[3] for row in timeline if row[3] is not None]:
            median = median_low(values)
            mad = median_low(abs(value - median) for value in values)
            expected[timeline[0][0], len(values), median, mad] = len(values)
    assert (
        to_multiset(result_df, "key", "group_size", "median", "deviation") == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, many_tasks, how):
    rows = rows.withColumn("key", when(col("value") > 0, col("key")))
    dimension_df = frame(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("key7", "c"), (None, "d")],
    )
    result_df = join_dimension(rows, dimension_df, "key", how, spread_by="id")
    assert to_multiset(result_df) == to_multiset(rows.join(dimension_df, "key", how))
    assert get_max_partition_rows(result_df) < ROW_COUNT / 8
