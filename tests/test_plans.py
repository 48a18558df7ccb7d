"""Tests for the physical plan properties that the design relies on."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fraudloom.fraud.report import build_report_rows
from fraudloom.operators import ordering
from fraudloom.operators.merge import exclude_existing_keys
from fraudloom.operators.skew import estimate_size_bytes
from fraudloom.operators.staging import FeedBatch, validate_lines, join_file_metadata
from fraudloom.queries import RUN_DT, cards, fraud, networks
from fraudloom.session import overridden
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import TRANSACTIONS
from fraudloom.storage.scratch import Scratch, pin
from tests.builders import frame, line
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_column_shuffles(column: str, plan_text: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan_text))


def test_report_scans_shuffles_and_windows_transactions_once(spark, data, plan):
    with overridden(
        spark,
        {
            "spark.fraudloom.minSliceRows": "1",
            "spark.sql.autoBroadcastJoinThreshold": "10000",
        },
    ):
        plan_text = plan(build_report_rows(data.evidence, RUN_DT))
    assert "_slice" in plan_text
    assert (
        plan_text.count("fact_transactions.parquet")
        == count_column_shuffles("trans_date", plan_text)
        == plan_text.count(") Window\n")
        == 1
    )


def test_document_rule_uses_column_pruning_and_predicate_pushdown(spark, data, plan):
    plan_text = plan(fraud.fraud_contract(spark, data.folder))
    scan = plan_text[plan_text.index("fact_transactions.parquet") :].split("\n\n")[0]
    assert "ReadSchema: struct<trans_date:timestamp_ntz,card_num:string>" in scan
    assert "IsNotNull(card_num)" in scan


@pytest.mark.parametrize("query", [fraud.fraud_contract, fraud.fraud_passport])
def test_facts_are_not_shuffled_when_filtered_owners_fit_broadcast_threshold(
    spark, data, plan, query
):
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(pin(data.owners)) // 3
            )
        },
    ):
        plan_text = plan(query(spark, data.folder))
    assert (
        "BroadcastHashJoin" in plan_text
        and count_column_shuffles("trans_date", plan_text) == 0
    )


@pytest.mark.parametrize(
    "query",
    [cards.card_history_context, cards.decline_runs, cards.city_hop_any_in_hour],
)
def test_running_totals_over_time_slices_scan_fact_table_once(
    spark, data, plan, as_if_large, monkeypatch, query
):
    intermediate_plans = []
    monkeypatch.setattr(
        ordering, "pin", lambda df: intermediate_plans.append(plan(df)) or pin(df)
    )
    final_plan = plan(query(spark, data.folder))
    assert (
        intermediate_plans
        and "".join([*intermediate_plans, final_plan]).count(
            "fact_transactions.parquet"
        )
        == 1
    )


def test_rows_with_skewed_file_and_transaction_ids_are_spread_across_partitions(
    spark, as_if_large
):
    rows = [line(0, "hot", str(i % 2)) for i in range(1000)] + [
        line(1 + n % 50, str(n)) for n in range(2000)
    ]
    files_df = frame(
        spark, "file_id long, load_order long", [(i, i) for i in range(51)]
    )
    lines_df = validate_lines(frame(spark, "feed_transactions", rows), TRANSACTIONS)
    batch = FeedBatch.of(TRANSACTIONS, lines_df, files_df, Scratch(spark))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        for joined_df in (join_file_metadata(batch.lines, files_df), batch.rejects()):
            partition_sizes = to_multiset(
                joined_df.withColumn("task", spark_partition_id()).where("file_id = 0"),
                "task",
            )
            assert (
                partition_sizes.total() == 1000 and max(partition_sizes.values()) < 500
            )


def test_small_batch_is_deduplicated_without_shuffling_target_table(spark, data, plan):
    batch_df = pin(data.transactions.limit(10))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        result_df = exclude_existing_keys(batch_df, data.transactions, ["trans_id"])
        assert "BroadcastHashJoin LeftSemi" in plan(result_df)


def test_batch_too_large_to_broadcast_prefilters_existing_keys_before_shuffle(
    spark, plan, as_if_large
):
    existing_df = frame(spark, "id string", zip([*map(str, range(1000)), None]))
    result_df = exclude_existing_keys(
        frame(spark, "id string", zip(["7", "new", "new", None])), existing_df, ["id"]
    )
    plan_text = plan(result_df)
    assert (
        "BroadcastHashJoin LeftSemi" in plan_text
        and "SortMergeJoin LeftSemi" not in plan_text
    )
    assert to_multiset(result_df) == {("new",): 2, (None,): 1}


@pytest.mark.parametrize(
    "query",
    [
        fraud.rule_precision,
        fraud.rule_threshold_backtest,
        cards.card_velocity,
        cards.city_hop_any_in_hour,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, data, plan, as_if_large, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plan(query(spark, data.folder))
    )


@pytest.mark.parametrize(
    "query", [fraud.fraud_city_hop, cards.card_velocity, networks.similar_cards]
)
def test_results_are_recomputed_identically_after_shuffle_output_loss(
    spark, awkward, as_if_large, query
):
    result_df = query(spark, awkward)
    expected = Counter(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and Counter(result_df.collect()) == expected
