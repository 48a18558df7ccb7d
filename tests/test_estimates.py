"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from fraudloom.queries import estimates
from fraudloom.queries.common_sql import LOCATED
from tests.helpers import run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root) -> str:
    return (
        request.getfixturevalue("awkward")
        if request.param == "awkward"
        else str(data_root / request.param)
    )


def compute_exact_results(sql: str, data_dir: str, num_key_columns: int) -> dict:
    rows = zip(
        *(
            column.to_pylist()
            for column in run_sql(f"WITH {LOCATED} {sql}", data_dir).columns
        )
    )
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_active_card_estimates_are_within_five_percent(spark, folder):
    sql = """
        SELECT city, period_type, period_start, count(*), count(DISTINCT card_num)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period_type,
                     unnest([trans_date::DATE, date_trunc('week', trans_date)::DATE, NULL]) AS period_start
              FROM located WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)
        GROUP BY ALL"""
    exact_results = compute_exact_results(sql, folder, 3)
    for row in estimates.approx_active_cards(spark, folder).collect():
        transaction_count, card_count = exact_results.pop(row[:3])
        assert row.trans_count == transaction_count
        assert abs(row.active_cards - card_count) <= max(2, 0.05 * card_count)
    assert not exact_results


def test_percentiles_are_observed_amounts_within_rank_error_bound(spark, folder):
    sql = """
        SELECT terminal_type, oper_type, oper_result, list(amt ORDER BY amt)
        FROM located WHERE amt IS NOT NULL GROUP BY ALL"""
    exact_results = compute_exact_results(sql, folder, 3)
    for row in estimates.approx_amount_quantiles(spark, folder).collect():
        (amounts,) = exact_results.pop(row[:3])
        assert row.trans_count == len(amounts)
        assert row.p50_amt <= row.p90_amt <= row.p99_amt
        for quantile, amount in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )
    assert not exact_results


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, folder):
    sql = """
        SELECT key_type, key_value, count(*), sum(count(*)) OVER (PARTITION BY key_type)::BIGINT
        FROM (SELECT unnest(['card', 'terminal']) AS key_type, unnest([card_num, terminal]) AS key_value FROM located)
        WHERE key_value IS NOT NULL GROUP BY 1, 2"""
    exact_results = compute_exact_results(sql, folder, 2)
    heavy_hitters = estimates.approx_busiest_keys(spark, folder).collect()
    for row in heavy_hitters:
        count, total = exact_results.pop(row[:2])
        assert row.total_count == total
        assert abs(row.estimated_count - count) <= 0.001 * total <= count
    assert heavy_hitters and all(
        count < 0.002 * total for count, total in exact_results.values()
    )
