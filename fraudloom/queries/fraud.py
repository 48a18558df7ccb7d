"""Queries for the four fraud rules, the fraud report and rule performance analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import casework, rule_review
from fraudloom.fraud.report import build_report_rows
from fraudloom.fraud.settings import AMOUNT_PROBING, CITY_HOP, CONTRACT, PASSPORT
from fraudloom.plans import loading
from fraudloom.plans.reporting import append_report
from fraudloom.queries import RUN_DT
from fraudloom.session import run_concurrently
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS
from fraudloom.storage.scratch import pin

FIRST_REPORT_DT = datetime(2024, 2, 12, 12)
LATER_REPORT_DTS = (datetime(2024, 2, 26, 12), datetime(2024, 2, 27, 12))


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hits of all four rules over the stored history to a new report and return its rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse()
    append_report(warehouse, RUN_DT, data.register_master_data())
    return warehouse.read("rep_fraud")


def fraud_report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report incrementally over three runs as the warehouse grows, appending only unreported hits."""
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse()
    namespace = data.register_master_data()
    append_report(warehouse, FIRST_REPORT_DT, namespace, known_before=FIRST_REPORT_DT)
    for report_dt in LATER_REPORT_DTS:
        append_report(warehouse, report_dt, namespace)
    return warehouse.read("rep_fraud")


def fraud_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for transactions made with an expired or blacklisted passport."""
    return build_report_rows(Dataset(spark, data_dir).evidence, RUN_DT, [PASSPORT])


def fraud_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for transactions made after the account's contract expired."""
    return build_report_rows(Dataset(spark, data_dir).evidence, RUN_DT, [CONTRACT])


def fraud_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for transactions made in a different city within an hour of the card's previous use."""
    return build_report_rows(Dataset(spark, data_dir).evidence, RUN_DT, [CITY_HOP])


def fraud_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for successful transactions after three declines with decreasing amounts within 20 minutes."""
    return build_report_rows(
        Dataset(spark, data_dir).evidence, RUN_DT, [AMOUNT_PROBING]
    )


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, transactions, clients and amounts by day and rule, with subtotals."""
    return rule_review.summarize_daily_hits(Dataset(spark, data_dir).evidence)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, cards and amounts for each combination of rules that fire together."""
    return rule_review.compute_rule_overlap(Dataset(spark, data_dir).evidence)


def client_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a review queue of the top 100 clients, ranked by the variety and frequency of their rule hits."""
    return casework.rank_clients(Dataset(spark, data_dir).evidence)


def fraud_hit_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with its transaction and the reason it fired, which the report does not store."""
    return casework.explain_hits(Dataset(spark, data_dir).evidence)


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits into cases using a three-day inactivity gap."""
    return casework.build_cases(Dataset(spark, data_dir).evidence)


def terminal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terminals in each city by sequence rule hits."""
    return rule_review.find_terminal_hotspots(Dataset(spark, data_dir).evidence)


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, using analyst verdicts as ground truth."""
    data = Dataset(spark, data_dir)
    return rule_review.compute_precision_recall(data.evidence, data.verdicts)


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alerts that the sequence rules would raise with alternative time windows and run lengths."""
    return rule_review.backtest_thresholds(Dataset(spark, data_dir).evidence)


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions that the rules cannot fully evaluate, by day and type of missing data."""
    data = Dataset(spark, data_dir)
    return rule_review.find_coverage_gaps(
        data.transactions, data.terminals, data.master
    )


def hits_changed_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits on stored transactions that are added or removed by loading the pending files."""
    data = Dataset(spark, data_dir)
    load_tasks = [
        lambda: pin(
            loading.get_new_facts(data.batch(TRANSACTIONS), data.transactions, RUN_DT)
        ),
        lambda: pin(loading.merge_batch(data.batch(TERMINALS), data.terminals, RUN_DT)),
        lambda: pin(loading.merge_batch(data.batch(BLACKLIST), data.blacklist, RUN_DT)),
    ]
    return rule_review.diff_hits_after_load(
        data.evidence, *run_concurrently(spark, load_tasks)
    )
