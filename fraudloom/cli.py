"""Command-line interface for the nightly job, standalone fraud report, feed status and built-in queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql.functions import col

from fraudloom.catalog import all_queries
from fraudloom.fraud.settings import RuleSettings
from fraudloom.functions.times import timestamp_literal
from fraudloom.plans import ledger
from fraudloom.plans.nightly import NightlyJob
from fraudloom.plans.reporting import append_report
from fraudloom.session import build_session, overridden
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import build_feeds_with_formats
from fraudloom.sources.inbox import FolderInbox
from fraudloom.sources.master import DEFAULT_NAMESPACE
from fraudloom.storage.scratch import OUTPUT_SETTING
from fraudloom.storage.warehouse import PUBLIC_NAMESPACE, Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fraudloom").setLevel(arguments.log_level)
    return arguments.run(arguments)


def _run_nightly(arguments: argparse.Namespace) -> int:
    warehouse, namespace, settings = _open_warehouse(arguments)
    feeds = build_feeds_with_formats(arguments.time_pattern, arguments.date_pattern)
    inbox = FolderInbox(warehouse.spark, arguments.inbox)
    outcome = NightlyJob(
        inbox,
        warehouse,
        namespace,
        arguments.run_time,
        feeds,
        settings,
        arguments.strict,
    ).run()
    if (
        rejected := warehouse.read("quarantine")
        .filter(col("run_dt") == timestamp_literal(arguments.run_time))
        .count()
    ):
        log.warning("records sent to quarantine: %d", rejected)
    return 1 if outcome and outcome.failure else 0


def _run_report(arguments: argparse.Namespace) -> int:
    warehouse, namespace, settings = _open_warehouse(arguments)
    append_report(warehouse, arguments.run_time, namespace, settings)
    return 0


def _show_status(arguments: argparse.Namespace) -> int:
    ledger.compute_feed_freshness(
        _open_warehouse(arguments)[0], arguments.run_time
    ).show(truncate=False)
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    spark = build_session()
    with overridden(
        spark, {OUTPUT_SETTING: arguments.location} if arguments.location else {}
    ):
        result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{query.__doc__}")
    return 0


def _open_warehouse(
    arguments: argparse.Namespace,
) -> tuple[Warehouse, str, RuleSettings]:
    spark = build_session()
    settings = RuleSettings(match_null_passports=arguments.match_null_passports)
    history = Dataset(spark, arguments.history).history if arguments.history else {}
    master_namespace = (
        Dataset(spark, arguments.master_data).register_master_data()
        if arguments.master_data
        else None
    )
    warehouse = Warehouse(spark, arguments.warehouse, history, arguments.namespace)
    return warehouse, master_namespace or arguments.master_namespace, settings


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    shared.add_argument(
        "--history",
        help="dataset folder with the facts and terminals that the warehouse starts with",
    )
    shared.add_argument(
        "--namespace",
        default=PUBLIC_NAMESPACE,
        help="catalog namespace for the tables; '' for none",
    )
    master = shared.add_mutually_exclusive_group()
    master.add_argument(
        "--master-namespace",
        default=DEFAULT_NAMESPACE,
        help="catalog namespace of the master data",
    )
    master.add_argument(
        "--master-data", help="dataset folder to take the master data from instead"
    )
    shared.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default now",
    )
    shared.add_argument(
        "--match-null-passports",
        action="store_true",
        help="report hits without a passport only once",
    )

    parser = argparse.ArgumentParser(prog="fraudloom", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True)

    nightly = commands.add_parser(
        "nightly", parents=[shared], help="load the pending feed files and report fraud"
    )
    nightly.add_argument(
        "--inbox", required=True, help="folder in or below which feed files arrive"
    )
    nightly.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first bad file instead of quarantining",
    )
    for option, label in (
        ("--time-pattern", "times"),
        ("--date-pattern", "blacklist dates"),
    ):
        help_text = (
            f"Spark datetime pattern of {label} that are not ISO; may be repeated"
        )
        nightly.add_argument(option, action="append", default=[], help=help_text)
    nightly.set_defaults(run=_run_nightly)

    report = commands.add_parser(
        "report", parents=[shared], help="append the fraud report without loading"
    )
    report.set_defaults(run=_run_report)

    status = commands.add_parser(
        "status",
        parents=[shared],
        help="show how far each feed is behind; writes nothing",
    )
    status.set_defaults(run=_show_status)

    query = commands.add_parser(
        "query", help="run a ready-made query on a dataset folder"
    )
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("--data", required=True, help="the dataset folder")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query.add_argument(
        "--location",
        help="lasting folder for marts, models and streams; a stream resumes from it",
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
