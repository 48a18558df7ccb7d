"""Incremental appends to the warehouse's cumulative fraud report."""

from datetime import datetime

from fraudloom.fraud.report import build_report_rows, filter_unreported
from fraudloom.fraud.rules import Evidence
from fraudloom.fraud.settings import DEFAULT_SETTINGS, RuleSettings
from fraudloom.sources.master import DEFAULT_NAMESPACE, MasterData
from fraudloom.storage.warehouse import Warehouse


def append_report(
    warehouse: Warehouse,
    report_dt: datetime,
    master_namespace: str = DEFAULT_NAMESPACE,
    settings: RuleSettings = DEFAULT_SETTINGS,
    known_before: datetime | None = None,
    label: str | None = None,
) -> None:
    """Evaluate all four rules over the full history and append the unreported hits in a single write.

    The full history is evaluated because late-arriving transactions, backdated blacklist entries, terminal moves and
    new master data can each flag an old transaction. `known_before` excludes data loaded at or after that time. A
    report with a `label` is written at most once. The first write creates the table. Master data with a null or
    duplicate key is rejected before anything is written.
    """
    master = MasterData.from_namespace(warehouse.spark, master_namespace)
    master.require_keys()
    evidence = Evidence.of(warehouse, master.owners())
    if known_before:
        evidence = evidence.known_before(known_before)
    report = warehouse.table("rep_fraud")
    report.append(
        filter_unreported(
            build_report_rows(evidence, report_dt, settings=settings),
            report.read(),
            settings,
        ),
        label,
    )
