"""Test the jobs that ingest raw branch files against a reference parser built on the standard library."""

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from typing import NamedTuple
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from fraudloom.queries import common_sql, intake, nightly, nightly_sql, streams
from fraudloom.schemas import INPUT_TABLES
from fraudloom.sources.dataset import FEED_TABLES
from tests.builders import TERMINAL_HEADER, TRANSACTION_HEADER, dataset
from tests.helpers import assert_matches_sql, to_multiset, run_sql

HEADINGS = {
    "transactions": TRANSACTION_HEADER.split(";"),
    "terminals": TERMINAL_HEADER,
    "passport_blacklist": ["passport", "date"],
}
VALID_LINES_SQL = {
    "transactions": f"SELECT file_id, {common_sql.TRANSACTION_COLUMNS} FROM transaction_lines WHERE is_valid",
    "terminals": f"SELECT file_id, terminal_id, {common_sql.TERMINAL_VALUES} FROM valid_terminal_lines",
    "passport_blacklist": "SELECT file_id, passport_num, entry_dt FROM valid_blacklist_lines",
}


class Decoded(NamedTuple):
    path: str
    kind: str | None
    day: date | None
    status: str
    rows: list[list]


def parse_csv_records(content: bytes) -> list[dict]:
    reader = csv.DictReader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=";"
    )
    return [dict.fromkeys(reader.fieldnames or ())] + [
        record for record in reader if None not in record
    ]


def parse_sheet_records(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    def get_cell_value(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            float(get_text(cell, "v")) if get_text(cell, "v") else get_text(cell, "t")
        )

    def to_feed_text(column_name, value):
        if column_name == "date" and isinstance(value, float):
            return str(epoch + timedelta(int(value)))
        if column_name == "date" and "-" not in value:
            return None
        return str(int(value)) if isinstance(value, float) else value

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    epoch = (
        date(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else date(1899, 12, 30)
    )
    header, *rows = (
        {
            cell.getAttribute("r")[0]: get_cell_value(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements(f"xl/{sheet_path}", "row")
    )
    return [
        {header[key]: to_feed_text(header[key], value) for key, value in row.items()}
        for row in [header, *rows]
    ]


def decode(path: str, content: bytes) -> Decoded:
    name_match = re.fullmatch(
        r"(?:.*/)?(transactions|terminals|passport_blacklist)_(\d{8})\.(txt|xlsx)", path
    )
    if not name_match:
        return Decoded(path, None, None, "ignored", [])
    try:
        kind = name_match[1]
        file_date = datetime.strptime(name_match[2], "%d%m%Y").date()
    except ValueError:
        return Decoded(path, name_match[1], None, "bad_date", [])
    try:
        header, *records = (
            parse_csv_records(content)
            if name_match[3] == "txt"
            else parse_sheet_records(content)
        )
    except (UnicodeDecodeError, zipfile.BadZipFile):
        header, records = {}, []
    if not set(HEADINGS[kind]) <= set(header):
        return Decoded(path, kind, file_date, "unreadable", [])
    return Decoded(
        path,
        kind,
        file_date,
        "staged",
        [[record.get(name) for name in HEADINGS[kind]] for record in records],
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def files(folder) -> list[Decoded]:
    raw_files = (
        pq.read_table(folder / "branch_files.parquet").sort_by("file_path").to_pylist()
    )
    return [decode(file["file_path"], file["file_bytes"]) for file in raw_files]


@pytest.fixture(scope="module")
def as_central_inbox(spark, tmp_path_factory, folder, files) -> str:
    """Copy the dataset with the decoded files as its central inbox, assigning file IDs in path order."""
    tables = {
        name: zip(*pq.read_table(folder / f"{name}.parquet").to_pydict().values())
        for name in INPUT_TABLES
    }
    tables["feed_files"] = [
        (file_id, file.path.split("/")[-1], "2024-03-11")
        for file_id, file in enumerate(files)
    ]
    for kind, name in FEED_TABLES.items():
        tables[name] = [
            (*row, file_id)
            for file_id, file in enumerate(files)
            if file.kind == kind
            for row in file.rows
        ]
    return dataset(spark, tmp_path_factory.mktemp("decoded"), **tables).folder


def valid_lines(kind: str, folder: str) -> list[tuple]:
    return list(
        zip(
            *run_sql(f"WITH {common_sql.FEED_LINES} {VALID_LINES_SQL[kind]}", folder)
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("transactions", intake.scan_transaction_files),
        ("terminals", intake.scan_terminal_workbooks),
        ("passport_blacklist", intake.scan_blacklist_workbooks),
    ],
)
def test_scans_return_all_valid_rows(
    spark, folder, files, as_central_inbox, kind, query
):
    lines = valid_lines(kind, as_central_inbox)
    assert lines
    assert to_multiset(query(spark, str(folder))) == Counter(
        (files[file_id].path, files[file_id].day, *values) for file_id, *values in lines
    )


def test_ingestion_log_includes_every_file(spark, folder, files, as_central_inbox):
    row_counts = Counter(
        line[0]
        for kind in VALID_LINES_SQL
        for line in valid_lines(kind, as_central_inbox)
    )
    expected = Counter(
        (*file[:4], row_counts[file_id]) for file_id, file in enumerate(files)
    )
    assert to_multiset(streams.stream_inbox_files(spark, str(folder))) == expected


def test_nightly_job_from_files_matches_reference_sql(spark, folder, as_central_inbox):
    assert assert_matches_sql(
        nightly.daily_run_from_files(spark, str(folder)),
        nightly_sql.DAILY_RUN,
        as_central_inbox,
    )
