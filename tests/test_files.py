"""Test reading text files and workbooks from directories. The corrupt files are synthetic."""

import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from fraudloom.plans.loading import scan_feed
from fraudloom.session import overridden
from fraudloom.sources import archive, delimited
from fraudloom.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS
from fraudloom.sources.inbox import FolderInbox, parse_file_contents
from fraudloom.storage.warehouse import Warehouse
from tests.builders import (
    TERMINAL_HEADER,
    TRANSACTION_HEADER,
    frame,
    make_sheet_xml,
    make_workbook,
    write_files,
)
from tests.helpers import to_multiset

NOW = datetime(2024, 3, 12)
LINE = "007;2024-03-01 10:00:00;1 234,50;K1;PAYMENT;SUCCESS;T1"
PARSED_ROW = (
    "007",
    datetime(2024, 3, 1, 10),
    "K1",
    "PAYMENT",
    Decimal("1234.50"),
    "SUCCESS",
    "T1",
)


@pytest.fixture
def scan(spark, tmp_path):
    """Return a function that scans one file per branch and counts the rows and quarantine reasons by branch."""

    def run_scan(feed, **content_by_branch):
        files = {
            f"{branch}/{feed.kind}_01032024.{feed.extension}": content
            for branch, content in content_by_branch.items()
        }
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        rows = scan_feed(
            warehouse,
            FolderInbox(spark, write_files(tmp_path / "inbox", files)),
            feed,
            NOW,
        ).collect()
        assert {row.file_dt for row in rows} <= {date(2024, 3, 1)}
        reasons = Counter(
            (row.file_name.split("/")[0], row.reason)
            for row in warehouse.read("quarantine").collect()
        )
        return Counter((row.file_path.split("/")[0], *row[2:]) for row in rows), reasons

    return run_scan


def test_columns_are_resolved_by_name_in_each_file(scan):
    def reverse_fields(text):
        return ";".join(reversed(text.split(";")))

    def quote_fields(text):
        return ";".join(f'"{field}"' for field in text.split(";"))

    rows, reasons = scan(
        TRANSACTIONS,
        plain=f"{TRANSACTION_HEADER}\n{LINE}\n\n{LINE}",
        reordered=f"note;{reverse_fields(TRANSACTION_HEADER)}\nhello;{reverse_fields(LINE)}\n",
        windows=f"\N{BYTE ORDER MARK}{quote_fields(TRANSACTION_HEADER)}\r\n\r\n{quote_fields(LINE)}\r\n",
        idle=TRANSACTION_HEADER,
    )
    assert rows == {
        ("plain", *PARSED_ROW): 2,
        ("reordered", *PARSED_ROW): 1,
        ("windows", *PARSED_ROW): 1,
    }
    assert not reasons


def test_handles_quoted_fields_and_malformed_lines(scan):
    lines = [
        '"a;b";;"";"say ""hi""";x"y',
        "short",
        f"{LINE};",
        "bad;yesterday",
        f'"{"x" * 100_000}"',
    ]
    rows, reasons = scan(TRANSACTIONS, one="\n".join([TRANSACTION_HEADER, *lines]))
    assert rows == {
        ("one", "a;b", None, 'say "hi"', 'x"y', None, None, None): 1,
        ("one", "short", *[None] * 6): 1,
    }
    assert {reason for _, reason in reasons} == {
        "too_many_fields",
        "transaction_date:unreadable",
        "transaction_id:too_long",
    }


def test_unreadable_text_files_are_quarantined(scan):
    valid_text = f"{TRANSACTION_HEADER}\n{LINE}\n"
    rows, reasons = scan(
        TRANSACTIONS,
        empty=b"",
        legacy=(valid_text + "8;;;;ОПЛАТА").encode("cp1251"),
        wide=valid_text.encode("utf-16"),
        narrow=valid_text.replace("amount", "Amount"),
        headless=f"\n{valid_text}",
    )
    assert not rows
    assert set(reasons) == {
        ("empty", "empty_file"),
        ("legacy", "not_utf8"),
        ("wide", "not_utf8"),
        ("narrow", "missing_column"),
        ("headless", "missing_column"),
    }


def test_large_text_file_is_fully_read_across_partitions(spark, scan):
    lines = [f"{i}{LINE}" for i in range(2000)]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        rows, reasons = scan(
            TRANSACTIONS, one="\r\n".join([TRANSACTION_HEADER, *lines])
        )
    assert rows == Counter(("one", f"{i}007", *PARSED_ROW[1:]) for i in range(2000))
    assert not reasons


def test_repeated_header_is_quarantined(scan):
    rows, reasons = scan(
        TRANSACTIONS, one=f"{TRANSACTION_HEADER}\n{LINE}\n{TRANSACTION_HEADER}\n{LINE}"
    )
    assert rows == {("one", *PARSED_ROW): 2}
    assert reasons == {("one", "transaction_date:unreadable,amount:unreadable"): 1}


def test_reads_directories_that_spark_treats_as_hidden(scan):
    rows, _ = scan(
        TRANSACTIONS, **dict.fromkeys(["_b2", ".b3"], f"{TRANSACTION_HEADER}\n{LINE}")
    )
    assert rows == {("_b2", *PARSED_ROW): 1, (".b3", *PARSED_ROW): 1}


@pytest.mark.parametrize("block_bytes", [1, 7, 80])
def test_handles_any_block_boundary_and_rejects_whole_file_on_invalid_utf8(
    spark, scan, monkeypatch, block_bytes
):
    content = "\n".join(
        [TRANSACTION_HEADER, *(f"я{'ё' * size}" for size in range(19)), ""]
    ).encode()
    monkeypatch.setattr(delimited, "_LARGEST_BLOCK", block_bytes)
    rows, reasons = scan(TRANSACTIONS, good=content, bad=content + b"\xff")
    parsed_df = parse_file_contents(
        TRANSACTIONS,
        frame(
            spark, "file_id long, content binary", enumerate([content, content[:-2]])
        ),
    )
    assert Counter(row[:2] for row in rows.elements()) == {
        ("good", f"я{'ё' * size}"): 1 for size in range(19)
    }
    assert reasons == {("bad", "not_utf8"): 1}
    assert to_multiset(parsed_df, "file_id", "reason") == {
        (0, None): 19,
        (1, "not_utf8"): 1,
    }


def test_extracts_cell_text_regardless_of_storage_type(scan):
    shared_strings_xml = "<si><t>T1</t></si><si><r><t>Ка</t></r><r><t>зань </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c t="str"><v>a_x000D__x005F_x0041_</v></c></row>'
        '<row/><row><c r="A4"><v>1.2345E4</v></c><c r="B4" t="s"><v>2</v></c><c r="C4"/><c r="AA4"><v>1</v></c></row>'
    )
    rows, reasons = scan(
        TERMINALS,
        shared=make_workbook(
            make_sheet_xml([TERMINAL_HEADER]) + rows_xml, shared_strings_xml
        ),
        inline=make_workbook(
            [
                ["note", *reversed(TERMINAL_HEADER)],
                ["x", " 1 & 2 ", None, "POS", 77.0],
                ["no id"],
            ]
        ),
    )
    assert set(rows) == {
        ("shared", "T1", None, "Казань ", "a\r_x0041_"),
        ("shared", "12345", None, None, None),
        ("inline", "77", "POS", None, " 1 & 2 "),
    }
    assert reasons == {("inline", "terminal_id:missing"): 1}


def test_dates_use_workbook_date_system(scan):
    sheet = [
        ["date", "passport"],
        [45353.75, "a"],
        ["2024-03-02 10:00:00", 1000],
        ["45353", "b"],
        [1e12, "c"],
    ]
    rows, reasons = scan(
        BLACKLIST,
        usual=make_workbook(sheet),
        mac=make_workbook([sheet[0], [43891, "a"]], from_1904=True),
    )
    expected_date = date(2024, 3, 2)
    assert set(rows) == {
        ("usual", "a", expected_date),
        ("usual", "1000", expected_date),
        ("mac", "a", expected_date),
    }
    assert reasons == {("usual", "entry_date:unreadable"): 2}


def test_unreadable_workbooks_are_quarantined(scan):
    sheet = [TERMINAL_HEADER, ["T1"]]
    lzma_workbook = make_workbook(sheet, packing=zipfile.ZIP_LZMA)
    rows, reasons = scan(
        TERMINALS,
        empty=b"",
        text="terminal_id",
        cut=make_workbook(sheet)[:-40],
        garbled=lzma_workbook[:50] + b"\xff" * 20 + lzma_workbook[70:],
        broken=make_workbook(make_sheet_xml(sheet) + "<row><c>"),
        narrow=make_workbook([TERMINAL_HEADER[:3], ["T1"]]),
    )
    assert not rows
    assert set(reasons) == {
        ("empty", "empty_file"),
        *(
            (branch, "not_a_workbook")
            for branch in ("text", "cut", "garbled", "broken")
        ),
        ("narrow", "missing_column"),
    }


def test_extraction_preserves_paths_and_prevents_path_traversal(spark, tmp_path):
    prefixes = [
        "",
        "/",
        "../",
        "a//b/",
        "_hidden/",
        ".git/",
        "c:/",
        "100%25 + [1]*/",
        "филиал 7/x=1/",
        "a/./",
    ]
    prefixes += [
        "я" * 130 + "/",
        "%" * 100 + "//",
        "x" * 59 + "%%/%2F/",
        "transactions_01032024.txt/",
    ]
    unmatched_paths = ["я" * 130, "a", "terminals_01032024.xlsx"]
    paths = [f"{prefix}transactions_01032024.txt" for prefix in prefixes]
    content = f"{TRANSACTION_HEADER}\n{LINE}".encode()
    files_df = frame(
        spark,
        "branch_files",
        [(path, NOW, content) for path in paths + unmatched_paths],
    )
    inbox = archive.extract_archive(
        files_df, str(tmp_path / "outer" / "in box%"), [TRANSACTIONS]
    )
    assert inbox.files().count() == len(paths)
    transactions_df = scan_feed(
        Warehouse(spark, str(tmp_path / "warehouse")), inbox, TRANSACTIONS, NOW
    )
    assert to_multiset(transactions_df, "file_path") == Counter(zip(paths))
    assert [path.name for path in (tmp_path / "outer").iterdir()] == ["in box%"]
    with pytest.raises(FileExistsError):
        archive.extract_archive(files_df, inbox.root)
