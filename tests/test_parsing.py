"""Tests for parsing feed values and file names. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from fraudloom.operators.staging import validate_lines
from fraudloom.sources import manifest
from fraudloom.sources.feeds import (
    TRANSACTIONS,
    Amount,
    DateDomain,
    Field,
    TextDomain,
    TimestampDomain,
)
from tests.builders import frame, line


def read(spark, domain, raw_values) -> dict:
    """Map each raw string to its parsed value or validation error."""
    field = Field("text", "value", domain)
    df = frame(spark, "text string", zip(raw_values)).withColumn(
        "value", field.parsed()
    )
    df = df.withColumn("problem", field.problem(col("value")))
    return {row.text: row.problem or row.value for row in df.collect()}


def test_amounts_parse_as_decimals_and_round_half_away_from_zero(spark):
    cases = {
        "1 234,56": Decimal("1234.56"),
        "1,234": Decimal("1.23"),
        "1 234,565": Decimal("1234.57"),
        "-0.005": Decimal("-0.01"),
        " +7 ": Decimal("7"),
        "1234567890123456,78": Decimal("1234567890123456.78"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        "9999999999999999,995": "overflow",
        "9" * 60: "overflow",
        **dict.fromkeys(
            ["1,234.56", "1e3", ".5", "5.", " ", "5\n", "NaN", "５"], "unreadable"
        ),
        "": None,
        None: None,
    }
    assert read(spark, Amount(), cases) == cases


def test_timestamps_must_be_valid_and_match_full_format(spark):
    invalid_values = [
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-03-01",
    ]
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                *invalid_values,
                "0000-01-01 00:00:00",
                "01.03.2024 10:00:00",
                "2024-03-01 10:00:00 ",
            ],
            "unreadable",
        ),
        "": None,
    }
    assert read(spark, TimestampDomain(), cases) == cases


def test_timestamps_accept_custom_formats_in_addition_to_iso(spark):
    cases = {
        "10.03.2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "31.02.2024 10:00:00": "unreadable",
        None: None,
    }
    cases |= dict.fromkeys(
        ["2024-03-01 10:15:00", "2024/03/01 10:15"], datetime(2024, 3, 1, 10, 15)
    )
    invalid_values = [
        "1.3.2024 10:15:00",
        "01.03.2024 24:00:00",
        "01.03.0000 10:15:00",
        "01.03.2024",
        "01.03.2024 10:15:00 ",
    ]
    cases |= dict.fromkeys(invalid_values, "unreadable")
    assert (
        read(spark, TimestampDomain(["dd.MM.yyyy HH:mm:ss", "yyyy/MM/dd HH:mm"]), cases)
        == cases
    )


def test_dates_accept_timestamps_and_excel_serial_numbers(spark):
    cases = {
        **dict.fromkeys(
            ["2024-03-02", "2024-03-02 18:00:00", "45353", "45353.75"], date(2024, 3, 2)
        ),
        "0": date(1899, 12, 30),
        **dict.fromkeys(
            ["100000", "-1", "45353.", "2024-03-02 25:00:00", "02.03.2024"],
            "unreadable",
        ),
    }
    assert read(spark, DateDomain(), cases) == cases
    cases = {
        "02.03.2024": date(2024, 3, 2),
        "2024-03-02": date(2024, 3, 2),
        "45353": "unreadable",
    }
    assert read(spark, DateDomain(["dd.MM.yyyy"], serials=False), cases) == cases


def test_text_is_measured_in_characters_and_never_trimmed(spark):
    cases = {
        "007": "007",
        " я ": " я ",
        "\N{CREDIT CARD}" * 3: "\N{CREDIT CARD}" * 3,
        "abc ": "too_long",
        "": None,
    }
    assert read(spark, TextDomain(3), cases) == cases


def test_invalid_line_retains_all_reject_reasons_and_raw_record(spark):
    raw_df = frame(
        spark,
        "feed_transactions",
        [line(1, "000123", amount=""), line(2, "", amount="12 руб.")],
    )
    valid, invalid = validate_lines(raw_df, TRANSACTIONS).orderBy("file_id").collect()
    assert (valid.trans_id, valid.amt, valid.reason, valid.record) == (
        "000123",
        None,
        None,
        None,
    )
    assert invalid.reason == "transaction_id:missing,amount:unreadable"
    assert '"amount":"12 руб."' in invalid.record


def test_load_order_sorts_by_business_date_then_feed_then_delivery_time(spark):
    expected = [
        ("transactions_01032024.txt", "2024-03-04", "accepted", 5),
        ("transactions_01032024.txt", "2024-03-02", "accepted", 4),
        ("terminals_01032024.xlsx", "2024-03-03", "accepted", 3),
        ("passport_blacklist_01032024.xlsx", "2024-03-05", "accepted", 2),
        ("transactions_29022024.txt", "2024-03-09", "accepted", 1),
        ("transactions_31022024.txt", "2024-03-01", "bad_date", None),
        ("transactions_01032024.txt.backup", "2024-03-01", "ignored", None),
        ("Transactions_01032024.txt", "2024-03-01", "ignored", None),
        ("terminals_01032024.txt", "2024-03-01", "ignored", None),
    ]
    files_df = frame(
        spark,
        "feed_files",
        [(file_id, *row[:2]) for file_id, row in enumerate(expected)],
    )
    manifest_rows = (
        manifest.with_load_order(manifest.classify_files(files_df))
        .orderBy("file_id")
        .collect()
    )
    assert [(row.status, row.load_order) for row in manifest_rows] == [
        row[2:] for row in expected
    ]
