"""Builders for small test inputs. All names, numbers and documents are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudloom.schemas import INPUT_TABLES
from fraudloom.sources.dataset import Dataset

DEFAULT_LOAD_TIME = "2024-02-01 05:00:00"
TRANSACTION_HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)
TERMINAL_HEADER = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]

_PARSERS_BY_TYPE = {
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "decimal": Decimal,
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, parsing timestamp, date and decimal strings. Missing trailing values are null."""

    def parse_value(value, field):
        return (
            _PARSERS_BY_TYPE.get(field.dataType.typeName(), str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {field.name: parse_value(value, field) for value, field in zip(row, schema)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame. `schema` can be a StructType, a DDL string or the name of an input table."""
    if isinstance(schema, str):
        schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def dataset(spark: SparkSession, folder: Path, **tables: Iterable[Sequence]) -> Dataset:
    """Write a Parquet dataset to `folder`. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, ()), schema), folder / f"{name}.parquet"
        )
    assert not tables
    return Dataset(spark, str(folder))


def make_transaction(
    trans_id,
    time,
    card,
    amt="10.00",
    result="SUCCESS",
    terminal="T1",
    loaded=DEFAULT_LOAD_TIME,
) -> tuple:
    """Build a `fact_transactions` row."""
    return trans_id, time, card, "PAYMENT", amt, result, terminal, loaded


def line(
    file_id,
    trans_id,
    amount="10,00",
    time="2024-03-01 10:00:00",
    card="K1",
    terminal="T1",
) -> tuple:
    """Build a `feed_transactions` row."""
    return trans_id, time, amount, card, "PAYMENT", "SUCCESS", terminal, file_id


def write_files(root: Path, files: Mapping[str, bytes | str]) -> str:
    """Write `files` under `root` and return the root path as a string."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_sheet_xml(rows: Iterable[Sequence]) -> str:
    """Render rows as worksheet XML with inline strings and numeric cells, omitting cells for None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f"<row>{''.join(render_cell(f'{column}{row_num}', value) for column, value in zip('ABCDEFGH', row))}</row>"
        for row_num, row in enumerate(rows, start=1)
    )


def make_workbook(
    sheet: Iterable[Sequence] | str,
    shared_strings: str = "",
    from_1904: bool = False,
    packing=zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build an XLSX workbook whose first sheet, given as rows or XML, is stored as `sheet2.xml`."""

    def render_relationships(**targets: tuple[str, str]) -> str:
        template = '<Relationship Id="{}" Type="{}/{}" Target="{}"/>'
        elements = (
            template.format(rel_id, _RELATIONSHIPS_NS, *target)
            for rel_id, target in targets.items()
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def render_worksheet(rows_xml: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(main=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            draft=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="draft"/></sheets></workbook>'
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": render_worksheet(make_sheet_xml([["draft"]])),
        "xl/worksheets/sheet2.xml": render_worksheet(
            sheet if isinstance(sheet, str) else make_sheet_xml(sheet)
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", packing) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
