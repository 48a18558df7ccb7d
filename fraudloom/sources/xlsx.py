"""Read cell values from a workbook's first sheet. Called on executors, as Spark has no built-in XLSX reader."""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Epochs of Excel's two date systems.
DAY_ZERO_1900 = date(1899, 12, 30)
DAY_ZERO_1904 = date(1904, 1, 1)

# Exceptions raised by corrupt archives, invalid XML, and missing or malformed parts.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_LARGEST_EXPONENT = 308

Cell = str | Decimal | None


class CorruptWorkbookError(Exception):
    """The content is not a readable workbook."""


class MissingColumnError(Exception):
    """A required column is missing from the sheet's header row."""


def read_first_sheet(
    content: bytes, headers: Sequence[str], date_headers: Collection[str] = ()
) -> Iterator[list[str | None]]:
    """Yield the values of the `headers` columns as strings for each non-blank row of the first sheet.

    Numbers in the `date_headers` columns are Excel serial dates and are converted to ISO format. Corruption may
    only be detected after some rows have been yielded.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings, epoch = _read_workbook_metadata(archive)
            rows = (
                _cells(row, strings)
                for row in _iter_elements(archive, sheet_part, "row")
            )
            header_row = next(rows, {})
            column_indexes = {
                cell: index
                for index, cell in sorted(header_row.items(), reverse=True)
                if isinstance(cell, str)
            }
            if missing := [
                header for header in headers if header not in column_indexes
            ]:
                raise MissingColumnError(", ".join(missing))
            column_specs = [
                (column_indexes[header], epoch if header in date_headers else None)
                for header in headers
            ]
            yield from (
                [
                    _format_cell_value(row.get(index), column_epoch)
                    for index, column_epoch in column_specs
                ]
                for row in rows
                if row
            )
    except _DAMAGE as exc:
        raise CorruptWorkbookError(ascii(exc)) from exc


def _read_workbook_metadata(archive: zipfile.ZipFile) -> tuple[str, list[str], date]:
    """Return the first sheet's part name, the shared strings and the date system's epoch."""
    main_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(main_part))
    parts = _read_relationships(archive, main_part)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    relationship_id = {
        _local_name(name): value for name, value in first_sheet.attrib.items()
    }["id"]
    strings = (
        map(_extract_text, _iter_elements(archive, parts["sharedStrings"], "si"))
        if "sharedStrings" in parts
        else ()
    )
    uses_1904_epoch = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.findall("{*}workbookPr")
    )
    return (
        parts[relationship_id],
        list(strings),
        DAY_ZERO_1904 if uses_1904_epoch else DAY_ZERO_1900,
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by `part`, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _cells(row: ElementTree.Element, strings: list[str]) -> dict[int, Cell]:
    """Return a row's non-empty values by column index. A cell without a reference takes the next column."""
    cells, column_index = {}, 0
    for cell in row.findall("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column_index = (
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            or column_index + 1
        )
        value = _parse_cell_value(cell, strings)
        if value not in (None, ""):
            cells[column_index] = value
    return cells


def _parse_cell_value(cell: ElementTree.Element, strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return strings[int(raw_value)]
    if cell_type == "n":
        return Decimal(raw_value)
    if cell_type == "d":
        return raw_value.partition("T")[0]
    return _unescape(raw_value)


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    return "".join(
        _unescape(element.text or "")
        for element in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decode, text)


def _format_cell_value(value: Cell, epoch: date | None) -> str | None:
    if not isinstance(value, Decimal):
        return value
    if not value.is_finite() or value.adjusted() > _LARGEST_EXPONENT:
        return str(value)
    floored = math.floor(value)
    if epoch and (date.min - epoch).days <= floored <= (date.max - epoch).days:
        return (epoch + timedelta(days=floored)).isoformat()
    return str(floored if floored == value else value)


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
