"""Load multiple workbooks into one DataFrame, parsing each on the executor that reads it."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fraudloom.schemas import LONG, TEXT, schema
from fraudloom.sources import xlsx
from fraudloom.sources.faults import EMPTY_FILE, MISSING_COLUMN, NOT_A_WORKBOOK
from fraudloom.sources.file_tasks import open_files

# Pickle the parser by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000


def read_columns(
    files_df: DataFrame, headers: Mapping[str, str], date_columns: Collection[str] = ()
) -> DataFrame:
    """Return one row per sheet row with `file_id`, `reason`, `record` and a string column per entry in `headers`.

    `files_df` needs `file_id` and the columns required by `file_tasks.open_files`. `date_columns` are read as dates.
    An unreadable file produces a single row with its error code in `reason`.
    """
    output_schema = schema(
        file_id=LONG, reason=TEXT, record=TEXT, **dict.fromkeys(headers, TEXT)
    )
    arrow_schema = to_arrow_schema(output_schema)
    required_headers = list(headers.values())
    date_headers = {headers[name] for name in date_columns}

    def build_record_batch(
        file_id: int,
        rows: Sequence[Sequence],
        reason: str | None = None,
        record: str | None = None,
    ):
        metadata_columns = ([value] * len(rows) for value in (file_id, reason, record))
        return pa.record_batch([*metadata_columns, *zip(*rows)], schema=arrow_schema)

    def parse_workbook(file_id: int, content: bytes) -> list[pa.RecordBatch]:
        """Buffer the whole sheet in compact Arrow batches, so a mid-sheet failure emits no partial data."""
        null_rows = [[None] * len(required_headers)]
        if not content:
            return [build_record_batch(file_id, null_rows, EMPTY_FILE)]
        try:
            rows = xlsx.read_first_sheet(content, required_headers, date_headers)
            return [
                build_record_batch(file_id, chunk)
                for chunk in batched(rows, _ROWS_PER_BATCH)
            ]
        except xlsx.MissingColumnError as exc:
            return [build_record_batch(file_id, null_rows, MISSING_COLUMN, str(exc))]
        except xlsx.CorruptWorkbookError as exc:
            return [build_record_batch(file_id, null_rows, NOT_A_WORKBOOK, str(exc))]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, stream in open_files(batches):
            yield from parse_workbook(file["file_id"], stream.read())

    return files_df.mapInArrow(parse_batches, output_schema)
