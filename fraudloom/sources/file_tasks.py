"""List and read files on the executors, so the full file listing never passes through a single machine."""

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_LINE_SEARCH_BYTES = 4096


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of input bytes per task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def plan_read_tasks(files_df: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks and the largest file size, based on the `size` column."""
    spark = files_df.sparkSession
    total_cost, file_count, max_size = files_df.agg(
        F.sum(col("size") + _OPEN_COST_BYTES), count("*"), F.max("size")
    ).first()
    num_tasks = max(
        math.ceil((total_cost or 1) / get_bytes_per_task(spark)),
        min(file_count, spark.sparkContext.defaultParallelism),
    )
    return num_tasks, max_size or 0


def list_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents. Entries have `path`, `is_folder`, `size` and `modified`."""
    file_system, base_path = FileSystem.from_uri(root)
    base_path = f"{base_path.rstrip('/')}/"
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for folder in batch["path"].filter(is_folder).to_pylist():
            file_infos = file_system.get_file_info(
                FileSelector(base_path + folder, recursive=recursive)
            )
            entries = [
                (
                    info.path[len(base_path) :].lstrip("/"),
                    not info.is_file,
                    info.size,
                    (info.mtime_ns or 0) // 1000,
                )
                for info in file_infos
                if info.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row with a stream over its `content` bytes, or over the file at `path` under the `root` URI."""
    file_systems = {}
    for batch in batches:
        rows = batch.select(
            [name for name in batch.schema.names if name != "content"]
        ).to_pylist()
        if "content" in batch.schema.names:
            yield from zip(
                rows,
                (pa.BufferReader(content.as_buffer()) for content in batch["content"]),
            )
            continue
        for row in rows:
            if row["root"] not in file_systems:
                file_systems[row["root"]] = FileSystem.from_uri(row["root"])
            file_system, base_path = file_systems[row["root"]]
            with file_system.open_input_file(
                f"{base_path.rstrip('/')}/{row['path']}"
            ) as stream:
                yield row, stream


def read_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the block at each row's `start` offset, or every block of the file if there is no `start` column.

    Both block boundaries are aligned to the first line end at or after them, so every line except the header belongs
    to exactly one block. `is_utf8` is false if it is false on the input row or any block read for it is invalid UTF-8.
    """
    for file, stream in open_files(batches):
        size = file["size"] if "size" in file else stream.size()
        offsets = (
            [file["start"]] if "start" in file else range(0, max(size, 1), block_bytes)
        )
        byte_ranges = [
            (
                _find_line_end(stream, start, size),
                _find_line_end(stream, start + block_bytes, size),
            )
            for start in offsets
        ]
        header = _read_utf8_array(stream, 0, _find_line_end(stream, 0, size))
        blocks = [_read_utf8_array(stream, *byte_range) for byte_range in byte_ranges]
        is_utf8 = file.get("is_utf8") is not False and not any(
            text.null_count for text in (header, *blocks)
        )
        for start, lines in zip(offsets, blocks):
            metadata = {
                "file_id": [file["file_id"]],
                "size": [size],
                "start": [start],
                "is_utf8": [is_utf8],
            }
            yield pa.record_batch({**metadata, "header": header, "lines": lines})


def _find_line_end(stream: pa.NativeFile, offset: int, size: int) -> int:
    for start in range(offset, size, _LINE_SEARCH_BYTES):
        if (
            newline_index := stream.read_at(
                min(_LINE_SEARCH_BYTES, size - start), start
            ).find(b"\n")
        ) >= 0:
            return start + newline_index
    return size


def _read_utf8_array(stream: pa.NativeFile, start: int, stop: int) -> pa.Array:
    """Read a byte range as a one-element string array, null for invalid UTF-8. Zero-copy for in-memory data."""
    stream.seek(start)
    data = stream.read_buffer(stop - start)
    binary_array = pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.array([0, len(data)], pa.int32()).buffers()[1], data]
    )
    try:
        return binary_array.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.nulls(1, pa.string())
