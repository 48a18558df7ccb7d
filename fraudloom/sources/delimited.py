"""Reader for semicolon-delimited text files with per-file headers.

Spark's CSV reader maps the columns of all files by position, which silently swaps reordered columns. This reader
splits each file into line-aligned blocks that each include the file's header. Mixed column layouts can then be read
in one job, large files are parsed in parallel, and resolving a line's columns needs no join or shuffle.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    bool_and,
    col,
    concat,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from fraudloom.functions.parsing import matches
from fraudloom.sources import faults, file_tasks
from fraudloom.storage.scratch import Scratch

TOO_MANY_FIELDS = "too_many_fields"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LARGEST_BLOCK = 4 << 20
_BLOCK = (
    "file_id long, size long, start long, is_utf8 boolean, header string, lines string"
)


def split_files_into_blocks(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Split the listed files into blocks, first validating the encoding of each multi-block file as a whole."""
    block_bytes = _get_block_bytes(files)
    read_blocks = partial(file_tasks.read_blocks, block_bytes=block_bytes)
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(block_bytes))
    splits_df = files.select(
        "file_id", "root", "path", "size", explode(offsets).alias("start")
    )
    num_tasks, max_file_size = file_tasks.plan_read_tasks(files)
    if max_file_size > block_bytes:
        blocks_df = (
            splits_df.filter(col("size") > block_bytes)
            .repartition(num_tasks)
            .mapInArrow(read_blocks, _BLOCK)
        )
        encodings_df = scratch.pin(
            blocks_df.groupBy("file_id").agg(bool_and("is_utf8").alias("is_utf8"))
        )
        splits_df = splits_df.join(encodings_df, "file_id", "left")
    return splits_df.repartition(num_tasks).mapInArrow(read_blocks, _BLOCK)


def split_contents_into_blocks(files: DataFrame) -> DataFrame:
    """Split the binary `content` column into blocks, repartitioned so that large files are parsed in parallel."""
    read_blocks = partial(file_tasks.read_blocks, block_bytes=_get_block_bytes(files))
    return (
        files.select("file_id", "content")
        .mapInArrow(read_blocks, _BLOCK)
        .repartition("file_id", "start")
    )


def read_columns(blocks_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse each non-empty data line into `file_id`, a string column per entry in `headers`, `reason` and `record`.

    `reason` is set for lines with more fields than the header. An unreadable file yields one row with its error code.
    """
    header_names = transform(
        _split_fields(regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}", "")), _unquote
    )
    positions = array(
        *(array_position("names", header).cast("int") for header in headers.values())
    )
    file_error = (
        when(col("size") == 0, faults.EMPTY_FILE)
        .when(~col("is_utf8"), faults.NOT_UTF8)
        .when(array_contains("places", 0), faults.MISSING_COLUMN)
    )
    error_placeholder = when(col("start") == 0, array(lit(None).cast("string")))
    lines = when(col("fault").isNull(), split("lines", "\n")).otherwise(
        error_placeholder
    )
    has_extra_fields = array_size("fields") > col("width")
    return (
        blocks_df.withColumn("names", header_names)
        .withColumn("places", positions)
        .select(
            "file_id",
            "start",
            "lines",
            "places",
            size("names").alias("width"),
            file_error.alias("fault"),
        )
        .select("file_id", "places", "width", "fault", explode(lines).alias("line"))
        .filter(col("line").isNull() | ~col("line").isin("", "\r"))
        .withColumn("fields", _split_fields(col("line")))
        .withColumns(
            {
                name: get("fields", col("places")[index] - 1)
                for index, name in enumerate(headers)
            }
        )
        .select(
            "file_id",
            *(_unquote(col(name)).alias(name) for name in headers),
            when(has_extra_fields, TOO_MANY_FIELDS)
            .otherwise(col("fault"))
            .alias("reason"),
            when(has_extra_fields, col("line")).alias("record"),
        )
    )


def _get_block_bytes(files: DataFrame) -> int:
    return min(file_tasks.get_bytes_per_task(files.sparkSession), _LARGEST_BLOCK)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes (the common case) skip the regex."""
    line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    regex_fields = regexp_extract_all(
        concat(line, lit(";")), lit(rf"\G({_QUOTED_FIELD}|[^;]*+);")
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ";"))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & matches(field, _QUOTED_FIELD), unquoted
    ).otherwise(field)
