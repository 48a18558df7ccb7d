"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    transform,
    xxhash64,
)

from fraudloom.operators.narrowing import narrowed as narrowed
from fraudloom.session import overridden
from fraudloom.storage.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


class Workspace(Scratch):
    """Scratch space that cleans up each result's shuffle files as soon as the result is written."""

    def pin(self, df: DataFrame) -> DataFrame:
        with overridden(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().pin(df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and persist it in the shared directory for the lifetime of the application."""
    return Workspace(df.sparkSession).pin(df)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes, used to size partitions."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate IDs and avoids skew from duplicate texts."""
    return xxhash64("doc_id", "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given working columns, nesting the input columns in a `row` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing any input columns with the same names."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(input_cols | {name: col(name) for name in result_cols}).values())


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without downstream filters re-evaluating it."""
    return inline(array(struct))
