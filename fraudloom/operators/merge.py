"""Single-pass merges of a multi-file batch into a table, equivalent to merging the files sequentially.

A batch has at most one row per file and key, and its `load_order` column defines the order in which files are applied.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from fraudloom.functions.times import timestamp_literal
from fraudloom.operators.narrowing import narrowed
from fraudloom.operators.skew import fits_broadcast


def is_distinct_from(old: Column, new: Column) -> Column:
    """Return whether two values or structs differ, using null-safe comparison."""
    return ~old.eqNullSafe(new)


def exclude_existing_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target table.

    A plain anti-join always shuffles a large target table. Prefiltering it to the keys in `source_df` means it is only
    scanned. If there are too many keys to broadcast, the prefilter uses a bitmap of bounded size.
    """
    keys = list(keys)
    target_keys_df = target_df.select(keys)
    source_keys_df = source_df.select(keys)
    if target_keys_df.dtypes == source_keys_df.dtypes and not fits_broadcast(
        source_keys_df
    ):
        target_keys_df = narrowed(target_keys_df, source_keys_df, *keys)
    else:
        target_keys_df = target_keys_df.join(source_keys_df, keys, "left_semi")
    return source_df.join(target_keys_df, keys, "left_anti")


def get_first_versions(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the batch by key, keeping the row with the lowest `load_order`."""
    non_key_values = struct(*(name for name in batch.columns if name not in keys))
    return (
        batch.groupBy(*keys)
        .agg(min_by(non_key_values, "load_order").alias("first"))
        .select(*keys, "first.*")
    )


def get_rows_to_insert(
    batch: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first version of each batch key that is missing from an insert-only target table."""
    return get_first_versions(exclude_existing_keys(batch, target_df, keys), keys)


def upsert_scd1_dimension(
    dimension: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    run_dt: datetime,
) -> DataFrame:
    """Return the full dimension after an SCD Type 1 upsert, which keeps only current values and never deletes rows.

    `update_dt` is set to `run_dt` if any file changed the row, even if a later file reverted the change.
    """
    values = struct(*attributes)
    latest_df = batch.groupBy(*keys).agg(
        max_by(values, "load_order").alias("sent"),
        is_distinct_from(F.min(values), F.max(values)).alias("wavered"),
    )
    has_changed = col("sent").isNotNull() & (
        col("wavered") | is_distinct_from(col("stored"), col("sent"))
    )
    return (
        dimension.select(*keys, values.alias("stored"), "create_dt", "update_dt")
        .join(latest_df, list(keys), "full")
        .select(
            *keys,
            *(coalesce("sent", "stored")[name].alias(name) for name in attributes),
            when(col("stored").isNull(), timestamp_literal(run_dt))
            .otherwise(col("create_dt"))
            .alias("create_dt"),
            when(has_changed, timestamp_literal(run_dt))
            .otherwise(col("update_dt"))
            .alias("update_dt"),
        )
    )


def get_dimension_versions(
    dimension: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the existing dimension rows, with null `load_order`, plus each batch row that is an insert or update.

    The `old` struct holds the previous attribute values, and is null for a key's first row. A key has at most
    one row per file, which bounds the size of its window partition.
    """
    values = struct(*attributes)
    load_order_window = Window.partitionBy(*keys).orderBy(asc_nulls_first("load_order"))
    return (
        batch.unionByName(
            dimension.select(*keys, *attributes), allowMissingColumns=True
        )
        .withColumn("old", lag(values).over(load_order_window))
        .filter(is_distinct_from(col("old"), values))
    )


def get_dimension_changes(
    dimension: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the batch rows that are inserts or updates, with `old` as in `get_dimension_versions`."""
    return get_dimension_versions(dimension, batch, keys, attributes).filter(
        col("load_order").isNotNull()
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target table with the source rows added, replacing any existing rows with the same key."""
    return target_df.join(source_df, list(keys), "left_anti").unionByName(source_df)
