"""Append-only changelogs for results that late data can revise.

An insertion is written with `weight` 1 and a retraction with -1. Each batch therefore writes only its changes,
and any filter on the result can be pushed down to the stored rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fraudloom.schemas import LONG, schema


def build_changelog_schema(result_schema: StructType) -> StructType:
    """Return `result_schema` with the changelog's `weight` column added."""
    return schema(result_schema, weight=LONG)


def get_current_rows(changelog_df: DataFrame) -> DataFrame:
    """Return the current state: the rows with a nonzero net weight."""
    return _compute_net_weights(changelog_df).drop("weight")


def build_replacement_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return changelog entries that retract the current rows in `old_df` and insert those in `new_df`."""
    return old_df.withColumn("weight", lit(-1)).unionByName(
        new_df.withColumn("weight", lit(1))
    )


def compute_corrections(changelog_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the minimal entries to append so that this subset of a changelog nets out to `target_df`."""
    negated_df = changelog_df.withColumn("weight", -col("weight"))
    return _compute_net_weights(
        negated_df.unionByName(
            target_df.withColumn("weight", lit(1)).select(changelog_df.columns)
        )
    )


def _compute_net_weights(changelog_df: DataFrame) -> DataFrame:
    value_columns = [name for name in changelog_df.columns if name != "weight"]
    return (
        changelog_df.groupBy(value_columns)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
