"""Data quality checks for constraints that Parquet cannot enforce. Each check returns its violations."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from fraudloom.operators.skew import join_dimension
from fraudloom.sources.feeds import Field


def find_primary_key_violations(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each key that contains a null ('null_key') or is not unique ('duplicate'), with its `row_count`.

    Uniqueness is checked separately for each group of `within` columns.
    """
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    problem = when(has_null_key, "null_key").when(count("*") > 1, "duplicate")
    key_counts = df.groupBy(*within, *keys).agg(
        problem.alias("problem"), count("*").alias("row_count")
    )
    return key_counts.filter(col("problem").isNotNull())


def find_foreign_key_violations(
    child_df: DataFrame, fk_col: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose foreign key `fk_col` has no matching parent. Null foreign keys are allowed."""
    keys_df = parent_df.select(col(parent_key).alias(fk_col))
    non_null_df = child_df.filter(col(fk_col).isNotNull())
    return join_dimension(
        non_null_df,
        keys_df,
        fk_col,
        "left_anti",
        spread_by=struct(*child_df.columns),
        drawn_from=child_df,
    )


def find_domain_violations(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per raw value that fails type validation: `file_id`, `column_name`, `raw_value`, `problem`."""

    def check_field(field: Field):
        problem = field.problem(field.parsed())
        context_cols = lit(field.source).alias("column_name"), col(field.source).alias(
            "raw_value"
        )
        return struct(*context_cols, problem.alias("problem"))

    results = raw_df.select("file_id", inline(array(*map(check_field, fields))))
    return results.filter(col("problem").isNotNull())
