"""Terminal history that the SCD Type 1 dimension does not retain: changes, versions and dropped terminals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fraudloom.functions.banking import null_to_false
from fraudloom.functions.times import day_of
from fraudloom.operators.merge import get_dimension_changes, get_dimension_versions
from fraudloom.operators.skew import join_dimension
from fraudloom.sources import manifest
from fraudloom.sources.feeds import TERMINALS


def build_change_log(dimension: DataFrame, staged: DataFrame) -> DataFrame:
    """Return every insert and update from the staged snapshots, with old and new values."""
    short_names = {
        name: name.removeprefix("terminal_") for name in TERMINALS.attributes
    }
    return get_dimension_changes(
        dimension, staged, TERMINALS.keys, TERMINALS.attributes
    ).select(
        "file_id",
        "terminal_id",
        when(col("old").isNull(), "insert").otherwise("update").alias("change_type"),
        *(
            col("old")[name].alias(f"old_{short_name}")
            for name, short_name in short_names.items()
        ),
        *(
            col(name).alias(f"new_{short_name}")
            for name, short_name in short_names.items()
        ),
    )


def build_scd2_history(
    dimension: DataFrame, staged: DataFrame, files: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 terminal dimension, with `valid_from` inclusive and `valid_to` exclusive.

    An existing terminal's first version has a null `valid_from`. If a terminal appears in several snapshots for
    the same day, the last one loaded is used.
    """
    latest_record = max_by(struct("load_order", *TERMINALS.attributes), "load_order")
    daily = (
        staged.join(files.select("file_id", "file_dt"), "file_id")
        .groupBy("terminal_id", "file_dt")
        .agg(latest_record.alias("last"))
        .select("terminal_id", "file_dt", "last.*")
    )
    version_window = Window.partitionBy("terminal_id").orderBy(
        asc_nulls_first("load_order")
    )
    return get_dimension_versions(
        dimension, daily, TERMINALS.keys, TERMINALS.attributes
    ).select(
        "terminal_id",
        row_number().over(version_window).cast("long").alias("version_no"),
        *TERMINALS.attributes,
        col("file_dt").alias("valid_from"),
        lead("file_dt").over(version_window).alias("valid_to"),
    )


def with_city_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the terminal's `city` as of each timestamped transaction's date, using `build_scd2_history` output."""
    is_effective = ~null_to_false(day_of() < col("valid_from")) & ~null_to_false(
        col("valid_to") <= day_of()
    )
    versions = history.withColumnsRenamed(
        {"terminal_id": "terminal", "terminal_city": "city"}
    )
    return join_dimension(
        transactions, versions, "terminal", where=is_effective
    ).select(*transactions.columns, "city")


def find_dropped_terminals(
    dimension: DataFrame,
    snapshots: DataFrame,
    files: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return existing terminals missing from the latest snapshot, with their activity since they were last listed.

    `snapshots` holds the raw feed rows: a terminal counts as listed even if its row is invalid.
    """
    accepted_files = manifest.accepted(files, TERMINALS)
    last_seen = (
        snapshots.join(accepted_files, "file_id")
        .groupBy("terminal_id")
        .agg(
            F.max("file_dt").alias("listed_on"), F.max("load_order").alias("listed_in")
        )
    )
    dropped = (
        dimension.join(last_seen, "terminal_id", "left")
        .filter(
            coalesce("listed_in", lit(0))
            < accepted_files.agg(F.max("load_order")).scalar()
        )
        .select(
            "terminal_id",
            "terminal_city",
            coalesce("listed_on", day_of("update_dt")).alias("last_listed_dt"),
        )
    )
    daily_activity = transactions.groupBy("terminal", day_of().alias("day")).agg(
        count("*").alias("uses"), F.max("trans_date").alias("latest")
    )
    join_conditions = [
        col("terminal") == col("terminal_id"),
        col("day") > col("last_listed_dt"),
    ]
    return (
        dropped.join(daily_activity, join_conditions, "left")
        .groupBy(*dropped.columns)
        .agg(
            coalesce(F.sum("uses"), lit(0)).alias("later_transactions"),
            F.max("latest").alias("last_trans_date"),
        )
    )
