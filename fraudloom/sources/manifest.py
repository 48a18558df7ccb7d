"""Build a manifest from a file listing, with each file's feed, business date and load order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    regexp_extract,
    substring_index,
    when,
)

from fraudloom.functions.parsing import matches, parse_business_date
from fraudloom.operators.ordering import SlicedOrder
from fraudloom.sources.feeds import FEEDS, Feed

ACCEPTED = "accepted"
BAD_DATE = "bad_date"
IGNORED = "ignored"

# `file_name` only breaks ties between files of the same date and feed when they are in different directories.
LOAD_ORDER = ("file_dt", "kind", "file_name", "delivered_at", "file_id")
DELIVERY_ORDER = ("delivered_at", "file_id")


def classify_files(files_df: DataFrame, in_folders: bool = False) -> DataFrame:
    """Add `kind`, the business date `file_dt` and `status`, all derived from `file_name`.

    With `in_folders`, only the basename is matched. Archived and unrecognized file names are marked as ignored.
    """
    file_name = (
        substring_index("file_name", "/", -1) if in_folders else col("file_name")
    )
    kind_exprs = (
        when(
            matches(file_name, rf"{feed.kind}_[0-9]{{8}}\.{feed.extension}"), feed.kind
        )
        for feed in FEEDS
    )
    date_digits = when(
        col("kind").isNotNull(), regexp_extract(file_name, "[0-9]{8}", 0)
    )
    status = (
        when(col("kind").isNull(), IGNORED)
        .when(col("file_dt").isNull(), BAD_DATE)
        .otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn("kind", coalesce(*kind_exprs))
        .withColumn("file_dt", parse_business_date(date_digits))
        .withColumn("status", status)
    )


def with_load_order(
    files_df: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Add `load_order`, which numbers the accepted files from 1 and is null for the others."""
    ordering = SlicedOrder.fit(files_df, ["status"], order_by)
    numbered_df = ordering.release(ordering.with_position(files_df, "load_order"))
    return numbered_df.withColumn(
        "load_order", when(col("status") == ACCEPTED, col("load_order"))
    )


def accepted(files_df: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Filter classified files to those accepted for loading, optionally for a single feed."""
    files_df = files_df.filter(col("status") == ACCEPTED)
    return files_df if feed is None else files_df.filter(col("kind") == feed.kind)


def get_latest_file_per_feed(files_df: DataFrame) -> DataFrame:
    """Return the `kind`, `file_id` and `file_dt` of each feed's last accepted file in load order."""
    latest_exprs = (
        max_by(name, "load_order").alias(name) for name in ("file_id", "file_dt")
    )
    return accepted(files_df).groupBy("kind").agg(*latest_exprs)
