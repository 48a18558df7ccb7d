"""Inbox sources for listing and reading incoming feed files."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_micros, xxhash64

from fraudloom.operators.skew import join_dimension
from fraudloom.operators.staging import FeedBatch, validate_lines
from fraudloom.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, schema
from fraudloom.session import create_small_df
from fraudloom.sources import delimited, file_tasks, manifest, safe_paths, workbooks
from fraudloom.sources.feeds import DateDomain, Feed
from fraudloom.storage import folders
from fraudloom.storage.scratch import Scratch, pin

_LISTING_SCHEMA = schema(path=TEXT, is_folder=BOOLEAN, size=LONG, modified=LONG)


class Inbox(Protocol):
    """Interface for listing and reading delivered files."""

    def files(self) -> DataFrame:
        """List deliveries with `file_id`, `file_name`, `delivered_at` and the `manifest.classify_files` columns."""

    def lines(self, feed: Feed, files_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the validated lines (see `validate_lines`) of the feed's accepted files in `files_df`."""


def read_batch(
    inbox: Inbox, feed: Feed, files_df: DataFrame, scratch: Scratch
) -> FeedBatch:
    """Read one feed's files into a batch. `files_df` must include `load_order`."""
    return FeedBatch.of(feed, inbox.lines(feed, files_df, scratch), files_df, scratch)


def parse_file_contents(feed: Feed, files_df: DataFrame) -> DataFrame:
    """Parse and validate the lines of feed files given as `file_id` and binary `content` columns."""
    if feed.extension == "txt":
        return validate_lines(
            delimited.read_columns(
                delimited.split_contents_into_blocks(files_df), feed.headings
            ),
            feed,
        )
    return _parse_workbooks(feed, files_df.select("file_id", "content"))


@dataclass(frozen=True)
class TableInbox:
    """Inbox of pre-parsed deliveries: a file `listing` and, for each feed kind, `rows` linked by `file_id`."""

    listing: DataFrame
    rows: Mapping[str, DataFrame]

    def files(self) -> DataFrame:
        return manifest.classify_files(self.listing)

    def raw(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        """Return the untyped rows of the feed's accepted files in `files_df`."""
        raw_df = self.rows[feed.kind]
        accepted_ids_df = manifest.accepted(files_df, feed).select("file_id")
        return join_dimension(
            raw_df,
            accepted_ids_df,
            "file_id",
            "left_semi",
            spread_by=struct(*feed.headings),
        )

    def lines(self, feed: Feed, files_df: DataFrame, scratch: Scratch) -> DataFrame:
        return validate_lines(self.raw(feed, files_df), feed)


@dataclass(frozen=True)
class FolderInbox:
    """Read-only inbox of text files and workbooks at any depth under `root`. Files are never moved or deleted.

    A delivery is identified by its path, size and modification time, so a resent file counts as a new delivery.
    Executors list the directories and open only the requested files. Unlike Spark's file sources, the listing
    includes empty files and names starting with `_` or `.`. `escaped_names` is for `archive.extract_archive`.
    """

    spark: SparkSession
    root: str
    escaped_names: bool = False

    def files(self) -> DataFrame:
        return pin(self.listing())

    def listing(self) -> DataFrame:
        """Return the rows of `files` without materializing them, so each evaluation lists the directories again."""
        root = folders.to_arrow_uri(self.spark, self.root)
        list_top_level, list_recursive = (
            partial(file_tasks.list_folders, root=root, recursive=recursive)
            for recursive in (False, True)
        )
        top_level_df = (
            create_small_df(self.spark, [("", True, None, None)], _LISTING_SCHEMA)
            .coalesce(1)
            .mapInArrow(list_top_level, _LISTING_SCHEMA)
        )
        entries_df = top_level_df.repartition(
            self.spark.sparkContext.defaultParallelism
        ).mapInArrow(list_recursive, _LISTING_SCHEMA)
        listing_df = entries_df.filter(~col("is_folder")).select(
            xxhash64(lit(root), "path", "size", "modified").alias("file_id"),
            (
                safe_paths.unescape(col("path")) if self.escaped_names else col("path")
            ).alias("file_name"),
            timestamp_micros("modified").cast(TIMESTAMP).alias("delivered_at"),
            lit(root).alias("root"),
            "path",
            "size",
        )
        return manifest.classify_files(listing_df, in_folders=True)

    def lines(self, feed: Feed, files_df: DataFrame, scratch: Scratch) -> DataFrame:
        files_df = manifest.accepted(files_df, feed).select(
            "file_id", "root", "path", "size"
        )
        if feed.extension == "txt":
            return validate_lines(
                delimited.read_columns(
                    delimited.split_files_into_blocks(files_df, scratch), feed.headings
                ),
                feed,
            )
        return _parse_workbooks(
            feed, files_df.repartition(file_tasks.plan_read_tasks(files_df)[0])
        )


@dataclass(frozen=True)
class FilteredInbox:
    """Wrapper that restricts `inbox` to deliveries whose `file_id` appears in `chosen`."""

    inbox: Inbox
    chosen: DataFrame

    def files(self) -> DataFrame:
        return self.inbox.files().join(self.chosen, "file_id", "left_semi")

    def lines(self, feed: Feed, files_df: DataFrame, scratch: Scratch) -> DataFrame:
        return self.inbox.lines(feed, files_df, scratch)


def _parse_workbooks(feed: Feed, files_df: DataFrame) -> DataFrame:
    # Workbook cells are typed, so text that only looks like a serial date is not parsed as one.
    date_columns = [
        field.source for field in feed.fields if isinstance(field.domain, DateDomain)
    ]
    return validate_lines(
        workbooks.read_columns(files_df, feed.headings, date_columns),
        feed.reading(DateDomain, serials=False),
    )
