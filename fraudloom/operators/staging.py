"""Parse, validate and deduplicate raw feed lines into one row per file and key, accounting for every dropped line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    when,
)

from fraudloom.functions.parsing import blank_to_null
from fraudloom.operators.merge import is_distinct_from
from fraudloom.operators.skew import join_dimension, stable_row_position
from fraudloom.sources.feeds import Feed
from fraudloom.storage.scratch import Scratch, pin

CONFLICT_REASON = "conflicting_rows"


def validate_lines(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each raw line into typed columns and validate it.

    `raw_df` has `file_id` and the feed's string columns, and may include `reason` and `record` from the file reader.
    The result has `file_id`, the typed columns, `reason` and the raw `record`; the last two are null for valid lines.
    """
    if "reason" not in raw_df.columns:
        raw_df = raw_df.withColumns(
            dict.fromkeys(["reason", "record"], lit(None).cast("string"))
        )
    typed_df = raw_df.withColumns(
        {f"_{field.name}": field.parsed() for field in feed.fields}
    )
    errors = []
    for field in feed.fields:
        problem = field.problem(col(f"_{field.name}"))
        if field.name in feed.keys:
            problem = when(field.text().isNull(), "missing").otherwise(problem)
        errors.append(concat(lit(f"{field.source}:"), problem))
    record = coalesce(
        "record", to_json(struct(*(field.source for field in feed.fields)))
    )
    return typed_df.withColumn(
        "reason", coalesce("reason", blank_to_null(concat_ws(",", *errors)))
    ).select(
        "file_id",
        *(col(f"_{name}").alias(name) for name in feed.columns),
        "reason",
        when(col("reason").isNotNull(), record).alias("record"),
    )


def join_file_metadata(
    lines: DataFrame, files: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized lines to `files` on `file_id`, handling skew: one file may hold a third of all lines."""
    return join_dimension(lines, files, "file_id", how, spread_by=stable_row_position())


@dataclass(frozen=True)
class FeedBatch:
    """A batch of files from one feed.

    `lines` holds all lines with their validation results. `groups` aggregates the valid lines to one row per file and
    key: the typed values, the file's `load_order`, the line count `copies`, and a `conflicting` flag if they disagree.
    """

    feed: Feed
    lines: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls, feed: Feed, lines: DataFrame, files: DataFrame, scratch: Scratch
    ) -> "FeedBatch":
        """Materialize the parsed and grouped lines so that later steps see consistent data and accurate sizes.

        Duplicate keys are combined map-side before the shuffle, however many there are.
        """
        lines = scratch.pin(lines)
        values = struct(*feed.attributes)
        groups = (
            join_file_metadata(
                lines.filter(col("reason").isNull()),
                files.select("file_id", "load_order"),
            )
            .groupBy(*feed.keys, "file_id", "load_order")
            .agg(
                F.min(values).alias("least"),
                F.max(values).alias("greatest"),
                count("*").alias("copies"),
            )
            .select(
                "file_id",
                "load_order",
                *feed.keys,
                "least.*",
                "copies",
                is_distinct_from(col("least"), col("greatest")).alias("conflicting"),
            )
        )
        return cls(feed, lines, scratch.pin(groups))

    def only(self, files: DataFrame) -> "FeedBatch":
        """Return the batch filtered to `files`."""
        return FeedBatch(
            self.feed,
            *(
                join_file_metadata(df, files, "left_semi")
                for df in (self.lines, self.groups)
            ),
        )

    def valid_lines(self) -> DataFrame:
        """Return all valid lines, including duplicate and conflicting ones."""
        return self.lines.filter(col("reason").isNull()).select(
            "file_id", *self.feed.columns
        )

    def staged(self) -> DataFrame:
        """Return one deduplicated row per file and key, excluding keys with conflicting values."""
        return self.groups.filter(~col("conflicting")).select(
            "file_id", "load_order", *self.feed.columns
        )

    def rejects(self) -> DataFrame:
        """Return invalid and conflicting lines as materialized rows: `file_id`, `reason`, `record`."""
        invalid_df = self.lines.filter(col("reason").isNotNull()).select(
            "file_id", "reason", "record"
        )
        if not self.feed.attributes:
            return invalid_df
        join_key = struct("file_id", *self.feed.keys).alias("place")
        conflict_keys = pin(self.groups.filter("conflicting").select(join_key))
        conflicts_df = join_dimension(
            self.valid_lines().select("*", join_key),
            conflict_keys,
            "place",
            "left_semi",
            spread_by=stable_row_position(),
        )
        rejected_df = conflicts_df.select(
            "file_id", lit(CONFLICT_REASON), to_json(struct(*self.feed.columns))
        )
        return invalid_df.union(pin(rejected_df.toDF(*invalid_df.columns)))
