"""Parquet tables with atomic commits.

Each write goes to a new `batch=...` directory, and readers only include directories with Spark's `_SUCCESS`
marker. Failed writes are therefore invisible, a table can be overwritten from its own rows, and nothing is deleted.
Small appends are compacted as they accumulate, so the number of directories scanned grows logarithmically with the
number of appends. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudloom.session import create_small_df
from fraudloom.storage import folders

CREATED = "created"
# Number of same-level batches compacted into one, unless they are already large enough.
MERGE_WIDTH = 8
_MAX_COMPACTION_BYTES = 16 << 30

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_MERGE = "merge"
_BATCH_DIR_PATTERN = re.compile(r"batch=([0-9]+)-([a-z]+)-([\w-]+)")


class Batch(NamedTuple):
    """A single write to a table. A compacted batch's label encodes its level and the first batch it covers."""

    number: int
    mode: str
    label: str

    @property
    def folder(self) -> str:
        return f"batch={self.number:06d}-{self.mode}-{self.label}"

    @property
    def level(self) -> int:
        """The number of times this batch's rows have been compacted."""
        return int(self.label.split("-")[0]) if self.mode == _MERGE else 0

    @property
    def first(self) -> int:
        """The lowest batch number that this batch includes or supersedes."""
        return (
            int(self.label.split("-")[1])
            if self.mode == _MERGE
            else 0 if self.mode == _REPLACE else self.number
        )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `location`, optionally partitioned by the `partition_by` column.

    `opening` is the path of existing Parquet data that seeds an unpartitioned table. It is read in place, never
    copied or modified. Files are sorted by `sort_by`, so filters on that column skip most pages. `after_write` is
    called whenever the contents have changed.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: str | None = None
    opening: str | None = None
    sort_by: str | None = None
    after_write: Callable[[], None] | None = None

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first, excluding compactions."""
        return [
            batch for batch in self._find("batch=*/_SUCCESS") if batch.mode != _MERGE
        ]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self._labelled(label))

    def create_if_missing(self) -> None:
        """Write an empty batch with the declared schema if the table has no committed batches."""
        if not self._current():
            self.append(self._scan([]), CREATED)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` atomically. Passing a label makes the write idempotent across retries."""
        self._write(df, _APPEND, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically overwrite the table with `df`. Labels work as in `append`."""
        self._write(df, _REPLACE, label)

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write(df, _PATCH, None)

    def read(
        self, without: str | None = None, partitions: Collection | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that later writes don't affect.

        The latest batch is excluded if its label equals `without`. If `partitions` is given, only those are listed.
        """
        return self._scan(self.paths(without, partitions))

    def read_write(self, label: str) -> DataFrame:
        """Read the rows of the batch with this label."""
        return self._scan(self.written_to(label))

    def written_to(self, label: str) -> list[str]:
        """Return the directory of the committed batch with this label as a list, empty if there is none."""
        return [f"{self.location}/{batch.folder}" for batch in self._labelled(label)]

    def paths(
        self, without: str | None = None, partitions: Collection | None = None
    ) -> list[str]:
        """Return the directories that `read` scans."""
        batches = self._current(without)
        relative_paths = (
            self._partition_folders(batches, partitions)
            if self.partition_by
            else [b.folder for b in batches]
        )
        seed_paths = (
            [self.opening]
            if self.opening and all(batch.first for batch in batches)
            else []
        )
        return seed_paths + [f"{self.location}/{path}" for path in relative_paths]

    def _current(self, without: str | None = None) -> list[Batch]:
        """Return the active committed batches. Superseded batches are skipped without checking for `_SUCCESS`."""
        active_batches = []
        for batch in reversed(self._find("batch=*")):
            if (
                not active_batches or batch.number < active_batches[-1].first
            ) and batch.label != without:
                file_system, marker = folders.resolve_hadoop_path(
                    self.spark, f"{self.location}/{batch.folder}/_SUCCESS"
                )
                active_batches += [batch] if file_system.exists(marker) else []
        return active_batches[::-1]

    def _partition_folders(
        self, batches: list[Batch], partitions: Collection | None
    ) -> list[str]:
        paths_by_partition = {}
        for batch in batches:
            for path in folders.find(
                self.spark, self.location, f"{batch.folder}/{self.partition_by}=*"
            ):
                value = path.rpartition("=")[2]
                paths_by_partition[value] = (
                    [path]
                    if batch.mode == _PATCH
                    else [*paths_by_partition.get(value, ()), path]
                )
        selected_partitions = (
            paths_by_partition if partitions is None else set(map(str, partitions))
        )
        return [
            path
            for value in sorted(selected_partitions)
            for path in paths_by_partition.get(value, ())
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.location)
        return reader.parquet(*map(folders.literally, paths)).select(self.schema.names)

    def _write(self, df: DataFrame, mode: str, label: str | None) -> None:
        if label and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        if not (label and self.has(label)):
            batch_number = 1 + max(
                (batch.number for batch in self._find("batch=*")), default=0
            )
            # Compact before writing, so a retry can still exclude the latest batch from its reads.
            while (
                mode == _APPEND
                and batch_number > MERGE_WIDTH
                and self._merge_small_writes(batch_number)
            ):
                batch_number += 1
            self._store(df, Batch(batch_number, mode, label or "rows"))
        if self.after_write:
            self.after_write()

    def _merge_small_writes(self, batch_number: int) -> bool:
        recent_batches = self._current()[-MERGE_WIDTH:]
        candidates = [
            batch
            for batch in recent_batches
            if batch.mode in (_APPEND, _MERGE)
            and batch.level == recent_batches[-1].level
        ]
        paths = [f"{self.location}/{batch.folder}" for batch in candidates]
        if (
            len(candidates) < MERGE_WIDTH
            or sum(map(self._bytes, paths)) > _MAX_COMPACTION_BYTES
        ):
            return False
        self._store(
            self._scan(paths).hint("rebalance"),
            Batch(
                batch_number,
                _MERGE,
                f"{recent_batches[0].level + 1}-{recent_batches[0].first}",
            ),
        )
        return True

    def _store(self, df: DataFrame, batch: Batch) -> None:
        df = df.select(self.schema.names).to(self.schema)
        if self.partition_by:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.location}/{batch.folder}", partitionBy=self.partition_by)

    def _bytes(self, path: str) -> int:
        file_system, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def _labelled(self, label: str) -> list[Batch]:
        return [
            batch
            for batch in self._find(f"batch=*-{label}/_SUCCESS")
            if batch.label == label
        ]

    def _find(self, pattern: str) -> list[Batch]:
        matches = map(
            _BATCH_DIR_PATTERN.match, folders.find(self.spark, self.location, pattern)
        )
        return sorted(
            Batch(int(match[1]), match[2], match[3]) for match in matches if match
        )


def publish(df: DataFrame, location: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to the table at `location` and read the table back.

    Overwrites the whole table or, with `partition_by`, only the partitions present in `df`.
    """
    table = StoredTable(df.sparkSession, location, df.schema.toNullable(), partition_by)
    if partition_by:
        table.replace_partitions(df)
    else:
        table.replace(df)
    return table.read()
