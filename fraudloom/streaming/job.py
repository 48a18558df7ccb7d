"""Base class for streaming jobs, providing a storage location, checkpointing and exactly-once writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudloom.storage.table import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables under `location`.

    On restart, Spark replays the uncommitted micro-batch through `process` with the same label. Writes are idempotent
    per label, and state reads exclude the current label, so no row is lost or duplicated.
    """

    spark: SparkSession
    location: str

    output_mode: ClassVar[str] = "append"
    # Prune columns on the stream, because a projection inside `process` cannot be pushed down to the scan.
    needed: ClassVar[Sequence[str]] = ("*",)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless `every` sets a processing-time trigger."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.process(batch, f"stream-{query_id}-{batch_id}")

        writer = (
            self.combine(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.location}/checkpoint")

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to `process`."""
        (stream,) = streams
        return stream.select(*self.needed)

    def process(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables, using `label` as the idempotency key."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""
        raise NotImplementedError

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> StoredTable:
        """Return the named table under the job's location."""
        return StoredTable(
            self.spark, f"{self.location}/{name}", schema, partition_by, sort_by=sort_by
        )
