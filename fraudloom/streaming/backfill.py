"""Stream from landing directories and backfill new jobs from historical data."""

import posixpath
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, percentile_approx
from pyspark.sql.types import StructType

from fraudloom.schemas import LONG, schema
from fraudloom.storage import folders
from fraudloom.storage.table import StoredTable
from fraudloom.streaming.job import StreamJob


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in `landing_dir`."""
    return spark.readStream.schema(schema).parquet(folders.literally(landing_dir))


def backfill(
    job: StreamJob, *source_dfs: DataFrame, arrival: Column, num_batches: int = 3
) -> DataFrame:
    """Replay stored tables through a job, ordered by the numeric `arrival` column, and return the job's result.

    Rows pass through landing tables in roughly equal batches, which limits reprocessing after a failure. Rows with
    the same arrival value share a batch. Boundaries are persisted once, and each batch is written atomically and
    exactly once, so rerunning the call after an interruption or after completion never loses or duplicates rows.
    """
    landing_tables = [
        job.table(f"landing/{index}", df.schema.toNullable())
        for index, df in enumerate(source_dfs)
    ]
    labels = []
    for lower_bound, upper_bound in pairwise(
        [
            None,
            *_estimate_batch_boundaries(job, source_dfs[0], arrival, num_batches),
            None,
        ]
    ):
        in_batch = (
            lit(True)
            if upper_bound is None
            else arrival.isNull() | (arrival <= upper_bound)
        )
        in_batch = (
            in_batch if lower_bound is None else in_batch & (arrival > lower_bound)
        )
        labels.append(f"slice-{len(labels)}")
        for df, landing_table in zip(source_dfs, landing_tables):
            landing_table.replace(df.filter(in_batch), labels[-1])
        job.start(
            *(
                _stream_committed_batches(landing_table, labels)
                for landing_table in landing_tables
            )
        ).awaitTermination()
    return job.result()


def _estimate_batch_boundaries(
    job: StreamJob, df: DataFrame, arrival: Column, num_batches: int
) -> list[int]:
    """Return the inclusive upper bound of each batch but the last. Estimates are nondeterministic, so they are persisted."""
    if num_batches < 2:
        return []
    bounds_table = job.table("landing/bounds", schema(bound=LONG))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds_df = df.agg(percentile_approx(arrival, quantiles, 100).alias("bounds"))
    bounds_table.append(bounds_df.select(explode("bounds").alias("bound")), "bounds")
    return sorted({row.bound for row in bounds_table.read().collect()})


def _stream_committed_batches(
    landing_table: StoredTable, labels: list[str]
) -> DataFrame:
    """Stream only the committed batches with these labels, so files from failed writes are never read."""
    batch_dirs = ",".join(
        posixpath.basename(path)
        for label in labels
        for path in landing_table.written_to(label)
    )
    return landing_table.spark.readStream.schema(landing_table.schema).parquet(
        f"{folders.literally(landing_table.location)}/{{{batch_dirs}}}"
    )
