"""Restore an inbox from a table of binary file contents."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudloom.sources import manifest, safe_paths
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.sources.inbox import FolderInbox
from fraudloom.storage import folders


def extract_archive(
    archive_df: DataFrame, root: str, feeds: Sequence[Feed] = FEEDS
) -> FolderInbox:
    """Write each row's `file_bytes` to its `file_path` under `root` and return the resulting inbox.

    `root` must be a new directory on shared storage, as the writes run on the executors.
    Only files whose names match one of `feeds` are written, so unrelated files cannot interfere.
    """
    spark = archive_df.sparkSession
    hadoop_fs, root_path = folders.resolve_hadoop_path(spark, root)
    if hadoop_fs.exists(root_path):
        raise FileExistsError(root)
    hadoop_fs.mkdirs(root_path)
    root_uri = folders.to_arrow_uri(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
                target_path = f"{base_path}/{name}"
                # The temp name matches no feed, so a failed or duplicate task never leaves a partial feed file.
                temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
                arrow_fs.create_dir(posixpath.dirname(target_path))
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, target_path)
            yield batch.select(["name"])

    classified_df = manifest.classify_files(
        archive_df.withColumn("file_name", col("file_path")), in_folders=True
    )
    feed_files_df = classified_df.filter(
        col("kind").isin([feed.kind for feed in feeds])
    )
    escaped_df = feed_files_df.select(
        safe_paths.escape(col("file_path")).alias("name"), "file_bytes"
    )
    escaped_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return FolderInbox(spark, root, escaped_names=True)
