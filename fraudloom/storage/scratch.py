"""Materialize intermediate results in the cluster's shared checkpoint directory.

Pinning writes a result to a table, which truncates lineage, survives executor loss and gives the optimizer its real size.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudloom.storage import folders

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.fraudloom.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return folders.qualify_path(
        spark, f"{get_shared_dir(spark)}/fraudloom/{prefix}-{uuid.uuid4().hex}"
    )


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the path for a mart, model or stream under `spark.fraudloom.output.dir`, or a new scratch path if unset."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    output_dir = (
        folders.qualify_path(spark, f"{root}/{name}")
        if root
        else new_scratch_path(spark, name)
    )
    log.info("%s is stored in %s", name, output_dir)
    return output_dir


class Scratch:
    """Temporary directory for materialized results, deleted on leaving its `with` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "scratch")
        self._file_system, self._path = folders.resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(folders.literally(path))


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the application."""
    return Scratch(df.sparkSession).pin(df)
