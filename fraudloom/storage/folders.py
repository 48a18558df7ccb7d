"""Path utilities that use the session's Hadoop file systems, so Spark's own credentials apply."""

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and host so it resolves identically on every node."""
    return resolve_hadoop_path(spark, path)[1].toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that tasks can open with Arrow's file systems."""
    return re.sub(r"^s3[an]:", "s3:", quote(qualify_path(spark, path), safe="/:@"))


def literally(path: str) -> str:
    """Escape glob characters in `path` for readers that treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to `base_dir`, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, f"{literally(base_dir)}/{pattern}")
    matched_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch all paths in a single JVM call, serialized as "{first,second}".
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(matched_paths)
    return f",{serialized_paths[1:-1]}".split(f",{qualify_path(spark, base_dir)}/")[1:]
