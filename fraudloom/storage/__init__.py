"""Storage layer: Parquet tables on any file system that Spark can write to."""
