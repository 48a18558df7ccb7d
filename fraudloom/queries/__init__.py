"""Entry points for running the library's jobs and analyses on a `Dataset` directory.

Each public function takes `(spark, data_dir)` and returns a DataFrame. The input is read-only: jobs write to a new
directory under `spark.checkpoint.dir`. Marts, models and streams use `spark.fraudloom.output.dir` instead, if set.
Each module has a companion `<module>_sql` with the equivalent queries in plain DuckDB SQL.
"""

from datetime import datetime

# Timestamp of the nightly run that loads the dataset's pending files. Fixed to keep results reproducible.
RUN_DT = datetime(2024, 3, 12)
