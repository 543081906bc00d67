"""Entry points for all jobs and reports, as functions of `(spark, data_dir)` that run on a dataset directory.

The dataset is read-only. Jobs that write use a new working directory under `spark.checkpoint.dir` and
read their result back from there. Each query that can be expressed in SQL has an equivalent DuckDB
reference query; the tests compare their results.
"""

from datetime import date

# The as-of date for the dataset's reports, and the cutoff date for training data.
AS_OF = date(2024, 1, 31)
TRAINING_CUTOFF = date(2024, 1, 1)
