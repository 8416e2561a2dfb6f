"""The portal's jobs, grouped by the data they work on.

A job is a function of ``(spark, data_dir)`` that reads input tables from that directory and returns
its result. Jobs that write take ``store_dir``, the directory of published tables; without it they
start from an empty store under ``spark.checkpoint.dir``. Time-dependent jobs take the run time as
a parameter. Their transformations operate on DataFrames and can be used independently.
"""

from datetime import datetime

# Default run time for jobs, fixed so that their results are reproducible.
AS_OF = datetime(2026, 9, 1)
