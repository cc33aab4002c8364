"""Intermediate tables on shared storage.

A staged table cuts lineage: after an executor is lost, only reads of the
table are repeated, not the work that made it.  Files go under the session's
``spark.checkpoint.dir``; results read them lazily, so they stay until the
folder's owner clears it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytrace.session import run_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into a new folder and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
