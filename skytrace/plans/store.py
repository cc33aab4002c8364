"""Idempotent table stores on shared storage.

A store is a folder of Parquet tables owned by the jobs that write it.
Each table is partitioned by its key columns (a run date, a folder date and
hour, ...) and written with dynamic partition overwrite, so a rerun
replaces exactly the partitions it produces -- written by earlier runs of
the same job -- and leaves every other partition untouched.  Writing an
empty DataFrame replaces nothing.  Point a store only at a folder kept for
these jobs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableStore:
    """Parquet tables under ``root``, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return posixpath.join(self.root, table)

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str],
        max_records_per_file: int | None = None,
    ) -> None:
        """Write ``df``, replacing only the partitions present in it."""
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
        )
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(self.path(table))

    def replace_folder(self, df: DataFrame, table: str, column: str | None = None, value: object = None, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole folder ``column=value`` of a table, or the whole
        table, by ``df``, also when ``df`` is empty."""
        path = posixpath.join(self.path(table), f"{column}={value}") if column else self.path(table)
        rows = df.drop(column) if column else df
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)

    def read(self, table: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
        """A stored table with the given schema (partition columns typed by
        it, not inferred); an empty frame when nothing was stored yet."""
        path = self.path(table)
        if not self._exists(path):
            empty = self.spark.createDataFrame([], schema)
            return empty.select(*columns) if columns else empty
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*columns) if columns else df

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
