"""The four landed tables, read as batch or as streams.

A table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Batch reads return a lazy DataFrame, so column pruning and filters
reach the Parquet scan.  Stream reads watch the folder for new files of the
table (``<name>.parquet`` or ``<name>*.parquet``) with a fixed schema.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skytrace.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream.  When ``<name>.parquet`` is a folder,
    each new file in it is an arrival; otherwise every Parquet file in
    ``data_dir`` whose name starts with the table's name is one."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
