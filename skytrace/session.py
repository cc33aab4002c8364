"""Session settings and the shared work area.

Jobs that persist intermediate tables or run streaming queries keep them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local path.  A fresh sub-folder is taken per run.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: dates, hours and timestamp text in
    the feed are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: on a cluster the folder must be
    shared storage, so there is no safe default to invent here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "skytrace", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in any store that Spark writes."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None when there is none."""
    if not path_exists(spark, path):
        return None
    row = spark.read.text(path, wholetext=True).first()
    return row[0] if row else ""


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, from one listing; none when it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder a job created under the checkpoint root in the same
    run (staging data it no longer needs).  Paths outside the root are
    refused."""
    root = checkpoint_root(spark)
    if not path.startswith(root + "/skytrace/"):
        raise ValueError(f"not a run folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
