"""From raw documents to training batches.

``STAGES`` run in order; each reads what the one before kept, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skytrace.llm import decontamination, near_duplicates, packing, toxicity
from skytrace.llm.jobs import CATEGORIES, TOXIC_FROM, quality_categories
from skytrace.session import run_folder
from skytrace.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    labels = quality_categories(spark.read.parquet(table_path(sf_dir, "labels")))
    chain = toxicity.train(docs, labels, CATEGORIES)
    return toxicity.without_toxic(docs, chain, "toxic", TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles are 80 % alike."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of similar length over all remaining documents."""
    return packing.packed_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus-pipeline")
    for step, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{step}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
