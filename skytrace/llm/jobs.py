"""The corpus operators applied to the landed tables, one function per job.

Every job is a function of ``(spark, data_dir)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import near_duplicates as near
from skytrace.llm import decontamination, hard_negatives, language_model, mixing, neighbours, packing, sharding, token_store, toxicity, whitening
from skytrace.llm.vectors import is_finite
from skytrace.session import run_folder
from skytrace.sources.tables import table_path

# The chain's categories: text of low quality is rarely toxic, so it goes first.
CATEGORIES = ("low_quality", "toxic")
TOXIC_FROM = 0.5


def quality_categories(labels: DataFrame) -> DataFrame:
    """The table ``labels`` with the chain's categories as 0/1 columns."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles are 85 % alike."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into batches of similar length."""
    return packing.packed_batches(_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes, copies together."""
    placed = sharding.balanced_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' token sequences, stored in training order and read back."""
    store = run_folder(spark, "token-store")
    token_store.write_training_order(_table(spark, data_dir, "documents"), store)
    stored = token_store.read_training_order(spark, store).select("slot", F.crc32("tokens").alias("tokens_crc32"))
    return token_store.read_index(spark, store).join(stored, "slot").select("slot", "shard", "n_tokens", "doc_ids", "tokens_crc32")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, as pairs of ids."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of each category, and the verdict."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, quality_categories(_table(spark, data_dir, "labels")), CATEGORIES)
    return toxicity.scored(docs, chain).select("doc_id", "toxicity.*").select(
        "doc_id",
        F.col("low_quality").alias("low_quality_score"),
        F.col("toxic").alias("toxic_score"),
        (F.col("toxic") >= TOXIC_FROM).alias("is_toxic"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = neighbours.usable_vectors(_table(spark, data_dir, "embeddings"))
    index = neighbours.build_index(vectors)
    return neighbours.nearest(index, vectors.where("id % 50 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents; one in seven is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.text_scores(_table(spark, data_dir, "documents"), held_out)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    plan = mixing.scheduled(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector; components count in steps of
    1/256, so that scores are whole numbers."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = embeddings.where(is_finite("embedding"))
    rows = hard_negatives.usable_rows(finite.select("vec_id", "label", steps.alias("vector")))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings, on 1/64 steps, along their first 32 principal components."""
    rows = whitening.usable_vectors(_table(spark, data_dir, "embeddings"))
    steps = F.transform("vector", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    return whitening.whitened(rows.withColumn("vector", steps), components=32).withColumnRenamed("id", "vec_id")
