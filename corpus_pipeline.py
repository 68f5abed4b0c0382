"""From raw documents to padded training batches.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autotrove.llm.decontamination import drop_contaminated
from autotrove.llm.near_duplicates import drop_near_duplicates
from autotrove.llm.packing import byte_tokens, pack
from autotrove.llm.quality import drop_low_quality
from autotrove.llm.tables import store
from autotrove.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def in_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(docs, byte_tokens("text")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_low_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark texts", without_benchmark_texts),
    ("packing", in_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
