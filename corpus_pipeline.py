"""From raw documents to training shards: five stages, each written before the next one reads it.

``STAGES`` lists (name, function); a function takes (spark, docs, data_dir) and returns what it
keeps. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.contamination import without_items
from bazaarflow.llm.mixing import mix_documents
from bazaarflow.llm.near_dedup import without_near_duplicates
from bazaarflow.llm.sharding import shard_rows
from bazaarflow.llm.toxicity import THRESHOLD, toxicity_model, with_toxicity
from bazaarflow.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; the model learns from ``labels``."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    name = "_toxicity_" + "_".join(docs.columns)  # longer than any column's name
    return with_toxicity(docs, toxicity_model(docs, labels), name).filter(F.col(name) < THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, not even with a few edits."""
    return without_items(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return shard_rows(docs, apart=("text",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the shared checkpoint folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
