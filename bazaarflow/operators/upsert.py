"""Minute statistics from successive loads, stored by load and added up by key when read.

A load is one folder, written once. Repeating a load, also after a write that was broken off,
replaces that folder, so every message counts once.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.operators.rollups import counted_normal, minute_window

GROUP_KEY = ["event_time", "category", "marketplace"]
MEASURES = ["transactions", "revenue", "priced"]

STORED = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("priced", T.LongType()),
    ]
)


def load_contribution(events: DataFrame) -> DataFrame:
    """Per-group sums of one load (distinct messages, decoded)."""
    return (
        counted_normal(events)
        .groupBy(minute_window().start.alias("event_time"), "category", "marketplace")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("price_rub").cast("long")).alias("revenue"),
            F.count("price_rub").alias("priced"),
        )
    )


def merge_load(spark: SparkSession, store: str, events: DataFrame, load_id: str) -> None:
    """Store one load's sums; a repeated load id replaces its earlier sums.

    ``events`` holds the load's distinct decoded messages.
    """
    if not re.fullmatch(r"[A-Za-z0-9_\-]+", load_id):
        raise ValueError("load ids may hold letters, digits, '_' and '-' only")
    load_contribution(events).write.mode("overwrite").parquet(os.path.join(store, f"load={load_id}"))


def _stored_loads(spark: SparkSession, store: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(store)


def stored_minute_stats(spark: SparkSession, store: str) -> DataFrame:
    """The minute statistics of all stored loads together."""
    merged = _stored_loads(spark, store).groupBy(*GROUP_KEY).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return merged.select(
        *GROUP_KEY,
        "transactions",
        F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
        F.when(F.col("priced") > 0, F.col("revenue") / F.col("priced")).alias("avg_price"),
    )
