"""Splitting decoded messages on the producer's label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.schemas import NORMAL


def is_normal(label: Column) -> Column:
    """Labelled exactly 'normal'."""
    return label == F.lit(NORMAL)


def is_anomaly(label: Column) -> Column:
    """Labelled, and not exactly 'normal' ('Normal' and ' normal' are anomalies)."""
    return label.isNotNull() & (label != F.lit(NORMAL))


def branch_of(label: Column) -> Column:
    """'normal', 'anomaly' or 'unlabelled' (null label): every message is in exactly one."""
    return (
        F.when(label.isNull(), F.lit("unlabelled"))
        .when(label == F.lit(NORMAL), F.lit("normal"))
        .otherwise(F.lit("anomaly"))
    )


def normal_branch(decoded: DataFrame, label: str = "data_quality") -> DataFrame:
    return decoded.filter(is_normal(F.col(label)))


def anomaly_branch(decoded: DataFrame, label: str = "data_quality") -> DataFrame:
    return decoded.filter(is_anomaly(F.col(label)))


def anomaly_feed(decoded: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """Every labelled anomalous message: time, kind, product name, price and category, as decoded."""
    keys = key_columns or []
    return anomaly_branch(decoded).select(
        *keys,
        F.col("timestamp"),
        F.col("data_quality").alias("anomaly_type"),
        F.col("product_name"),
        F.col("price_rub").alias("price"),
        F.col("category"),
    )
