"""Session settings every job relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All event times, windows, dates and hours are UTC; of a JSON object's repeated keys the last counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and written intermediate tables go below it, so a lost
    executor never takes state with it. When the session names no checkpoint folder, a folder
    under the session's warehouse is used (and set as the checkpoint folder), never a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # the warehouse is where the session keeps managed tables, shared storage by design
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse, "_bazaarflow_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    Used where one costly intermediate result feeds several branches of a plan: the branches
    read the written table instead of recomputing it, and the lineage is cut in shared storage
    (so a lost executor does not force the whole upstream to rerun).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
