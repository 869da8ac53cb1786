"""An unbounded stream of generated events for load tests of streaming consumers.

The counter carries on across micro-batches: the rate-micro-batch source hands out a fixed
number of consecutive values per batch, and every event is a pure function of its counter, so
a restarted or replayed batch produces exactly the same events.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import generate
from bazaarflow.sources import result_tables


def event_stream(
    spark: SparkSession,
    catalog: DataFrame,
    rows_per_batch: int,
    start: dt.datetime,
    rate_per_second: float,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Clean events with seq = source value + 1, ``rows_per_batch`` per micro-batch."""
    src = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", int(rows_per_batch))
        .option("numPartitions", int(partitions or spark.sparkContext.defaultParallelism))
        .load()
    )
    seq = src.select((F.col("value") + 1).alias("seq"))
    return generate.clean_events(spark, catalog, 0, start, rate_per_second, seed, seq=seq).select(
        *generate.CLEAN_COLUMNS
    )


def run_batches(stream: DataFrame, path: str, checkpoint: str, batches: int, poll_seconds: float = 0.2) -> None:
    """Write the first ``batches`` micro-batches to ``path`` (one partition per batch) and stop."""
    done = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id < batches:
            result_tables.append_batch(batch, path, batch_id)
        done.append(batch_id)

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
    try:
        while not done or max(done) < batches - 1:
            if q.exception() is not None:
                raise q.exception()
            time.sleep(poll_seconds)
    finally:
        q.stop()


def read_batches(spark: SparkSession, path: str, batches: int) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("batch_id") < batches).drop("writer", "batch_id")


def default_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "events"), os.path.join(root, "checkpoint")
