"""Reading the input tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
RECORD_KEY = ["export_file", "line_no"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of the data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(event_records: DataFrame) -> DataFrame:
    """event_records with rows loaded twice (same export_file and line_no) kept once.

    Copies are identical rows, so keeping any one of them is exact. The shuffle is keyed by
    (export_file, line_no), which is unique per record and so spreads evenly even when one
    file is very large.
    """
    return event_records.dropDuplicates(RECORD_KEY)


def arrival_loads(topic: DataFrame, period: str) -> Iterator[tuple[str, DataFrame]]:
    """The topic cut into loads by calendar ``period`` (``week`` or ``day``) of broker_time, in order.

    Each load is a plain range of broker_time, so its scan skips the row groups of all others.
    """
    start = F.date_trunc(period, "broker_time")
    end = start + F.expr(f"INTERVAL 1 {period}")
    spans = topic.select(start.alias("start"), end.alias("end")).distinct().orderBy("start").collect()
    for span in spans:
        load = topic.filter((F.col("broker_time") >= F.lit(span["start"])) & (F.col("broker_time") < F.lit(span["end"])))
        yield span["start"].strftime("%Y%m%d%H%M%S"), load
