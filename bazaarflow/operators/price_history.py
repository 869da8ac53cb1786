"""A stored daily price history of every product on each marketplace, kept up by successive loads.

Each load adds its own lowest, highest and latest prices per day in one folder. The lowest of the
lowest and the latest of the latest are the same in any order, so loads may overlap, repeat or come
late: a late event corrects its day, and with it the earlier prices that later days look back on.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.sources.tables import MESSAGE_KEY

PRICE_KEY = ["date", "product_id", "marketplace"]
#: Days before a date that its earlier lowest price is taken from.
LOOK_BACK = 30
STORED = (
    "date date, product_id string, marketplace string, low_price int, high_price int, close struct<timestamp: timestamp, "
    "broker_time: timestamp, topic: string, kafka_partition: int, msg_offset: bigint, price_rub: int>"
)


def merge_prices(normal: DataFrame, store: str, load_id: str) -> None:
    """Store the daily prices of one load of decoded normal events; a repeated load id replaces its folder."""
    if not re.fullmatch(r"[A-Za-z0-9_\-]+", load_id):
        raise ValueError("load ids may hold letters, digits, '_' and '-' only")
    known = normal.dropna(subset=["timestamp", "product_id", "marketplace", "price_rub"])
    latest = F.max(F.struct("timestamp", "broker_time", *MESSAGE_KEY, "price_rub"))
    days = known.groupBy(F.to_date("timestamp").alias("date"), "product_id", "marketplace").agg(
        F.min("price_rub").alias("low_price"), F.max("price_rub").alias("high_price"), latest.alias("close")
    )
    days.write.mode("overwrite").parquet(os.path.join(store, f"load={load_id}"))


def price_history(spark: SparkSession, store: str) -> DataFrame:
    """The history over all loads, with the lowest price of the ``LOOK_BACK`` dates before each date."""
    days = spark.read.schema(STORED).parquet(store).groupBy(*PRICE_KEY).agg(
        F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price"), F.max("close")["price_rub"].alias("close_price")
    )
    before = Window.partitionBy("product_id", "marketplace").orderBy(F.unix_date("date")).rangeBetween(-LOOK_BACK, -1)
    return days.withColumn("prior_low", F.min("low_price").over(before))
