"""Sales and sessions of normal events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.joins import broadcast_if_small


def daily_revenue(normal: DataFrame) -> DataFrame:
    """Transactions, revenue and average price per UTC date, marketplace and region.

    Messages without a price are transactions; revenue and average are null where none has one.
    """
    known = normal.filter(F.col("timestamp").isNotNull())
    return known.groupBy(F.to_date("timestamp").alias("date"), "marketplace", "user_region").agg(
        F.count("*").alias("transactions"), F.sum("price_rub").alias("revenue"), F.avg("price_rub").alias("avg_price")
    )


def session_activity(normal: DataFrame) -> DataFrame:
    """Events, distinct products, revenue and length in event time of each session.

    Events are first summed up per session and product, so a session that holds much of the traffic
    is counted by many tasks before its products meet.
    """
    known = normal.filter(F.col("session_id").isNotNull())
    parts = known.groupBy("session_id", "product_id").agg(
        F.count("*").alias("events"),
        F.sum("price_rub").alias("revenue"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    return (
        parts.groupBy("session_id")
        .agg(
            F.sum("events").alias("events"),
            F.count("product_id").alias("distinct_products"),
            F.sum("revenue").alias("revenue"),
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
        )
        .withColumn("length_seconds", (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6)
    )


def weekly_bestsellers(normal: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """Each category's ``top`` products by weekly revenue, with their rank of the week before.

    Weeks start on Monday, UTC. Equal revenues share a rank, so ties can add rows. Ranks are taken over
    sums, one row for each product, category and week.
    """
    known = normal.dropna(subset=["timestamp", "category", "product_id", "price_rub"])
    sums = known.groupBy(F.to_date(F.date_trunc("week", "timestamp")).alias("week"), "category", "product_id").agg(
        F.count("*").alias("transactions"), F.sum("price_rub").alias("revenue")
    )
    ranked = sums.withColumn("rank", F.rank().over(Window.partitionBy("week", "category").orderBy(F.desc("revenue"))))
    before = Window.partitionBy("category", "product_id").orderBy("week")
    last_week = F.lag("week").over(before) == F.date_sub("week", 7)
    best = ranked.withColumn("previous_rank", F.when(last_week, F.lag("rank").over(before))).filter(F.col("rank") <= top)
    names = broadcast_if_small(catalog.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    return best.join(names, "product_id", "left").select(
        "week", "category", "rank", "product_id", "product_name", "transactions", "revenue", "previous_rank"
    )
