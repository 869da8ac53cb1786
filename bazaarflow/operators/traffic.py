"""Arrival of normal events: how late they come, and how many against the usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Percentile summaries hold ranks to one part in so many.
RANK_PARTS = 10_000
#: Days before an hour that make up its usual level.
BASELINE_DAYS = 7


def arrival_delays(normal: DataFrame) -> DataFrame:
    """Percentiles of broker time minus event time, in seconds, per UTC hour of arrival.

    Each task summarises its delays per hour; only these summaries are shuffled and merged, so an
    hour with most of the traffic isn't gathered anywhere. The greatest delay is exact.
    """
    delay = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / 1e6
    known = normal.filter(F.col("timestamp").isNotNull()).select(F.date_trunc("hour", "broker_time").alias("hour"), delay.alias("delay"))
    found = known.groupBy("hour").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], RANK_PARTS).alias("p"),
        F.max("delay").alias("max_delay"),
    )
    points = [F.col("p")[i].alias(name) for i, name in enumerate(("p50_delay", "p90_delay", "p99_delay"))]
    return found.select("hour", "messages", *points, "max_delay")


def traffic_baseline(normal: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Messages per marketplace and UTC hour of arrival, with the mean of the same hour of day on the
    ``days`` days before and the ratio to it.

    Every marketplace gets a row for every hour from the first to the last arrival; hours without
    messages count as 0. After the first count, rows are hours, so no window follows the traffic.
    """
    counts = normal.groupBy(F.date_trunc("hour", "broker_time").alias("hour"), "marketplace").agg(F.count("*").alias("messages"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    names = counts.select("marketplace").distinct().withColumn("all", F.lit(1))
    calendar = names.join(F.broadcast(span.withColumn("all", F.lit(1))), "all").select(  # one row of span
        "marketplace", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    hours = calendar.withColumn("messages", F.lit(0).cast("bigint")).unionByName(counts.select("marketplace", "hour", "messages"))
    filled = hours.groupBy("marketplace", "hour").agg(F.sum("messages").alias("messages"))
    before = Window.partitionBy("marketplace", F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    found = filled.withColumn("expected", F.avg("messages").over(before))
    return found.select("hour", "marketplace", "messages", "expected", F.try_divide("messages", "expected").alias("ratio"))
