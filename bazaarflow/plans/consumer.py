"""Batch jobs of the consumer side: decode the topic, split on the label and roll up.

Each job takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import conform as conform_ops
from bazaarflow.operators import rollups
from bazaarflow.operators.decode import DECODED_COLUMNS, decode_messages
from bazaarflow.operators.routing import anomaly_feed as anomaly_feed_op
from bazaarflow.operators.routing import branch_of
from bazaarflow.functions.text import is_valid_utf8
from bazaarflow.functions.text import scrub_invalid_utf8 as scrub_invalid_utf8_expr
from bazaarflow.schemas import EVENT_FIELDS
from bazaarflow.session import scratch_path, use_utc
from bazaarflow.sources.tables import MESSAGE_KEY, arrival_loads, read_table

ROLLUP_COLUMNS = ["timestamp", "category", "marketplace", "price_rub", "session_id", "data_quality"]


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "topic_messages")


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its twelve typed event fields and a well-formedness flag."""
    return decode_messages(topic(spark, data_dir), DECODED_COLUMNS).select(*MESSAGE_KEY, *DECODED_COLUMNS)


def route_by_label(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each message's branch: normal, anomaly or unlabelled. One write puts each branch into a folder
    of its own below ``target``."""
    decoded = decode_messages(topic(spark, data_dir), ["data_quality"])
    routed = decoded.select(*MESSAGE_KEY, "data_quality", branch_of(F.col("data_quality")).alias("branch"))
    path = target or scratch_path(spark, "branches")
    routed.write.mode("overwrite").partitionBy("branch").parquet(path)
    return spark.read.schema(routed.schema).parquet(path)


def minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute transactions, revenue and average price of normal events (batch, all windows)."""
    return rollups.minute_stats(decode_messages(topic(spark, data_dir), ROLLUP_COLUMNS))


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trends per category with exact distinct sessions."""
    return rollups.hourly_trends(decode_messages(topic(spark, data_dir), ROLLUP_COLUMNS), exact_sessions=True)


def hourly_trends_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trends per category with sketched distinct sessions (1% relative standard deviation)."""
    return rollups.hourly_trends(decode_messages(topic(spark, data_dir), ROLLUP_COLUMNS), exact_sessions=False)


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled anomalous message, unchanged."""
    decoded = decode_messages(
        topic(spark, data_dir), ["timestamp", "data_quality", "product_name", "price_rub", "category"]
    )
    return anomaly_feed_op(decoded, MESSAGE_KEY)


def minute_stats_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute statistics that also count the anomalies of each minute, category and marketplace."""
    return rollups.minute_stats_with_anomalies(decode_messages(topic(spark, data_dir), ROLLUP_COLUMNS))


def daily_unique_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per day and marketplace from merged hourly sketches."""
    return rollups.daily_unique_sessions(decode_messages(topic(spark, data_dir), ROLLUP_COLUMNS))


def anomaly_kind_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per arrival hour and label, with each label's share of the hour."""
    decoded = decode_messages(topic(spark, data_dir), ["broker_time", "data_quality"])
    return rollups.label_counts_by_arrival_hour(decoded)


def conform_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events made to fit a strict store."""
    decoded = decode_messages(topic(spark, data_dir), EVENT_FIELDS)
    return conform_ops.conform_events(decoded, skip=MESSAGE_KEY).select(*MESSAGE_KEY, *EVENT_FIELDS)


def scrub_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values with ill-formed UTF-8 bytes removed; valid values are untouched."""
    messages = topic(spark, data_dir).filter(F.col("msg_value").isNotNull()).select(*MESSAGE_KEY, "msg_value").distinct()
    clean = scrub_invalid_utf8_expr(F.col("msg_value"))
    return messages.select(*MESSAGE_KEY, clean.alias("clean_value"), (~is_valid_utf8(F.col("msg_value"))).alias("changed"))


def minute_stats_upsert(spark: SparkSession, data_dir: str, loads_per_run: str = "week") -> DataFrame:
    """Minute statistics merged into a stored table one load of the topic at a time.

    The topic is cut into loads by calendar ``week`` (or ``day``) of broker_time; the first load
    is merged twice to show that a repeated load leaves the table unchanged.
    """
    from bazaarflow.operators import upsert
    loads = list(arrival_loads(topic(spark, data_dir), loads_per_run))
    store = scratch_path(spark, "minute-stats-upsert")
    for load_id, load in loads[:1] + loads:
        upsert.merge_load(spark, store, decode_messages(load, ROLLUP_COLUMNS), load_id)
    return upsert.stored_minute_stats(spark, store)


def land_decoded_topic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decode the topic once and land it as typed Parquet, partitioned by UTC arrival date.

    Repeated analysis then reads compact typed columns with column and partition pruning instead
    of re-parsing every payload; the operators in ``bazaarflow.operators`` take the landed table
    directly (for example ``rollups.minute_stats(spark.read.parquet(target))``). Rows are range
    partitioned and sorted by (date, partition, offset) so readers can skip row groups by min/max.
    """
    decoded = decode_messages(topic(spark, data_dir), [*DECODED_COLUMNS, "msg_key"])
    out = target or scratch_path(spark, "decoded-topic")
    landed = decoded.withColumn("arrival_date", F.to_date("broker_time"))
    # range partitioning keeps tasks balanced even when one day holds most of the traffic
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        landed.repartitionByRange(n, "arrival_date", "kafka_partition", "msg_offset")
        .sortWithinPartitions("arrival_date", "kafka_partition", "msg_offset")
        .write.mode("overwrite")
        .partitionBy("arrival_date")
        .parquet(out)
    )
    return spark.read.parquet(out)
