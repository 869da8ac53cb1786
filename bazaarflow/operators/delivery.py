"""Producer delivery accounting: send logs, receipts, the ground-truth log and the topic.

All joins here are keyed by event counter or by (partition, offset), which are close to
unique, so shuffles stay balanced; per-key aggregation happens before each join so every join
side holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"

# Canonical record id of a counter: 'rec_' and the counter zero-padded to at least 8 digits.
RECORD_ID_FORMAT = "rec_%08d"


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def delivery_stats(send_attempts: DataFrame) -> DataFrame:
    """One row: records tried, delivered and failed, attempts, time span and delivery rates.

    Per-counter partial results are combined in a second, tiny aggregation; no join.
    """
    per_counter = send_attempts.groupBy("counter").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.bool_or(F.col("outcome") == F.lit(DELIVERED)).alias("ok"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    totals = per_counter.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("ok")).alias("delivered_records"),
        F.sum("n_attempts").alias("attempts"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    )
    elapsed = _seconds_between(F.col("first_sent"), F.col("last_sent"))
    return totals.select(
        F.col("records").cast("long").alias("records"),
        F.col("delivered_records").cast("long").alias("delivered_records"),
        (F.col("records") - F.col("delivered_records")).cast("long").alias("failed_records"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "first_sent",
        "last_sent",
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed != 0, F.col("delivered_records") / elapsed).alias("records_per_second"),
        (F.col("delivered_records") / F.greatest(elapsed / F.lit(60.0), F.lit(1.0))).alias("records_per_minute"),
    )


def send_failures_by_hour(send_attempts: DataFrame) -> DataFrame:
    """Failed and timed-out attempts per UTC hour, outcome and error text."""
    return (
        send_attempts.filter(~F.col("outcome").eqNullSafe(F.lit(DELIVERED)))
        .groupBy(F.date_trunc("hour", F.col("sent_at")).alias("hour"), "outcome", "error")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("counter").alias("counters"))
    )


def delivered_counters(send_attempts: DataFrame) -> DataFrame:
    """Distinct counters with at least one delivered attempt."""
    return send_attempts.filter(F.col("outcome") == F.lit(DELIVERED)).select("counter").distinct()


def log_topic_reconciliation(anomaly_log: DataFrame, send_attempts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per logged anomaly type: distinct counters logged, delivered, and topic messages with that label.

    ``labels`` holds one row per distinct topic message with its decoded ``data_quality``.
    """
    logged = anomaly_log.select("type", "counter").distinct()
    delivered = delivered_counters(send_attempts).withColumn("_delivered", F.lit(True))
    per_type = (
        logged.join(delivered, "counter", "left")
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("logged_counters"),
            F.count_if(F.col("_delivered")).alias("delivered_counters"),
        )
    )
    label_counts = (
        labels.filter(F.col("data_quality").isNotNull())
        .groupBy(F.col("data_quality").alias("type"))
        .agg(F.count(F.lit(1)).alias("labelled_messages"))
    )
    # both sides hold one row per type; the join is on a handful of keys
    return per_type.join(label_counts, "type", "left").select(
        "type",
        F.col("logged_counters").cast("long").alias("logged_counters"),
        F.col("delivered_counters").cast("long").alias("delivered_counters"),
        F.coalesce(F.col("labelled_messages"), F.lit(0)).cast("long").alias("labelled_messages"),
    )


def receipt_topic_match(send_attempts: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Receipts without a landed message and landed messages without a receipt, by (partition, offset)."""
    receipts = send_attempts.filter(
        (F.col("outcome") == F.lit(DELIVERED))
        & F.col("kafka_partition").isNotNull()
        & F.col("msg_offset").isNotNull()
    ).select("kafka_partition", "msg_offset", "counter", F.lit(True).alias("_r"))
    landed = topic_messages.select("kafka_partition", "msg_offset").distinct().withColumn("_m", F.lit(True))
    joined = receipts.join(landed, ["kafka_partition", "msg_offset"], "full_outer")
    return joined.filter(F.col("_r").isNull() | F.col("_m").isNull()).select(
        "kafka_partition",
        "msg_offset",
        F.when(F.col("_m").isNull(), F.lit("receipt_only")).otherwise(F.lit("message_only")).alias("side"),
        F.when(F.col("_m").isNull(), F.col("counter")).cast("long").alias("counter"),
    )


def partition_key_skew(messages: DataFrame) -> DataFrame:
    """Spread of messages and routing keys over topic partitions, with each partition's hottest key.

    ``messages`` holds one row per distinct message with ``topic``, ``kafka_partition`` and
    ``msg_key``. Counting per key first is map-side combined, so a key holding a third of all
    messages costs one partial row per task.
    """
    per_key = messages.groupBy("topic", "kafka_partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("msg_key").isNotNull()
    # smallest (-count, key) is the most frequent key, ties going to the smallest bytes
    top = F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg_n"), F.col("msg_key").alias("key"))))
    per_partition = per_key.groupBy("topic", "kafka_partition").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(~keyed, F.col("n")).otherwise(F.lit(0))).alias("null_key_messages"),
        F.count_if(keyed).alias("distinct_keys"),
        top.alias("top"),
    )
    return per_partition.select(
        "topic",
        "kafka_partition",
        F.col("messages").cast("long").alias("messages"),
        F.col("null_key_messages").cast("long").alias("null_key_messages"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg_n") / F.col("messages")).alias("top_key_share"),
    )


def counter_of_record_id(record_id: Column) -> Column:
    """The counter a canonical record id names ('rec_' + at least 8 digits, zero-padded); else null."""
    digits = F.regexp_extract(record_id, "^rec_([0-9]{8,18})$", 1)
    counter = F.when(digits != F.lit(""), digits.cast("long"))
    return F.when(F.format_string(RECORD_ID_FORMAT, counter) == record_id, counter)


def undelivered_counters(send_attempts: DataFrame, anomaly_log: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Counters logged or tried whose record never shows up in the topic, with what explains each.

    ``record_ids`` holds the decoded ``record_id`` of topic messages.
    """
    tried = send_attempts.groupBy("counter").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("outcome") == F.lit(DELIVERED)).alias("delivered"),
        F.min(F.struct("attempt_no", "sent_at", "attempt_id", "payload_type")).alias("_first"),
    )
    logged = anomaly_log.groupBy("counter").agg(F.min("type").alias("logged_type"))
    seen = record_ids.select(counter_of_record_id(F.col("record_id")).alias("counter")).filter(
        F.col("counter").isNotNull()
    ).distinct()
    universe = tried.join(logged, "counter", "full_outer")
    return universe.join(seen, "counter", "left_anti").select(
        "counter",
        "logged_type",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered"),
        F.col("_first.payload_type").alias("payload_type"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Events that landed more than once at different offsets (same key and value bytes).

    ``messages`` holds distinct messages with ``msg_key``, ``msg_value``, ``broker_time`` and the
    decoded ``record_id``. Grouping on the bytes is a hash aggregate; null keys group together.
    """
    return (
        messages.filter(F.col("record_id").isNotNull())
        .groupBy("msg_key", "msg_value", "record_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .filter(F.col("copies") >= 2)
        .select("msg_key", "msg_value", "record_id", "copies", "first_broker_time", "last_broker_time")
    )


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """The topic with each group of identical (key, value) messages cut to its earliest message.

    Messages without a decoded ``record_id`` are events of their own, however alike their bytes.
    """
    order = F.struct("broker_time", "topic", "kafka_partition", "msg_offset")
    own = F.when(F.col("record_id").isNull(), F.struct("topic", "kafka_partition", "msg_offset")).alias("_own")
    first = messages.groupBy("msg_key", "msg_value", own).agg(F.min(order).alias("_first"))
    return first.select(
        F.col("_first.topic").alias("topic"),
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.msg_offset").alias("msg_offset"),
        F.col("_first.broker_time").alias("broker_time"),
        "msg_key",
        "msg_value",
    )
