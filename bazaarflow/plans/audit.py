"""Batch jobs that audit delivery and content: what was sent, what landed, and what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import conform as conform_ops
from bazaarflow.operators import delivery, rules
from bazaarflow.operators.decode import decode_messages, decode_values, spread_messages
from bazaarflow.operators.routing import anomaly_feed as anomaly_feed_op
from bazaarflow.operators.routing import normal_branch
from bazaarflow.session import materialize, scratch_path, use_utc
from bazaarflow.sources import files
from bazaarflow.sources.tables import MESSAGE_KEY, read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer delivery totals and throughput."""
    (attempts,) = _tables(spark, data_dir, "send_attempts")
    return delivery.delivery_stats(attempts)


def send_failures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and timed-out send attempts per hour, outcome and error."""
    (attempts,) = _tables(spark, data_dir, "send_attempts")
    return delivery.send_failures_by_hour(attempts)


def log_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth log against deliveries and topic labels, per anomaly type."""
    log, attempts, topic = _tables(spark, data_dir, "anomaly_log", "send_attempts", "topic_messages")
    labels = decode_messages(topic, ["data_quality"])
    return delivery.log_topic_reconciliation(log, attempts, labels)


def receipt_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery receipts and landed messages that lack a counterpart."""
    attempts, topic = _tables(spark, data_dir, "send_attempts", "topic_messages")
    return delivery.receipt_topic_match(attempts, topic)


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message and key spread per topic partition, with the hottest key."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    messages = topic.select(*MESSAGE_KEY, "msg_key").distinct()
    return delivery.partition_key_skew(messages)


def undelivered_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters logged or tried whose record never shows up in the topic."""
    attempts, log, topic = _tables(spark, data_dir, "send_attempts", "anomaly_log", "topic_messages")
    ids = decode_messages(topic, ["record_id"])
    return delivery.undelivered_counters(attempts, log, ids)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that landed more than once at different offsets."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    messages = decode_messages(topic, ["broker_time", "msg_key", "msg_value", "record_id"])
    return delivery.redelivered_messages(messages)


def deduplicated_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic with redelivered copies removed, keeping each event's earliest message."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    messages = decode_messages(topic, ["broker_time", "msg_key", "msg_value", "record_id"])
    return delivery.drop_redeliveries(messages)


def rule_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per content rule for every message."""
    topic, catalog = _tables(spark, data_dir, "topic_messages", "product_catalog")
    decoded = decode_messages(topic, rules.RULE_INPUT_COLUMNS)
    return rules.rule_flags(decoded, catalog, MESSAGE_KEY).drop("data_quality")


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer label against the first content rule that holds."""
    topic, catalog = _tables(spark, data_dir, "topic_messages", "product_catalog")
    decoded = decode_messages(topic, rules.RULE_INPUT_COLUMNS)
    return rules.label_rule_agreement(rules.rule_flags(decoded, catalog, MESSAGE_KEY))


def catalog_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal events outside the catalog's product, price or stock ranges."""
    topic, catalog = _tables(spark, data_dir, "topic_messages", "product_catalog")
    decoded = decode_messages(topic, ["product_id", "price_rub", "stock", "data_quality"])
    return rules.catalog_range_violations(normal_branch(decoded), catalog, MESSAGE_KEY)


def kind_rates_within_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed anomaly-kind shares against the default profile, within binomial bounds."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    return rules.kind_rates_within_bounds(decode_messages(topic, ["data_quality"]))


def unlabelled_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in neither branch, raw, with the reason they lack a label."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    decoded = decode_messages(topic, ["broker_time", "msg_key", "msg_value", "data_quality", "well_formed"])
    quarantined = rules.unlabelled_quarantine(decoded, MESSAGE_KEY)
    target = scratch_path(spark, "quarantine")
    files.write_parquet(quarantined, target)
    return spark.read.parquet(target)


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose content copies an earlier normal event under another id."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    decoded = decode_messages(topic, ["broker_time", "record_id", "data_quality", *rules.CONTENT_FIELDS])
    # the decoded messages feed three branches; they are decoded once and read back
    decoded = materialize(decoded.filter(F.col("record_id").isNotNull()), "content-duplicates-input")
    return rules.content_duplicates(decoded, MESSAGE_KEY)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal events a 5-minute watermark would drop, with how late each was."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    decoded = decode_messages(topic, ["broker_time", "timestamp", "data_quality"])
    counted = normal_branch(decoded).filter(F.col("timestamp").isNotNull()).select(
        *MESSAGE_KEY, "broker_time", "timestamp"
    )
    # range partitioning samples its input and the carry reads it twice: decode once, read back
    counted = materialize(counted, "late-arrival-input")
    return rules.late_arrivals(counted, MESSAGE_KEY, delay_seconds=300)


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly-feed rows checked against a strict target: accepted, or the null columns."""
    (topic,) = _tables(spark, data_dir, "topic_messages")
    decoded = decode_messages(topic, ["timestamp", "data_quality", "product_name", "price_rub", "category"])
    feed = anomaly_feed_op(decoded, MESSAGE_KEY)
    root = scratch_path(spark, "strict-anomalies")
    checked = write_checked(spark, feed, ["timestamp", "anomaly_type", "product_name", "price", "category"], root)
    return checked.select(*MESSAGE_KEY, "accepted", "reason")


def write_checked(spark: SparkSession, rows: DataFrame, required: list[str], root: str) -> DataFrame:
    """Check rows against a target with no nullable ``required`` column; write the accepted rows
    to ``root/target`` and the rejected ones, with their reason, to ``root/rejects``.

    The check is per row, so one bad row never blocks the good rows of its batch. The checked
    rows are written once and both tables are filtered from that copy.
    """
    checked = conform_ops.check_not_null(rows, required)
    files.write_parquet(checked, f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    files.write_parquet(stored.filter("accepted").drop("accepted", "reason"), f"{root}/target")
    files.write_parquet(stored.filter("NOT accepted").drop("accepted"), f"{root}/rejects")
    return stored


def train_anomaly_classifier(spark: SparkSession, data_dir: str, seed: int = 42):
    """(model, predictions, held-out metrics, model path) of the label-checking classifier.

    Messages whose offset is divisible by 5 are held out; the rest with a known label train.
    """
    import json
    import logging

    from bazaarflow.operators import classifier
    from bazaarflow.session import scratch_path

    topic, catalog = _tables(spark, data_dir, "topic_messages", "product_catalog")
    decoded = decode_values(spread_messages(topic), ["msg_value"], ["price_raw", "timestamp_text", "repaired_text"])
    # only the keys, the label and the numeric features are kept while training passes over them
    features = classifier.content_features(decoded, catalog, [*MESSAGE_KEY, "data_quality"]).persist()
    held_out = F.pmod(F.col("msg_offset"), F.lit(5)) == 0
    root = scratch_path(spark, "anomaly-classifier")
    try:
        model = classifier.train(features.filter(~held_out), seed=seed)
        classifier.predict(model, features, [*MESSAGE_KEY, "data_quality"]).write.mode("overwrite").parquet(
            f"{root}/predictions"
        )
    finally:
        features.unpersist()
    scored = spark.read.parquet(f"{root}/predictions")
    metrics = classifier.evaluate(scored.filter(held_out))
    model.write().overwrite().save(f"{root}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        f"{root}/metrics"
    )
    logging.getLogger(__name__).info("anomaly classifier held-out metrics: %s", metrics)
    return model, scored, metrics, f"{root}/model"


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted anomaly kind of every message from its contents, learned from the labels."""
    _model, scored, _metrics, _path = train_anomaly_classifier(spark, data_dir)
    return scored
