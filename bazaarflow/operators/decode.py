"""Decoding topic messages into typed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.text import scrub_invalid_utf8
from bazaarflow.functions.wire import RAW_EXTRAS, decoded_struct, event_columns, is_json_object, raw_extra_columns
from bazaarflow.schemas import EVENT_FIELDS
from bazaarflow.sources.tables import MESSAGE_KEY

DECODED_COLUMNS = ["broker_time", *EVENT_FIELDS, "well_formed"]


def decode_values(topic: DataFrame, passthrough: Sequence[str] = (), extras: Sequence[str] = ()) -> DataFrame:
    """Decode each row's ``msg_value`` into the twelve event fields plus ``well_formed``.

    A narrow, row-local operator: it runs inside whole-stage code generation next to the scan
    and works on batch and streaming frames alike. ``passthrough`` lists input columns to keep;
    ``extras`` asks for raw values (``price_raw``, ``stock_raw``, ``timestamp_text``) and
    ``repaired_text`` (the value after UTF-8 repair).
    """
    keep = [c for c in dict.fromkeys([*MESSAGE_KEY, "broker_time", *passthrough]) if c in topic.columns]
    repaired = topic.select(*keep, scrub_invalid_utf8(F.col("msg_value")).cast("string").alias("_text"))
    checked = repaired.select(*keep, "_text", is_json_object(F.col("_text")).alias("well_formed"))
    # The partition-id test is always true. Being non-deterministic, it stops the optimizer from
    # inlining the parse into filters pushed below this projection, which would decode every
    # message twice (once to filter, once to project).
    barrier = F.spark_partition_id() >= 0
    parsed = checked.select(
        *keep,
        "_text",
        "well_formed",
        decoded_struct(F.col("_text"), F.col("well_formed") & barrier).alias("_event"),
    )
    raw = [e for e in extras if e in RAW_EXTRAS]
    text_out = [F.col("_text").alias("repaired_text")] if "repaired_text" in extras else []
    return parsed.select(
        *keep, *event_columns("_event"), *raw_extra_columns(raw), *text_out, "well_formed"
    )


def spread_messages(topic: DataFrame) -> DataFrame:
    """Spread an under-split input over all cores before the costly decode.

    When the scan yields fewer partitions than the cluster has cores (a few large unsplittable
    files), messages are hash-partitioned by their id; the de-duplication that follows then
    finds its rows already clustered and adds no second shuffle. A well-split input is left
    alone, so only the small decoded columns are ever shuffled.
    """
    cores = topic.sparkSession.sparkContext.defaultParallelism
    if topic.rdd.getNumPartitions() < cores:
        return topic.repartition(cores, *[F.col(c) for c in MESSAGE_KEY])
    return topic


def decode_messages(topic: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct messages of the topic, decoded.

    A message is (topic, kafka_partition, msg_offset); exact row copies count once, while
    redeliveries at other offsets stay separate messages. Decoding happens before the
    de-duplicating shuffle and only the requested ``columns`` (default: all decoded columns)
    travel through it. Copies are identical rows and decoding is deterministic, so a plain
    ``distinct`` over (message id, decoded columns) is exact; it runs as a hash aggregate with
    map-side combining and no sort, and its shuffle hashes the unique message id among other
    columns, so hot products or marketplaces cannot skew it.
    """
    wanted = list(columns) if columns is not None else DECODED_COLUMNS
    raw = [c for c in wanted if c in ("msg_key", "msg_value")]
    extras = [c for c in wanted if c in RAW_EXTRAS or c == "repaired_text"]
    decoded = decode_values(spread_messages(topic), passthrough=raw, extras=extras)
    return decoded.select(*MESSAGE_KEY, *[c for c in wanted if c not in MESSAGE_KEY]).distinct()
