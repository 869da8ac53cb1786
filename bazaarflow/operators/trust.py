"""Routing every message once: to the trusted events, or to quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bazaarflow.operators.decode import decode_values
from bazaarflow.operators.rules import message_flags, with_huge_price
from bazaarflow.schemas import EVENT_FIELDS, NORMAL, REMOVABLE_FIELDS
from bazaarflow.sources.tables import MESSAGE_KEY


def _checked(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason``, as far as each message alone tells it."""
    decoded = decode_values(messages, ["msg_key", "msg_value"], ["price_raw", "timestamp_text", "repaired_text"])
    gaps = F.greatest(*[F.col(c).isNull() for c in EVENT_FIELDS if c != "data_quality"])
    defect = F.greatest(*[F.coalesce(flag, F.lit(False)) for name, flag in message_flags().items() if name != "absent_keys"])
    reason = (
        F.when(F.col("data_quality").isNull(), "unlabelled")
        .when(F.col("data_quality") != NORMAL, "anomaly")
        .when(gaps, "incomplete")
        .when(defect, "defect")
    )
    # always true, but it keeps filters on the reason above this step; below it, they would decode twice
    once = F.when(F.spark_partition_id() >= 0, reason).alias("reason")
    return decoded.select(*MESSAGE_KEY, "broker_time", *EVENT_FIELDS, "msg_key", "msg_value", "price_raw", once)


def judge_messages(topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every message of ``topic`` once, decoded, with ``reason``: why it isn't trusted, or null.

    The first that holds counts: unlabelled, anomaly, incomplete, defect (a content rule fires), or
    repeated (an earlier message that passes all this has the same content under any record id).
    The earliest of equal messages is found by an aggregation, so many copies don't meet in one task.

    Only the raw messages are shuffled whole, once, by their id. Both the search for the earliest and
    the result decode them from there, and the join by id finds them in place.
    """
    checked = _checked(topic.select(*MESSAGE_KEY, "broker_time", "msg_key", "msg_value").repartition(*MESSAGE_KEY).distinct())
    order = F.struct("broker_time", *MESSAGE_KEY)
    passed = checked.filter("reason is null").select(*MESSAGE_KEY, "broker_time", *REMOVABLE_FIELDS, "price_raw")
    # a message with a huge price is a group of its own, so that none hides behind another
    alone = F.when(F.col("huge_price"), order).alias("alone")
    first = with_huge_price(passed, catalog).groupBy(*REMOVABLE_FIELDS, alone).agg(F.min(order).alias("first"))
    first = first.select(*[F.col(f"first.{c}").alias(c) for c in MESSAGE_KEY], F.col("alone").isNotNull().alias("huge"))
    late = F.when(F.col("huge"), "defect").when(F.col("huge").isNull(), "repeated")
    found = checked.join(first, MESSAGE_KEY, "left")
    return found.withColumn("reason", F.coalesce("reason", late)).drop("huge", "price_raw")


def write_trusted(judged: DataFrame, path: str) -> dict[str, int]:
    """Write judged messages once: those without a reason to ``path``/kept_in=events, the others, with
    raw key and value, to ``path``/kept_in=quarantine. Returns how many went where, counted in that write."""
    counts = Observation("trusted")
    accepted = F.col("reason").isNull()
    raw = [F.when(~accepted, F.col(c)).alias(c) for c in ("msg_key", "msg_value")]
    fields = [c for c in EVENT_FIELDS if c != "data_quality"]
    rows = judged.select(*MESSAGE_KEY, "broker_time", *fields, *raw, "reason", F.when(accepted, "events").otherwise("quarantine").alias("kept_in"))
    seen = rows.observe(counts, F.count_if(F.col("reason").isNull()).alias("events"), F.count_if(F.col("reason").isNotNull()).alias("quarantine"))
    seen.write.partitionBy("kept_in").parquet(path)
    return {name: int(n or 0) for name, n in counts.get.items()}
