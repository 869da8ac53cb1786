"""Stores: replay-safe JDBC micro-batches and the minute-statistics merge."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import upsert
from bazaarflow.operators.decode import decode_messages
from bazaarflow.plans import consumer
from tests.plain_model import normalise

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_merged_loads_equal_one_batch_computation(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/sf0.01"
    topic = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    cuts = [dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 20)]
    loads = [
        topic.filter(F.col("broker_time") < F.lit(cuts[0])),
        topic.filter((F.col("broker_time") >= F.lit(cuts[0])) & (F.col("broker_time") < F.lit(cuts[1]))),
        topic.filter(F.col("broker_time") >= F.lit(cuts[1])),
    ]
    store = f"{tmp_dir}/store"
    for i in [2, 0, 1, 0]:
        upsert.merge_load(spark, store, decode_messages(loads[i], consumer.ROLLUP_COLUMNS), f"load{i}")
    merged = [tuple(r) for r in upsert.stored_minute_stats(spark, store).collect()]
    once = [tuple(r) for r in consumer.minute_stats(spark, data_dir).collect()]
    assert normalise(merged) == normalise(once)


def test_a_load_broken_off_counts_once_after_its_retry(spark, data_root, tmp_dir, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    events = decode_messages(spark.read.parquet(f"{data_dir}/topic_messages.parquet"), consumer.ROLLUP_COLUMNS)
    store = f"{tmp_dir}/broken-off"
    assert upsert.stored_minute_stats(spark, store).count() == 0
    fails = F.udf(lambda n: 1 // 0, "long")
    whole = upsert.load_contribution
    with monkeypatch.context() as broken:
        broken.setattr(upsert, "load_contribution", lambda e: whole(e).withColumn("priced", fails("priced")))
        with pytest.raises(Exception, match="division|ZeroDivision"):
            upsert.merge_load(spark, store, events, "a")
    upsert.merge_load(spark, store, events, "a")
    merged = [tuple(r) for r in upsert.stored_minute_stats(spark, store).collect()]
    assert normalise(merged) == normalise([tuple(r) for r in consumer.minute_stats(spark, data_dir).collect()])
