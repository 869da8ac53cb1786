"""The latest offer of every product on each marketplace, kept by a stream.

A micro-batch adds its own latest event of each pair to the stored table; a reader takes the latest
of these. The latest of latest ones doesn't depend on how events were split into batches or in which
order they came, and a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.operators.decode import decode_values
from bazaarflow.operators.routing import is_normal
from bazaarflow.sources.result_tables import append_batch
from bazaarflow.sources.tables import MESSAGE_KEY

OFFER_KEY = ["product_id", "marketplace"]
ORDER = ["timestamp", "broker_time", *MESSAGE_KEY]
CONTENT = ["product_name", "category", "price_rub", "stock", "seller_rating"]
STORED = (
    "product_id string, marketplace string, timestamp timestamp, broker_time timestamp, topic string, kafka_partition int, "
    "msg_offset bigint, product_name string, category string, price_rub int, stock int, seller_rating double"
)


def latest_offers(events: DataFrame) -> DataFrame:
    """The latest event of each product and marketplace, whole, nulls included."""
    latest = events.groupBy(*OFFER_KEY).agg(F.max(F.struct(*ORDER, *CONTENT)).alias("latest"))
    return latest.select(*OFFER_KEY, "latest.*")


def offer_events(topic: DataFrame) -> DataFrame:
    """Decoded normal events that say what was offered where and when."""
    decoded = decode_values(topic)
    return decoded.filter(is_normal(F.col("data_quality"))).dropna(subset=["timestamp", *OFFER_KEY]).select(*OFFER_KEY, *ORDER, *CONTENT)


def keep_offers(topic: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the table at ``path``; without ``trigger`` it ends with the input."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_offers(batch), path, batch_id, OFFER_KEY)

    writer = offer_events(topic).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """The table's present contents, one row for each product and marketplace."""
    found = latest_offers(spark.read.schema(STORED).parquet(path))
    return found.select("product_id", "marketplace", *CONTENT, F.col("timestamp").alias("updated_at"))


def compact_offers(spark: SparkSession, path: str, target: str) -> None:
    """Write one row for each pair to a new table, which streams can go on with."""
    append_batch(latest_offers(spark.read.schema(STORED).parquet(path)), target, 0, OFFER_KEY)
