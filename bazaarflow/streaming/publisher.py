"""An endless stream of generated events, published as keyed wire frames with their ground-truth log.

Everything about an event follows from its counter, its kind included. So a duplicate finds the event
it copies by drawing the kinds of earlier counters again, even those of other micro-batches, and makes
that event anew: no state, no window, and the same rows for any batch size and after any restart.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions.draws import uniform
from bazaarflow.operators import generate, inject, publish
from bazaarflow.operators.profiles import kind_from_thresholds
from bazaarflow.schemas import EVENT_FIELDS, GAP_EVERY, NORMAL
from bazaarflow.sources.result_tables import append_batch

#: Earlier counters searched for a normal event: first a few, then many. With the least share of normal
#: events allowed, a longer row of others has a probability below 1e-17.
LOOK_BACK = (32, 4096)
LEAST_NORMAL = 0.01
GAP = "data_gap"


def _drawn(counter: Column, seed: int, thresholds: list[tuple[str, float]]) -> Column:
    return F.when(F.pmod(counter, F.lit(GAP_EVERY)) == 0, GAP).otherwise(kind_from_thresholds(uniform(seed, "kind", counter), thresholds))


def _source(counter: Column, seed: int, thresholds: list[tuple[str, float]]) -> Column:
    """The latest earlier counter with a normal event; null if there is none.

    The first counter drawn as normal or duplicate has nothing to copy, so it is normal either way.
    """

    def earlier(count: int, kinds: tuple[str, ...]) -> Column:
        places = F.sequence(counter - 1, F.greatest(counter - count, F.lit(1)), F.lit(-1))
        return F.filter(places, lambda at: _drawn(at, seed, thresholds).isin(*kinds))

    near, far = LOOK_BACK
    found = F.coalesce(F.get(earlier(near, (NORMAL,)), 0), F.get(earlier(far, (NORMAL,)), 0), F.try_element_at(earlier(far, ("duplicate",)), F.lit(-1)))
    return F.when(counter > 1, found)


def published_events(
    spark: SparkSession,
    counters: DataFrame,
    catalog: DataFrame,
    start: dt.datetime,
    rate_per_second: float,
    seed: int = 42,
    thresholds: list[tuple[str, float]] | None = None,
) -> DataFrame:
    """(counter, kind, key, value, record_id, timestamp) for each row of ``counters`` (counter), batch or stream.

    A gap has neither key nor value. ``thresholds``: (kind, upper bound) of the draw; at least one
    event in a hundred must be normal. timestamp is the producer's clock.
    """
    thresholds = thresholds or generate.default_thresholds()
    bounds = [0.0, *[bound for _, bound in thresholds]]
    normal = 1 - bounds[-1] + sum(b - a for a, b, (kind, _) in zip(bounds, bounds[1:], thresholds) if kind == NORMAL)
    if normal < LEAST_NORMAL:
        raise ValueError("too few normal events to copy duplicates from")
    drawn = counters.select("counter", _drawn(F.col("counter"), seed, thresholds).alias("drawn"))
    drawn = drawn.withColumn("source", F.when(F.col("drawn") == "duplicate", _source(F.col("counter"), seed, thresholds)))
    alone = (F.col("drawn") == "duplicate") & F.col("source").isNull()
    rows = drawn.select(
        "counter", F.when(alone, NORMAL).otherwise(F.col("drawn")).alias("_kind"), F.coalesce("source", "counter").alias("seq")
    )
    clean = generate.clean_events(spark, catalog, 0, start, rate_per_second, seed, seq=rows, passthrough=["counter", "_kind"])
    events = generate.wire_fields(clean, ["counter", "_kind"])
    corruptions = [factory(seed, ["seq"]) for name, factory in generate.default_registry().items() if name != "duplicate"]
    dirty = inject.apply_many(events, F.col("_kind"), corruptions)
    copied = F.col("_kind") == "duplicate"
    dirty = dirty.withColumn("record_id", F.when(copied, F.concat("record_id", F.lit("_dup"))).otherwise(F.col("record_id")))
    dirty = dirty.withColumn("data_quality", F.when(F.col("_kind") != NORMAL, F.col("_kind")).otherwise(F.col("data_quality")))
    sent = F.col("_kind") != GAP
    clock = F.timestamp_micros(F.unix_micros(F.lit(start)) + ((F.col("counter") - 1) * F.lit(1e6 / rate_per_second)).cast("long"))
    return dirty.select(
        "counter",
        F.col("_kind").alias("kind"),
        F.when(sent, publish.wire_key()).alias("key"),
        F.when(sent, publish.wire_value(scrub=True)).alias("value"),
        generate.logged_id().alias("record_id"),
        clock.alias("timestamp"),
    )


def start_publishing(
    spark: SparkSession,
    catalog: DataFrame,
    path: str,
    checkpoint: str,
    start: dt.datetime,
    rate_per_second: float,
    rows_per_batch: int,
    seed: int = 42,
    kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish events until the query is stopped; a restart goes on with the next counter.

    Frames go to a Kafka topic when ``kafka`` options are given, else below ``path``/frames; the
    ground-truth log goes below ``path``/log. A micro-batch that runs again replaces its files.
    """
    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch))
    counters = source.option("numPartitions", spark.sparkContext.defaultParallelism).load().select((F.col("value") + 1).alias("counter"))

    def write(batch: DataFrame, batch_id: int) -> None:
        frames = batch.filter(F.col("value").isNotNull())
        if kafka:
            frames.select("key", "value").write.format("kafka").options(**kafka).save()
        else:
            append_batch(frames.select("counter", "kind", "key", "value"), os.path.join(path, "frames"), batch_id)
        log = batch.filter(F.col("kind") != NORMAL).select("counter", F.col("kind").alias("type"), "record_id", "timestamp")
        append_batch(log, os.path.join(path, "log"), batch_id)

    events = published_events(spark, counters, catalog, start, rate_per_second, seed)
    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def publish_until(query: StreamingQuery, batches: int, poll_seconds: float = 0.2) -> None:
    """Stop the query once it has finished so many micro-batches, counted from its first start."""
    try:
        while query.isActive and (query.lastProgress is None or query.lastProgress.batchId < batches - 1):
            time.sleep(poll_seconds)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()
