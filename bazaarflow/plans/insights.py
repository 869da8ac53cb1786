"""Batch jobs over the topic for sales, traffic and data quality.

Each job takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import companions, forecast, medians, payloads, price_history, repair, sales, traffic, trust
from bazaarflow.operators.decode import decode_messages
from bazaarflow.operators.routing import normal_branch
from bazaarflow.schemas import EVENT_FIELDS
from bazaarflow.session import materialize, scratch_path, use_utc
from bazaarflow.sources.tables import MESSAGE_KEY, arrival_loads, read_table


def _normal(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return normal_branch(decode_messages(read_table(spark, data_dir, "topic_messages"), [*columns, "data_quality"]))


def marketplace_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, transactions and average price per marketplace and region."""
    return sales.daily_revenue(_normal(spark, data_dir, ["timestamp", "marketplace", "user_region", "price_rub"]))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, products, revenue and length of every session."""
    return sales.session_activity(_normal(spark, data_dir, ["timestamp", "session_id", "product_id", "price_rub"]))


def late_arrival_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the arrival delay per hour, to choose watermarks and spot slow delivery."""
    return traffic.arrival_delays(_normal(spark, data_dir, ["broker_time", "timestamp"]))


def marketplace_traffic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic of each marketplace against its usual level, silent hours included."""
    return traffic.traffic_baseline(_normal(spark, data_dir, ["broker_time", "marketplace"]))


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal events with a negative price or one far from their category's median that day."""
    normal = _normal(spark, data_dir, ["record_id", "timestamp", "category", "price_raw"])
    priced = normal.filter(F.col("timestamp").isNotNull() & F.col("price_raw").isNotNull())
    prices = priced.select(*MESSAGE_KEY, "record_id", F.to_date("timestamp").alias("date"), "category", F.col("price_raw").alias("price"))
    found = medians.price_outliers(prices, ["date", "category"])
    return found.select(*MESSAGE_KEY, "record_id", "date", "category", "price", "median_price", "mad")


def trusted_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every genuine event once. All other messages lie beside them in quarantine, by reason."""
    use_utc(spark)
    topic, catalog = (read_table(spark, data_dir, name) for name in ("topic_messages", "product_catalog"))
    path = target or scratch_path(spark, "trusted-events")
    counts = trust.write_trusted(trust.judge_messages(topic, catalog), path)
    messages = topic.select(*MESSAGE_KEY).distinct().count()
    if sum(counts.values()) != messages:
        raise RuntimeError(f"{counts} don't add up to {messages} messages")
    rows = spark.read.parquet(path).filter("kept_in = 'events'")
    return rows.select(*MESSAGE_KEY, "broker_time", *[c for c in EVENT_FIELDS if c != "data_quality"])


def recovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous events made whole again from the product catalog or from their own values."""
    use_utc(spark)
    decoded = decode_messages(read_table(spark, data_dir, "topic_messages"), list(EVENT_FIELDS))
    return repair.recover_events(decoded, read_table(spark, data_dir, "product_catalog"))


def weekly_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's ten best-selling products per week, and where each stood the week before."""
    normal = _normal(spark, data_dir, ["timestamp", "category", "product_id", "price_rub"])
    return sales.weekly_bestsellers(normal, read_table(spark, data_dir, "product_catalog"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten others that most often share its sessions."""
    return companions.companions(_normal(spark, data_dir, ["session_id", "product_id"]))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of messages with each field and JSON type per day, beside the day before."""
    use_utc(spark)
    return payloads.schema_drift(read_table(spark, data_dir, "topic_messages"))


def daily_price_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily lowest, highest and closing prices per product and marketplace, with the lowest price of
    the 30 days before, kept in ``store`` by weekly loads of the topic."""
    use_utc(spark)
    path = store or scratch_path(spark, "price-history")
    columns = ["broker_time", "timestamp", "product_id", "marketplace", "price_rub", "data_quality"]
    for load_id, messages in arrival_loads(read_table(spark, data_dir, "topic_messages"), "week"):
        price_history.merge_prices(normal_branch(decode_messages(messages, columns)), path, load_id)
    return price_history.price_history(spark, path)


def demand_forecast(spark: SparkSession, data_dir: str, start: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Each category's expected transactions in the 24 hours from ``start`` on (a full UTC hour; by
    default the one after the latest message).

    The fitted model lies in ``target``/model; ``target``/errors holds its error over the last days
    beside that of repeating the day before.
    """
    normal = _normal(spark, data_dir, ["broker_time", "category"])
    if start is not None:
        start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
        normal = normal.filter(F.unix_micros("broker_time") < int(start.timestamp()) * 1_000_000)
    demand = materialize(forecast.hourly_demand(normal), "hourly-demand")
    first, last = demand.agg(F.min("hour"), F.max("hour")).first()
    path = target or scratch_path(spark, "demand-forecast")
    if first is None:  # no messages, no categories
        first = last = 0
    begin = last + 1 if start is None else int(start.timestamp()) // 3600
    forecast.fit(demand, first, [begin]).write.mode("overwrite").parquet(f"{path}/model")
    trials = forecast.trial_starts(first, begin)
    if trials:
        forecast.forecast_errors(demand, first, trials).write.mode("overwrite").parquet(f"{path}/errors")
    return forecast.forecast(spark.read.parquet(f"{path}/model"))
