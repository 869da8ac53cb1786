"""Winning back anomalous events whose damage the catalog or the value itself can undo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.joins import broadcast_if_small
from bazaarflow.schemas import EVENT_FIELDS
from bazaarflow.sources.tables import MESSAGE_KEY

#: Labels of events that can be whole again.
REPAIRABLE = ("extra_quotes", "encoding_problem", "negative_price", "sql_injection")
#: Quotes, markup or comment signs; text from outside the catalog that holds any stays damaged.
DAMAGE = "['<\"]|--"


def recover_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repaired ``events`` (decoded messages), one row for each that is whole afterwards.

    Name and category come from the catalog, wrapping quotes leave the region and the price loses
    its minus sign. Events of unknown products, with a field missing or with damage left in their
    marketplace, session or region are left out.
    """
    known = catalog.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")
    damaged = events.filter(F.col("data_quality").isin(*REPAIRABLE)).drop("product_name", "category")
    repaired = (
        damaged.join(broadcast_if_small(known), "product_id")
        .withColumn("user_region", F.btrim("user_region", F.lit('"')))
        .withColumn("price_rub", F.abs(F.col("price_rub").cast("bigint")))
    )
    fields = [c for c in EVENT_FIELDS if c != "data_quality"]
    whole = repaired.dropna(subset=fields)
    for name in ("marketplace", "session_id", "user_region"):
        whole = whole.filter(~F.col(name).rlike(DAMAGE))
    return whole.select(*MESSAGE_KEY, "data_quality", *fields)
