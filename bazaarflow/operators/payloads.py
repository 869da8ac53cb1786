"""Which fields and JSON types the messages carry, and how that changes from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.decode import decode_values, spread_messages
from bazaarflow.session import materialize
from bazaarflow.sources.tables import MESSAGE_KEY

FIELD = ["parent", "field", "json_type"]


def _raw_value(text: Column, key: Column) -> Column:
    """A key's value as it is written in the JSON object ``text``; of repeated keys the last."""
    found = F.filter(F.map_entries(F.from_json(text, "map<string,string>")), lambda e: e["key"] == key)
    return F.try_element_at(found, F.lit(-1))["value"]


def _json_type(value: Column, text: Column, key: Column) -> Column:
    """The JSON type of a variant ``value`` that stands under ``key`` in the object ``text``.

    Whole numbers beyond 64 bits are held like fractions; only their text tells them apart.
    """
    kind = F.schema_of_variant(value)
    unclear = (kind == "DOUBLE") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind == "BIGINT", "integer")
        .when(unclear, F.when(_raw_value(text, key).rlike(r"^-?\d+$"), "integer").otherwise("decimal"))
        .otherwise("decimal")
    )


def _members(value: Column) -> Column:
    """The keys and values of a variant; none unless it is an object."""
    return F.coalesce(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), F.array())


def payload_fields(text: Column) -> Column:
    """(parent, field, json_type) of each top-level key of a JSON object and of the keys of objects in it."""

    def described(parent: Column, key: Column, value: Column, within: Column) -> Column:
        return F.struct(parent.alias("parent"), key.alias("field"), _json_type(value, within, key).alias("json_type"))

    top = _members(F.try_parse_json(text))
    outer = F.transform(top, lambda e: described(F.lit(None).cast("string"), e["key"], e["value"], text))
    inner = F.transform(
        top, lambda e: F.transform(_members(e["value"]), lambda i: described(e["key"], i["key"], i["value"], _raw_value(text, e["key"])))
    )
    return F.concat(outer, F.flatten(inner))


def schema_drift(topic: DataFrame) -> DataFrame:
    """Per UTC date of arrival, how many messages carry each field and type, beside the day before.

    The day before is the previous date with well-formed messages. A field that vanished stays for
    one such date with 0 messages. Messages are reduced to their fields before they are shuffled.
    """
    decoded = decode_values(spread_messages(topic), extras=["repaired_text"]).filter("well_formed")
    shapes = decoded.select(*MESSAGE_KEY, F.to_date("broker_time").alias("date"), payload_fields(F.col("repaired_text")).alias("fields")).distinct()
    # a row without field counts the messages themselves
    itself = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in FIELD]))
    found = shapes.select("date", F.explode(F.concat(itself, "fields")).alias("f")).select("date", "f.*")
    counts = materialize(found.groupBy("date", *FIELD).agg(F.count("*").alias("messages")), "payload-fields")

    by_date = Window.orderBy("date")  # one row a day
    days = counts.filter("field is null").select("date", F.col("messages").alias("all"))
    days = days.withColumn("next_date", F.lead("date").over(by_date)).withColumn("all_before", F.lag("all").over(by_date))
    fields = counts.filter("field is not null")
    nothing = F.lit(0).cast("bigint")
    today = fields.select("date", *FIELD, "messages", nothing.alias("before"))
    later = fields.join(days.select("date", "next_date"), "date").filter("next_date is not null")
    later = later.select(F.col("next_date").alias("date"), *FIELD, nothing.alias("messages"), F.col("messages").alias("before"))
    both = today.unionByName(later).groupBy("date", *FIELD).agg(F.sum("messages").alias("messages"), F.sum("before").alias("before"))
    return both.join(days, "date").select(
        "date", *FIELD, "messages", (F.col("messages") / F.col("all")).alias("share"), (F.col("before") / F.col("all_before")).alias("previous_share")
    )
