"""Hourly demand per category, and its forecast for the coming day.

Time is counted in whole hours since 1970 (UTC). After the first count there is a row for each
category and hour, however many messages came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days of demand that a forecast learns from.
DAYS = 14
#: Messages that a category's own hour needs to weigh as much as the daily course shared by all.
STRENGTH = 50
#: Starts over which the error is reported, one a day.
TRIALS = 7


def hourly_demand(normal: DataFrame) -> DataFrame:
    """(category, hour, messages) of decoded normal events, by time of arrival."""
    hour = F.floor(F.unix_seconds("broker_time") / 3600).alias("hour")
    return normal.groupBy("category", hour).agg(F.count("*").alias("messages"))


def _at(starts: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(start).cast("bigint") for start in starts])).alias("start")


def fit(demand: DataFrame, first: int, starts: list[int], days: int = DAYS, strength: float = STRENGTH) -> DataFrame:
    """(start, category, slot, transactions): expected demand in each of the 24 hours from each start on.

    Only demand before the start counts, the last ``days`` days of it; ``first`` is the first hour of
    the records. A category's level times the daily course of all categories is the first guess for an
    hour; the more messages the category had in that hour of the day, the more its own mean counts.
    """
    past = demand.select(_at(starts), "category", "hour", "messages").filter("hour < start")
    slot = F.pmod(F.col("hour") - F.col("start"), F.lit(24)).cast("int")
    recent = F.when(F.col("hour") >= F.col("start") - 24 * days, F.col("messages")).otherwise(0)
    known = past.select("start", "category", slot.alias("slot"), recent.alias("messages"))
    silent = past.select("start", "category").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("slot"), F.lit(0).alias("messages"))
    sums = known.unionByName(silent).groupBy("start", "category", "slot").agg(F.sum("messages").alias("own"))
    sums = sums.withColumn("seen", F.least(F.lit(days), F.floor((F.col("start") + F.col("slot") - first) / 24)))

    def total(column: str, *by: str) -> Column:
        return F.sum(column).over(Window.partitionBy("start", *by))

    level = F.try_divide(total("own", "category"), total("seen", "category"))
    course = F.try_divide(F.try_divide(total("own", "slot"), total("seen", "slot")), F.try_divide(total("own"), total("seen")))
    guessed = sums.withColumn("guess", level * F.coalesce(course, F.lit(1.0)))  # hours never seen take the level
    blended = (strength + F.col("own")) / (strength / F.col("guess") + F.col("seen"))
    return guessed.select("start", "category", "slot", F.when(F.col("guess") > 0, blended).otherwise(0.0).alias("transactions"))


def forecast(model: DataFrame) -> DataFrame:
    """(category, hour, transactions) for the 24 hours that a fitted model covers."""
    return model.select("category", F.timestamp_seconds((F.col("start") + F.col("slot")) * 3600).alias("hour"), "transactions")


def trial_starts(first: int, start: int, trials: int = TRIALS) -> list[int]:
    """The last midnights with a whole day between them and ``start``, and records before them."""
    last = (start - 24) // 24 * 24
    return [at for at in range(last, last - 24 * trials, -24) if at > first]


def forecast_errors(demand: DataFrame, first: int, starts: list[int]) -> DataFrame:
    """One row: the root mean square error of forecasts from ``starts``, beside that of repeating the day before."""
    nothing = F.lit(None).cast("double")
    guessed = fit(demand, first, starts).select("start", "category", "slot", "transactions", nothing.alias("actual"), nothing.alias("before"))
    slot = (F.col("hour") - F.col("start")).cast("int")
    near = demand.select(_at(starts), "category", "hour", F.col("messages").cast("double").alias("messages"))
    actual = near.filter("hour >= start and hour < start + 24").select("start", "category", slot.alias("slot"), nothing, "messages", nothing)
    before = near.filter("hour >= start - 24 and hour < start").select("start", "category", slot + 24, nothing, nothing, "messages")
    rows = guessed.union(actual).union(before).groupBy("start", "category", "slot")
    rows = rows.agg(F.sum("transactions").alias("guess"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("actual", "before")])

    def error(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual"), 2)))

    return rows.filter("guess is not null").agg(error("guess").alias("rmse"), error("before").alias("rmse_of_day_before"))
