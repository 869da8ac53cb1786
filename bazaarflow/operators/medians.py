"""Exact medians per group, and prices far from them.

Values are first counted, so a group is as large as its number of different values. While some group
has more of these than one task should take, its range is cut into bins, and only the bins that hold
the middle are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.joins import broadcast_if_small
from bazaarflow.session import materialize

#: Different values of a group that one task takes.
VALUES_PER_TASK = 1 << 16
BINS = 1024
SPREADS = 5


def _attach(rows: DataFrame, facts: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has a row for each group."""
    facts = facts.select(*[F.col(c).alias(f"_{c}") for c in group], *[c for c in facts.columns if c not in group])
    condition = F.lit(True)
    for c in group:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(broadcast_if_small(facts), condition).drop(*[f"_{c}" for c in group])


def group_medians(counts: DataFrame, group: list[str], values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """(group, median) of ``counts`` (group, value, n): n rows of the group have that value.

    The median is the middle value, or the mean of the two middle ones.
    """
    totals = counts.groupBy(*group).agg(F.sum("n").alias("rows"))
    left = _attach(counts, totals, group).withColumn("below", F.lit(0).cast("bigint"))
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)  # ranks of the middle, from 0
    while True:
        left = materialize(left, "median-values")
        sizes = left.groupBy(*group).agg(F.count("*").alias("size"), F.min("value").alias("least"), F.max("value").alias("most"))
        if not (sizes.agg(F.max("size")).first()[0] or 0) > values_per_task:
            break
        # halves first: the range of two doubles may not be a double
        place = (F.col("value") / 2 - F.col("least") / 2) / (F.col("most") / 2 - F.col("least") / 2)
        binned = _attach(left, sizes, group).withColumn("bin", F.when(F.col("size") > values_per_task, F.floor(place * BINS)).otherwise(0))
        bins = binned.groupBy(*group, "bin").agg(F.sum("n").alias("inside"), F.first("rows").alias("rows"), F.first("below").alias("below"))
        before = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        bins = bins.withColumn("start", F.col("below") + F.coalesce(F.sum("inside").over(before), F.lit(0)))
        middle = bins.filter((F.col("start") <= high) & (F.col("start") + F.col("inside") > low))
        kept = middle.groupBy(*group).agg(F.min("bin").alias("from"), F.max("bin").alias("to"), F.min("start").alias("start"))
        left = _attach(binned, kept, group).filter(F.col("bin").between(F.col("from"), F.col("to")))
        left = left.select(*group, "value", "n", "rows", F.col("start").alias("below"))
    upto = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = left.withColumn("end", F.col("below") + F.sum("n").over(upto)).withColumn("start", F.col("end") - F.col("n"))
    middle = ranked.filter((F.col("start") <= high) & (F.col("end") > low))
    return middle.groupBy(*group).agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))


def price_outliers(prices: DataFrame, group: list[str], spreads: float = SPREADS, values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """Rows of ``prices`` whose price is negative or more than ``spreads`` median absolute deviations
    from their group's median, with both."""
    prices = materialize(prices, "prices")
    counts = materialize(prices.groupBy(*group, F.col("price").alias("value")).agg(F.count("*").alias("n")), "price-counts")
    medians = materialize(group_medians(counts, group, values_per_task).withColumnRenamed("median", "median_price"), "median-prices")
    gaps = _attach(counts, medians, group).groupBy(*group, F.abs(F.col("value") - F.col("median_price")).alias("value")).agg(F.sum("n").alias("n"))
    spread = materialize(group_medians(gaps, group, values_per_task).withColumnRenamed("median", "mad"), "price-spreads")
    found = _attach(_attach(prices, medians, group), spread, group)
    return found.filter((F.col("price") < 0) | (F.abs(F.col("price") - F.col("median_price")) > spreads * F.col("mad")))
