"""Rows in one global order, dealt to tasks as ranges of nearly equal row counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, key: str, ranges: int) -> np.ndarray:
    """Upper bounds of the first ``ranges - 1`` ranges of a bigint column, from its quantiles.

    One aggregation over that column alone; the driver gets at most one number a range.
    """
    steps = [i / ranges for i in range(1, ranges)]
    if not steps:
        return np.zeros(0, dtype=np.int64)
    found = df.agg(F.percentile_approx(key, steps, max(10_000, 20 * ranges)).alias("q")).first()["q"]
    return np.unique(np.array(found or [], dtype=np.int64))


def range_number(key: Column, bounds: np.ndarray) -> Column:
    """The number of the range that a non-null key falls into, from 0 in ascending order."""

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), "left").astype(np.int32))

    return number(key)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
