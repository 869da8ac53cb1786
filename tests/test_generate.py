"""Generated clean and dirty events: value rules, repeatability, and a full encode-decode round trip."""

import datetime as dt
import json
import math

import pytest
from bazaarflow.schemas import DEFAULT_MARKETPLACES, DEFAULT_REGIONS

START = dt.datetime(2026, 3, 2)
N = 20_000


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/product_catalog.parquet")


def _within(k, n, p):
    return abs(k / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_default_lists_have_four_marketplaces_and_three_regions():
    assert (len(set(DEFAULT_MARKETPLACES)), len(set(DEFAULT_REGIONS))) == (4, 3)
