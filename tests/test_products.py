"""Repaired events, bestsellers, companions, payload fields and price history against plain statements of their rules."""

import datetime as dt
import json
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import companions, payloads, price_history
from bazaarflow.operators.decode import decode_messages
from bazaarflow.operators.routing import normal_branch
from bazaarflow.plans import insights
from tests.helpers import assert_same_rows, table_rows
from tests.plain_model import distinct_messages, scrub

KEY = ["topic", "kafka_partition", "msg_offset"]
FIELDS = ["record_id", "product_id", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp", "marketplace", "session_id", "user_region"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    messages = distinct_messages(table_rows(data_dir, "topic_messages"))
    catalog = {r["id"]: r for r in table_rows(data_dir, "product_catalog")}
    return data_dir, messages, [m for m in messages if m["data_quality"] == "normal"], catalog


def test_recovered_events(spark, case):
    data_dir, messages, _, catalog = case
    expected = []
    for m in messages:
        if m["data_quality"] not in ("extra_quotes", "encoding_problem", "negative_price", "sql_injection") or m["product_id"] not in catalog:
            continue
        product = catalog[m["product_id"]]
        m = m | {"product_name": product["name"], "category": product["category"]}
        m["price_rub"] = None if m["price_rub"] is None else abs(m["price_rub"])
        m["user_region"] = None if m["user_region"] is None else m["user_region"].strip('"')
        if any(m[c] is None for c in FIELDS):
            continue
        if not any(mark in m[c] for c in ("marketplace", "session_id", "user_region") for mark in ("'", "<", '"', "--")):
            expected.append((*(m[c] for c in KEY), m["data_quality"], *(m[c] for c in FIELDS)))
    assert expected
    assert_same_rows(insights.recovered_events(spark, data_dir), expected)


def test_weekly_bestsellers(spark, case):
    data_dir, _, normal, catalog = case
    sums = defaultdict(lambda: defaultdict(list))
    for m in normal:
        if None not in (m["timestamp"], m["category"], m["product_id"], m["price_rub"]):
            day = m["timestamp"].date()
            sums[day - dt.timedelta(days=day.weekday()), m["category"]][m["product_id"]].append(m["price_rub"])
    ranks = {}
    for key, products in sums.items():
        revenue = {p: sum(prices) for p, prices in products.items()}
        ranks[key] = {p: 1 + sum(other > r for other in revenue.values()) for p, r in revenue.items()}
    expected = [
        (week, category, rank, p, catalog[p]["name"] if p in catalog else None, len(sums[week, category][p]), sum(sums[week, category][p]),
         ranks.get((week - dt.timedelta(days=7), category), {}).get(p))
        for (week, category), found in ranks.items() for p, rank in found.items() if rank <= 10
    ]
    assert_same_rows(insights.weekly_bestsellers(spark, data_dir), expected)


def _companions(baskets):
    sessions, together = defaultdict(int), defaultdict(int)
    for products in baskets.values():
        for p in products:
            sessions[p] += 1
        for a, b in combinations(sorted(products), 2):
            together[a, b] += 1
            together[b, a] += 1
    found = defaultdict(list)
    for (a, b), n in together.items():
        if n > 1:
            found[a].append((-n / (sessions[a] + sessions[b] - n), -n, b))
    return [(a, b, i + 1, -n, -s) for a, others in found.items() for i, (s, n, b) in enumerate(sorted(others)[:10])]


def test_products_bought_together(spark, case):
    data_dir, _, normal, _ = case
    baskets = defaultdict(set)
    for m in normal:
        if m["session_id"] is not None and m["product_id"] is not None:
            baskets[m["session_id"]].add(m["product_id"])
    assert_same_rows(insights.products_bought_together(spark, data_dir), _companions(baskets))


def test_pairs_of_large_sessions_are_counted_in_blocks(spark):
    draw = random.Random(4)
    baskets = {f"s{k}": {f"p{draw.randint(0, 60)}" for _ in range(draw.choice([1, 3, 80]))} for k in range(20)}
    rows = spark.createDataFrame([(s, p) for s, products in baskets.items() for p in products], "session_id string, product_id string")
    counted = defaultdict(int)
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            counted[pair] += 1
    assert_same_rows(companions.product_pairs(rows, block=7), [(*pair, n) for pair, n in counted.items()])


def _kind(value):
    names = {str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null", dict: "object", list: "array"}
    return names[type(value)]


def _payload_fields(obj):
    found = [(None, k, _kind(v)) for k, v in obj.items()]
    return found + [(k, i, _kind(w)) for k, v in obj.items() if isinstance(v, dict) for i, w in v.items()]


def test_payload_schema_drift(spark, case):
    data_dir, messages, _, _ = case
    total, counts = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for m in messages:
        if m["well_formed"]:
            date = m["broker_time"].date()
            total[date] += 1
            for found in _payload_fields(json.loads(scrub(m["msg_value"]))):
                counts[date][found] += 1
    expected, before = [], None
    for date in sorted(total):
        for found in counts[date].keys() | (counts[before].keys() if before else set()):
            n = counts[date].get(found, 0)
            expected.append((date, *found, n, n / total[date], counts[before].get(found, 0) / total[before] if before else None))
        before = date
    assert_same_rows(insights.payload_schema_drift(spark, data_dir), expected)


def test_payload_fields_of_unusual_objects(spark):
    texts = [
        "{}",
        '{"a": 1, "a": "x", "b.c": 1.0, "d\\"e": 1e2, "": null, "f": [1, {"g": 2}], "h": true}',
        '{"long": 12345678901234567890, "longer": -1234567890123456789012345678901234567890123, "whole": 12345678901234567890.0}',
        '{"in": {"x": 4.0, "y": 99999999999999999999, "z": {"deeper": 1}, "x": 4}, "none": {}}',
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    expected = [(i, *found) for i, text in enumerate(texts) for found in _payload_fields(json.loads(text))]
    assert_same_rows(rows.select("i", F.inline(payloads.payload_fields(F.col("text")))), expected)


def _history(normal):
    days = defaultdict(list)
    for m in normal:
        if None not in (m["timestamp"], m["product_id"], m["marketplace"], m["price_rub"]):
            days[m["product_id"], m["marketplace"], m["timestamp"].date()].append(m)
    lows = defaultdict(dict)
    for (*offer, date), rows in days.items():
        lows[tuple(offer)][date] = min(m["price_rub"] for m in rows)
    expected = []
    for (product, marketplace, date), rows in days.items():
        close = max(rows, key=lambda m: (m["timestamp"], m["broker_time"], *(m[c] for c in KEY)))["price_rub"]
        before = [low for day, low in lows[product, marketplace].items() if 0 < (date - day).days <= 30]
        expected.append((date, product, marketplace, lows[product, marketplace][date], max(m["price_rub"] for m in rows), close, min(before, default=None)))
    return expected


def test_daily_price_history(spark, case, tmp_dir):
    data_dir, _, normal, _ = case
    assert_same_rows(insights.daily_price_history(spark, data_dir, tmp_dir + "/prices"), _history(normal))


def test_price_history_is_the_same_for_any_loads(spark, sf001, tmp_dir):
    normal = normal_branch(decode_messages(spark.read.parquet(f"{sf001}/topic_messages.parquet"))).persist()
    expected = _history([m for m in distinct_messages(table_rows(sf001, "topic_messages")) if m["data_quality"] == "normal"])
    for load in (2, 0, 2, 1):  # late, early, repeated
        price_history.merge_prices(normal.filter(F.pmod(F.dayofmonth("broker_time"), F.lit(3)) == load), tmp_dir + "/prices", f"part-{load}")
    normal.unpersist()
    assert_same_rows(price_history.price_history(spark, tmp_dir + "/prices"), expected)
