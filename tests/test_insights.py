"""Sales, traffic, outliers, trusted events and current offers against plain statements of their rules."""

import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import medians, trust
from bazaarflow.plans import insights
from bazaarflow.streaming import offers
from tests.helpers import assert_same_rows, table_rows
from tests.plain_model import distinct_messages
from tests.test_audit import _flags

CONTENT = ["product_id", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp", "marketplace", "session_id", "user_region"]
KEY = ["topic", "kafka_partition", "msg_offset"]


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    messages = distinct_messages(table_rows(data_dir, "topic_messages"))
    for m in messages:
        m["broker_time"] = _utc(m["broker_time"])
    return data_dir, messages, [m for m in messages if m["data_quality"] == "normal"]


def _groups(rows, key):
    found = defaultdict(list)
    for m in rows:
        found[key(m)].append(m)
    return found


def _prices(rows):
    return [m["price_rub"] for m in rows if m["price_rub"] is not None]


def test_daily_revenue(spark, case):
    data_dir, _, normal = case
    timed = [m for m in normal if m["timestamp"] is not None]
    expected = []
    for key, rows in _groups(timed, lambda m: (m["timestamp"].date(), m["marketplace"], m["user_region"])).items():
        prices = _prices(rows)
        expected.append((*key, len(rows), sum(prices) if prices else None, sum(prices) / len(prices) if prices else None))
    assert_same_rows(insights.marketplace_daily_revenue(spark, data_dir), expected)


def test_session_activity(spark, case):
    data_dir, _, normal = case
    expected = []
    for session, rows in _groups([m for m in normal if m["session_id"] is not None], lambda m: m["session_id"]).items():
        prices, times = _prices(rows), [m["timestamp"] for m in rows if m["timestamp"] is not None]
        first, last = (min(times), max(times)) if times else (None, None)
        products = {m["product_id"] for m in rows} - {None}
        expected.append((session, len(rows), len(products), sum(prices) if prices else None, first, last, (last - first).total_seconds() if times else None))
    assert_same_rows(insights.session_activity(spark, data_dir), expected)


def test_arrival_delays_keep_their_rank_error(spark, case):
    data_dir, _, normal = case
    hours = _groups([m for m in normal if m["timestamp"] is not None], lambda m: m["broker_time"].replace(minute=0, second=0, microsecond=0))
    got = {r["hour"]: r for r in insights.late_arrival_delay_hourly(spark, data_dir).collect()}
    assert {_utc(h) for h in got} == set(hours)
    for hour, r in got.items():
        delays = [(m["broker_time"] - m["timestamp"]).total_seconds() for m in hours[_utc(hour)]]
        n, slack = len(delays), 1 + len(delays) / 1000
        assert r["messages"] == n and r["max_delay"] == pytest.approx(max(delays), abs=1e-6)
        for p, value in ((0.5, r["p50_delay"]), (0.9, r["p90_delay"]), (0.99, r["p99_delay"])):
            assert sum(d < value - 1e-6 for d in delays) <= p * n + slack
            assert sum(d <= value + 1e-6 for d in delays) >= p * n - slack
        assert r["p50_delay"] <= r["p90_delay"] <= r["p99_delay"] <= r["max_delay"]


def test_traffic_baseline_counts_silent_hours(spark, case):
    data_dir, _, normal = case
    counts = defaultdict(int)
    for m in normal:
        counts[m["broker_time"].replace(minute=0, second=0, microsecond=0), m["marketplace"]] += 1
    first, last = min(h for h, _ in counts), max(h for h, _ in counts)
    expected = []
    for name in {m for _, m in counts}:
        hour = first
        while hour <= last:
            before = [counts.get((hour - dt.timedelta(days=d), name), 0) for d in range(1, 8) if hour - dt.timedelta(days=d) >= first]
            mean, n = (sum(before) / len(before) if before else None), counts.get((hour, name), 0)
            expected.append((hour, name, n, mean, n / mean if mean else None))
            hour += dt.timedelta(hours=1)
    assert_same_rows(insights.marketplace_traffic_baseline(spark, data_dir), expected)


def test_price_outliers(spark, case):
    data_dir, _, normal = case
    priced = [m for m in normal if m["timestamp"] is not None and m["price_raw"] is not None]
    expected = []
    for (date, category), rows in _groups(priced, lambda m: (m["timestamp"].date(), m["category"])).items():
        middle = statistics.median(m["price_raw"] for m in rows)
        mad = statistics.median(abs(m["price_raw"] - middle) for m in rows)
        for m in rows:
            if m["price_raw"] < 0 or abs(m["price_raw"] - middle) > 5 * mad:
                expected.append((*(m[c] for c in KEY), m["record_id"], date, category, m["price_raw"], middle, mad))
    assert_same_rows(insights.price_outliers_by_category(spark, data_dir), expected)


@pytest.mark.parametrize("values_per_task", [3, 1 << 16])
def test_medians_of_refined_groups(spark, values_per_task):
    draw = random.Random(8)
    groups = {None: [1e300, -1e300, 5.0], "one": [7.0], "even": [1.0, 2.0, 2.0, 9.0], "ties": [4.0] * 50 + [1.0] * 49}
    groups |= {f"g{k}": [round(draw.lognormvariate(0, 8), draw.randint(0, 6)) for _ in range(draw.randint(1, 400))] for k in range(6)}
    rows = [(g, v) for g, values in groups.items() for v in values]
    counts = spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").agg(F.count("*").alias("n"))
    got = {r["g"]: r["median"] for r in medians.group_medians(counts, ["g"], values_per_task).collect()}
    assert got == pytest.approx({g: statistics.median(values) for g, values in groups.items()})


def test_trusted_events_and_quarantine_hold_every_message(spark, case, tmp_dir):
    data_dir, messages, _ = case
    catalog = {r["id"]: max(r["price_min"], r["price_max"]) for r in table_rows(data_dir, "product_catalog")}
    seen, reasons, expected = set(), {}, []
    for m in sorted(messages, key=lambda m: (m["broker_time"], *(m[c] for c in KEY))):
        flags = _flags(m, catalog)
        content = tuple(m[c] for c in CONTENT)
        if m["data_quality"] is None:
            reason = "unlabelled"
        elif m["data_quality"] != "normal":
            reason = "anomaly"
        elif None in content or m["record_id"] is None:
            reason = "incomplete"
        elif any(f is True for f in flags):
            reason = "defect"
        elif content in seen:
            reason = "repeated"
        else:
            reason = None
            seen.add(content)
            expected.append((*(m[c] for c in KEY), m["broker_time"], m["record_id"], *content))
        reasons[tuple(m[c] for c in KEY)] = (reason, m["msg_key"], m["msg_value"])
    assert_same_rows(insights.trusted_events(spark, data_dir, tmp_dir + "/events"), expected)
    rejected = spark.read.parquet(tmp_dir + "/events").filter("kept_in = 'quarantine'").select(*KEY, "reason", "msg_key", "msg_value")
    assert_same_rows(rejected, [(*k, *v) for k, v in reasons.items() if v[0]])


def test_trusted_events_shuffle_whole_messages_once(spark, sf001):
    topic, catalog = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("topic_messages", "product_catalog"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    try:
        plan = trust.judge_messages(topic, catalog)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1
    assert len(dealt) == 2


def _latest(normal):
    known = [m for m in normal if None not in (m["timestamp"], m["product_id"], m["marketplace"])]
    found = {}
    for m in sorted(known, key=lambda m: (m["timestamp"], m["broker_time"], *(m[c] for c in KEY))):
        found[m["product_id"], m["marketplace"]] = m
    columns = ["product_id", "marketplace", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp"]
    return [tuple(m[c] for c in columns) for m in found.values()]
