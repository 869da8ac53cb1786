"""Batch consumer queries against plain-Python statements of their rules."""

import datetime as dt
from collections import defaultdict

import pytest

from bazaarflow.plans import consumer
from tests.helpers import assert_same_rows, table_rows
from tests.plain_model import distinct_messages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, distinct_messages(table_rows(data_dir, "topic_messages"))


def _minute(ts):
    return ts.replace(second=0, microsecond=0)


def _normal(m):
    return m["data_quality"] == "normal" and m["timestamp"] is not None


def test_route_by_label(spark, case):
    data_dir, msgs = case
    exp = []
    for m in msgs:
        dq = m["data_quality"]
        branch = "unlabelled" if dq is None else ("normal" if dq == "normal" else "anomaly")
        exp.append((m["topic"], m["kafka_partition"], m["msg_offset"], dq, branch))
    assert_same_rows(consumer.route_by_label(spark, data_dir), exp)


def test_minute_stats(spark, case):
    data_dir, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        if _normal(m):
            groups[(_minute(m["timestamp"]), m["category"], m["marketplace"])].append(m["price_rub"])
    exp = []
    for k, prices in groups.items():
        p = [x for x in prices if x is not None]
        exp.append((*k, len(prices), sum(p) if p else None, sum(p) / len(p) if p else None))
    assert_same_rows(consumer.minute_stats(spark, data_dir), exp)


def _hourly(msgs):
    groups = defaultdict(list)
    for m in msgs:
        if _normal(m):
            h = m["timestamp"].replace(minute=0, second=0, microsecond=0)
            groups[(h, m["category"])].append(m)
    out = {}
    for (h, cat), rows in groups.items():
        p = [r["price_rub"] for r in rows if r["price_rub"] is not None]
        sessions = {r["session_id"] for r in rows if r["session_id"] is not None}
        out[(h.date(), h.hour, cat)] = (
            sum(p) / len(p) if p else None,
            sum(p) if p else None,
            len(rows),
            len(sessions),
        )
    return out


def test_hourly_trends_exact(spark, case):
    data_dir, msgs = case
    exp = [(*k, *v) for k, v in _hourly(msgs).items()]
    assert_same_rows(consumer.hourly_trends(spark, data_dir), exp)


def test_hourly_trends_approx_within_bounds(spark, case):
    data_dir, msgs = case
    exp = _hourly(msgs)
    rows = consumer.hourly_trends_approx(spark, data_dir).collect()
    assert len(rows) == len(exp)
    for r in rows:
        e = exp[(r["date"], r["hour"], r["category"])]
        assert (r["transactions_count"], r["total_revenue"]) == (e[2], e[1])
        exact = e[3]
        assert abs(r["unique_sessions"] - exact) <= max(0.15 * exact, 2 if exact <= 100 else 0)


def test_daily_unique_sessions_approx(spark, case):
    data_dir, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        if _normal(m):
            groups[(m["timestamp"].date(), m["marketplace"])].append(m["session_id"])
    rows = consumer.daily_unique_sessions_approx(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        sess = groups[(r["date"], r["marketplace"])]
        exact = len({s for s in sess if s is not None})
        assert r["transactions"] == len(sess)
        assert abs(r["unique_sessions"] - exact) <= 0.15 * exact + 1e-9


def test_anomaly_feed(spark, case):
    data_dir, msgs = case
    exp = [
        (m["topic"], m["kafka_partition"], m["msg_offset"], m["timestamp"], m["data_quality"], m["product_name"],
         m["price_rub"], m["category"])
        for m in msgs
        if m["data_quality"] is not None and m["data_quality"] != "normal"
    ]
    assert_same_rows(consumer.anomaly_feed(spark, data_dir), exp)


def test_minute_stats_with_anomalies(spark, case):
    data_dir, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        if m["timestamp"] is not None and m["data_quality"] is not None:
            groups[(_minute(m["timestamp"]), m["category"], m["marketplace"])].append(m)
    exp = []
    for k, rows in groups.items():
        normal = [r for r in rows if r["data_quality"] == "normal"]
        p = [r["price_rub"] for r in normal if r["price_rub"] is not None]
        exp.append((*k, len(normal), sum(p) if p else None, sum(p) / len(p) if p else None, len(rows) - len(normal)))
    assert_same_rows(consumer.minute_stats_with_anomalies(spark, data_dir), exp)


def test_anomaly_kind_counts_hourly(spark, case):
    data_dir, msgs = case
    groups = defaultdict(int)
    per_hour = defaultdict(int)
    for m in msgs:
        h = m["broker_time"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[(h, m["data_quality"])] += 1
        per_hour[h] += 1
    exp = [(h, dq, n, n / per_hour[h]) for (h, dq), n in groups.items()]
    assert_same_rows(consumer.anomaly_kind_counts_hourly(spark, data_dir), exp)


def test_conform_decoded_events(spark, case):
    import re

    data_dir, msgs = case
    bad = re.compile("[^\t-\r -~а-яА-ЯёЁ]")
    rows = {(r["topic"], r["kafka_partition"], r["msg_offset"]): r for r in consumer.conform_decoded_events(spark, data_dir).collect()}
    assert len(rows) == len(msgs)
    for m in msgs[:3000]:
        r = rows[(m["topic"], m["kafka_partition"], m["msg_offset"])]
        for f in ["record_id", "product_name", "category", "marketplace", "user_region", "data_quality"]:
            assert r[f] == (None if m[f] is None else bad.sub("", m[f]))
        assert r["price_rub"] == (m["price_rub"] or 0)
        assert r["seller_rating"] == (m["seller_rating"] or 0.0)
        ts = m["timestamp"]
        assert r["timestamp"] == (None if ts is None else ts.replace(microsecond=0))


def test_scrub_invalid_utf8(spark, case):
    data_dir, _ = case
    raw = {}
    for r in table_rows(data_dir, "topic_messages"):
        if r["msg_value"] is not None:
            raw[(r["topic"], r["kafka_partition"], r["msg_offset"])] = r["msg_value"]
    rows = consumer.scrub_invalid_utf8(spark, data_dir).collect()
    assert len(rows) == len(raw)
    for r in rows:
        v = raw[(r["topic"], r["kafka_partition"], r["msg_offset"])]
        clean = v.decode("utf-8", errors="ignore").encode("utf-8")
        assert bytes(r["clean_value"]) == clean
        assert r["changed"] == (clean != v)
