"""Delivery accounting and content rules against plain-Python statements of their rules."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from bazaarflow.plans import audit
from tests.helpers import assert_same_rows, table_rows
from tests.plain_model import distinct_messages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, distinct_messages(table_rows(data_dir, "topic_messages"))


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _key(m):
    return (m["topic"], m["kafka_partition"], m["msg_offset"])


def test_delivery_stats(spark, case):
    data_dir, _ = case
    att = table_rows(data_dir, "send_attempts")
    counters = defaultdict(list)
    for a in att:
        counters[a["counter"]].append(a)
    delivered = sum(1 for rows in counters.values() if any(r["outcome"] == "delivered" for r in rows))
    first = min(_utc(a["sent_at"]) for a in att)
    last = max(_utc(a["sent_at"]) for a in att)
    el = (last - first).total_seconds()
    exp = [(len(counters), delivered, len(counters) - delivered, len(att), first, last, el,
            delivered / el if el else None, delivered / max(el / 60, 1))]
    assert_same_rows(audit.delivery_stats(spark, data_dir), exp)


def test_send_failures_by_hour(spark, case):
    data_dir, _ = case
    groups = defaultdict(list)
    for a in table_rows(data_dir, "send_attempts"):
        if a["outcome"] != "delivered":
            h = _utc(a["sent_at"]).replace(minute=0, second=0, microsecond=0)
            groups[(h, a["outcome"], a["error"])].append(a["counter"])
    exp = [(*k, len(v), len(set(v))) for k, v in groups.items()]
    assert_same_rows(audit.send_failures_by_hour(spark, data_dir), exp)


def test_log_topic_reconciliation(spark, case):
    data_dir, msgs = case
    log = table_rows(data_dir, "anomaly_log")
    delivered = {a["counter"] for a in table_rows(data_dir, "send_attempts") if a["outcome"] == "delivered"}
    labels = Counter(m["data_quality"] for m in msgs if m["data_quality"] is not None)
    per_type = defaultdict(set)
    for r in log:
        per_type[r["type"]].add(r["counter"])
    exp = [(t, len(c), len(c & delivered), labels.get(t, 0)) for t, c in per_type.items()]
    assert_same_rows(audit.log_topic_reconciliation(spark, data_dir), exp)


def test_receipt_topic_match(spark, case):
    data_dir, _ = case
    landed = {(r["kafka_partition"], r["msg_offset"]) for r in table_rows(data_dir, "topic_messages")}
    receipts = [a for a in table_rows(data_dir, "send_attempts")
                if a["outcome"] == "delivered" and a["kafka_partition"] is not None and a["msg_offset"] is not None]
    receipt_pairs = {(a["kafka_partition"], a["msg_offset"]) for a in receipts}
    exp = [(a["kafka_partition"], a["msg_offset"], "receipt_only", a["counter"]) for a in receipts
           if (a["kafka_partition"], a["msg_offset"]) not in landed]
    exp += [(p, o, "message_only", None) for p, o in landed if (p, o) not in receipt_pairs]
    assert_same_rows(audit.receipt_topic_match(spark, data_dir), exp)


def test_partition_key_skew(spark, case):
    data_dir, msgs = case
    parts = defaultdict(list)
    for m in msgs:
        parts[(m["topic"], m["kafka_partition"])].append(m["msg_key"])
    exp = []
    for k, keys in parts.items():
        c = Counter(bytes(x) for x in keys if x is not None)
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0])) if c else None
        exp.append((*k, len(keys), sum(1 for x in keys if x is None), len(c),
                    top[0] if top else None, top[1] / len(keys) if top else None))
    assert_same_rows(audit.partition_key_skew(spark, data_dir), exp)


def test_undelivered_counters(spark, case):
    data_dir, msgs = case
    att = defaultdict(list)
    for a in table_rows(data_dir, "send_attempts"):
        att[a["counter"]].append(a)
    logged = defaultdict(set)
    for r in table_rows(data_dir, "anomaly_log"):
        logged[r["counter"]].add(r["type"])
    seen = set()
    for m in msgs:
        rid = m["record_id"]
        mm = re.fullmatch(r"rec_(\d{8,})", rid or "")
        if mm and f"rec_{int(mm.group(1)):08d}" == rid:
            seen.add(int(mm.group(1)))
    exp = []
    for c in set(att) | set(logged):
        if c in seen:
            continue
        rows = sorted(att.get(c, []), key=lambda a: (a["attempt_no"], a["sent_at"], a["attempt_id"]))
        exp.append((c, min(logged[c]) if c in logged else None, len(rows),
                    any(a["outcome"] == "delivered" for a in rows), rows[0]["payload_type"] if rows else None))
    assert_same_rows(audit.undelivered_counters(spark, data_dir), exp)


def test_redelivered_messages(spark, case):
    data_dir, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        if m["record_id"] is not None:
            groups[(m["msg_key"], m["msg_value"])].append(m)
    exp = [(k[0], k[1], v[0]["record_id"], len(v), min(_utc(x["broker_time"]) for x in v),
            max(_utc(x["broker_time"]) for x in v)) for k, v in groups.items() if len(v) >= 2]
    assert_same_rows(audit.redelivered_messages(spark, data_dir), exp)


def _flags(m, catalog):
    ok = m["well_formed"]
    expected_keys = {"record_id", "product_id", "product_name", "category", "price_rub", "stock", "seller_rating",
                     "timestamp", "marketplace", "session_id", "user_region"}
    absent = len(expected_keys - m["keys"]) if ok else None
    hi = catalog.get(m["product_id"])
    raw = m["price_raw"]
    bt = _utc(m["broker_time"])
    ts = m["timestamp"]

    def q(v):
        return v is not None and (v.startswith('"') or v.endswith('"'))

    def inj(v):
        return v is not None and ("'" in v or "<" in v or "--" in v)

    texts = [m["product_id"], m["product_name"], m["category"], m["timestamp_text"], m["marketplace"],
             m["session_id"], m["user_region"]]
    return (
        not ok,
        absent,
        m["price_rub"] is not None and m["price_rub"] < 0,
        raw is not None and hi is not None and raw > 100 * hi,
        ts is not None and ts > bt + dt.timedelta(days=1),
        q(m["product_name"]) or q(m["category"]) or q(m["user_region"]),
        any(inj(t) for t in texts),
        m["product_name"] is not None and re.search("[\x00-\x1f]", m["product_name"]) is not None,
    )


def _catalog(data_dir):
    return {c["id"]: max(c["price_min"], c["price_max"]) for c in table_rows(data_dir, "product_catalog")}


def test_rule_anomaly_flags(spark, case):
    data_dir, msgs = case
    cat = _catalog(data_dir)
    exp = [(*_key(m), *_flags(m, cat)) for m in msgs]
    assert_same_rows(audit.rule_anomaly_flags(spark, data_dir), exp)


def test_label_rule_agreement(spark, case):
    data_dir, msgs = case
    cat = _catalog(data_dir)
    names = ["not_object", "missing_fields", "negative_price", "huge_price", "future_timestamp", "extra_quotes",
             "sql_injection", "encoding_problem"]
    c = Counter()
    for m in msgs:
        f = _flags(m, cat)
        conds = [f[0], f[1] is not None and f[1] >= 3, f[2], f[3], f[4], f[5], f[6], f[7]]
        kind = next((n for n, x in zip(names, conds) if x), "none")
        c[(m["data_quality"], kind)] += 1
    assert_same_rows(audit.label_rule_agreement(spark, data_dir), [(*k, v) for k, v in c.items()])


def test_catalog_range_violations(spark, case):
    data_dir, msgs = case
    cat = {c["id"]: c for c in table_rows(data_dir, "product_catalog")}
    exp = []
    for m in msgs:
        if m["data_quality"] != "normal":
            continue
        c = cat.get(m["product_id"])
        p, s = m["price_rub"], m["stock"]
        v = None
        if c is None:
            v = "unknown_product"
        else:
            lo, hi = min(c["price_min"], c["price_max"]), max(c["price_min"], c["price_max"])
            if p is not None and p < lo * 0.95:
                v = "price_low"
            elif p is not None and p > hi * 1.05:
                v = "price_high"
            elif s is not None and (s < c["stock_min"] - 10 or s < 1):
                v = "stock_low"
            elif s is not None and c["stock_max"] is not None and s > c["stock_max"]:
                v = "stock_high"
        if v:
            exp.append((*_key(m), m["product_id"], p, s, v))
    assert_same_rows(audit.catalog_range_violations(spark, data_dir), exp)


def test_kind_rates_within_bounds(spark, case):
    data_dir, msgs = case
    rates = {"missing_fields": 0.03, "extra_quotes": 0.02, "negative_price": 0.01, "huge_price": 0.005,
             "future_timestamp": 0.01, "duplicate": 0.02, "null_values": 0.01, "sql_injection": 0.005,
             "encoding_problem": 0.01}
    labelled = [m["data_quality"] for m in msgs if m["data_quality"] is not None]
    n = len(labelled)
    c = Counter(labelled)
    exp = []
    for k, r in rates.items():
        e = r / 0.977
        o = c.get(k, 0) / n
        z = (o - e) / (e * (1 - e) / n) ** 0.5
        exp.append((k, o, e, z, abs(z) <= 4))
    assert_same_rows(audit.kind_rates_within_bounds(spark, data_dir), exp)


def test_unlabelled_quarantine(spark, case):
    data_dir, msgs = case
    exp = []
    for m in msgs:
        if m["data_quality"] is not None:
            continue
        v = m["msg_value"]
        if v is None:
            reason = "tombstone"
        else:
            try:
                v.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            reason = "invalid_utf8" if not valid else ("not_json" if not m["well_formed"] else "no_label")
        exp.append((*_key(m), _utc(m["broker_time"]), m["msg_key"], v, reason))
    assert_same_rows(audit.unlabelled_quarantine(spark, data_dir), exp)


def test_reject_bad_rows(spark, case):
    data_dir, msgs = case
    exp = []
    for m in msgs:
        if m["data_quality"] is None or m["data_quality"] == "normal":
            continue
        vals = [("timestamp", m["timestamp"]), ("anomaly_type", m["data_quality"]), ("product_name", m["product_name"]),
                ("price", m["price_rub"]), ("category", m["category"])]
        missing = [n for n, v in vals if v is None]
        exp.append((*_key(m), not missing, ",".join(missing) if missing else None))
    assert_same_rows(audit.reject_bad_rows(spark, data_dir), exp)


def _order(m):
    return (_utc(m["broker_time"]), m["topic"], m["kafka_partition"], m["msg_offset"])


def test_content_duplicates(spark, case):
    data_dir, msgs = case
    fields = ["product_id", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp",
              "marketplace", "session_id", "user_region"]
    by_content = defaultdict(list)
    for m in sorted(msgs, key=_order):
        if m["record_id"] is not None:
            by_content[tuple(m[f] for f in fields)].append(m)
    exp = []
    for rows in by_content.values():
        for i, m in enumerate(rows):
            src = next((r for r in rows[:i] if r["data_quality"] == "normal" and r["record_id"] != m["record_id"]), None)
            if src is not None:
                exp.append((*_key(m), m["record_id"], src["record_id"], m["data_quality"]))
    assert_same_rows(audit.content_duplicates(spark, data_dir), exp)


def test_late_arrival_report(spark, case):
    data_dir, msgs = case
    rows = sorted([m for m in msgs if m["data_quality"] == "normal" and m["timestamp"] is not None], key=_order)
    exp = []
    latest = None
    for m in rows:
        if latest is not None:
            wm = latest - dt.timedelta(minutes=5)
            if m["timestamp"] < wm:
                exp.append((*_key(m), _utc(m["broker_time"]), m["timestamp"], wm, (wm - m["timestamp"]).total_seconds()))
        latest = m["timestamp"] if latest is None else max(latest, m["timestamp"])
    assert_same_rows(audit.late_arrival_report(spark, data_dir), exp)


def test_strict_target_split(spark, tmp_dir):
    # made-up rows with nulls in the required columns
    rows = spark.createDataFrame(
        [(1, "a", None), (2, None, None), (3, "c", 5)], "id int, name string, price int"
    )
    checked = audit.write_checked(spark, rows, ["name", "price"], tmp_dir)
    assert sorted((r["id"], r["accepted"], r["reason"]) for r in checked.collect()) == [
        (1, False, "price"), (2, False, "name,price"), (3, True, None)
    ]
    assert spark.read.parquet(tmp_dir + "/target").count() == 1
    assert spark.read.parquet(tmp_dir + "/rejects").count() == 2


def test_deduplicated_topic_keeps_the_earliest_copy(spark, case):
    data_dir, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        own = None if m["record_id"] is not None else _key(m)
        groups[(m["msg_key"], m["msg_value"], own)].append(m)
    exp = []
    for (k, v, _), rows in groups.items():
        first = min(rows, key=_order)
        exp.append((*_key(first), _utc(first["broker_time"]), k, v))
    assert_same_rows(audit.deduplicated_topic(spark, data_dir), exp)
