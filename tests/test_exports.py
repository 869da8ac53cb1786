"""Record encodings, lineage and profile queries against plain-Python statements of their rules."""

import glob
import json
import math
import re
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from bazaarflow.plans import exports
from tests.helpers import assert_same_rows, table_rows

FIELDS = ["record_id", "product_id", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp",
          "marketplace", "session_id", "user_region", "data_quality"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    recs = {}
    for r in table_rows(data_dir, "event_records"):
        recs.setdefault((r["export_file"], r["line_no"]), r)
    return data_dir, list(recs.values())


def test_routing_key(spark, case):
    data_dir, recs = case

    def key(r):
        for v in (r["marketplace"], r["product_id"]):
            if v is not None and v != "":
                return v
        return None

    assert_same_rows(exports.routing_key(spark, data_dir), [(r["export_file"], r["line_no"], key(r)) for r in recs])


def _check_json_object(obj, r):
    for f in FIELDS:
        if r[f] is not None:
            assert obj[f] == r[f], (f, obj.get(f), r[f])
        else:
            assert obj.get(f) is None
    if r["metadata"] is not None:
        for k, v in r["metadata"].items():
            if v is not None:
                assert obj["_metadata"][k] == v


def test_jsonl_export(spark, case):
    data_dir, recs = case
    by_key = {(r["export_file"], r["line_no"]): r for r in recs}
    rows = exports.jsonl_export(spark, data_dir).collect()
    assert len(rows) == len(by_key)
    for row in rows:
        assert "\n" not in row["line"] and "\r" not in row["line"]
        _check_json_object(json.loads(row["line"]), by_key[(row["export_file"], row["line_no"])])


def test_publish_keyed_messages(spark, case):
    data_dir, recs = case
    by_key = {(r["export_file"], r["line_no"]): r for r in recs}
    rows = exports.publish_keyed_messages(spark, data_dir).collect()
    assert len(rows) == len(by_key)
    for row in rows:
        r = by_key[(row["export_file"], row["line_no"])]
        _check_json_object(json.loads(bytes(row["value"]).decode("utf-8")), r)
        k = next((v for v in (r["marketplace"], r["product_id"]) if v not in (None, "")), None)
        assert (None if row["key"] is None else bytes(row["key"]).decode("utf-8")) == k


def _csv_text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        s = repr(v)
        if "e" in s or "E" in s:
            s = format(v, "f").rstrip("0")
            s = s + "0" if s.endswith(".") else s
        return s.replace(",", ";").replace("\n", " ")
    return str(v).replace(",", ";").replace("\n", " ")


def test_csv_export(spark, case):
    data_dir, recs = case
    exp = [(r["export_file"], r["line_no"], ",".join(_csv_text(r[f]) for f in FIELDS)) for r in recs]
    assert_same_rows(exports.csv_export(spark, data_dir), exp)


def test_parquet_export_round_trip(spark, case):
    data_dir, recs = case
    cols = ["export_file", "line_no", *FIELDS, "metadata"]
    exp = [tuple(r[c] if c != "metadata" else (None if r[c] is None else (r[c]["generation_time"], r[c]["version"]))
                 for c in cols) for r in recs]
    got = exports.parquet_export(spark, data_dir)
    assert got.columns == cols
    assert_same_rows(got, exp)


def test_anomaly_log_export(spark, case):
    data_dir, _ = case
    import datetime as dt
    log = table_rows(data_dir, "anomaly_log")
    rows = exports.anomaly_log_export(spark, data_dir).collect()
    assert len(rows) == len(log)
    got = sorted(json.loads(r["line"])["counter"] for r in rows)
    assert got == sorted(r["counter"] for r in log)
    for r in rows[:200]:
        obj = json.loads(r["line"])
        assert obj["counter"] == r["counter"]
        ts = dt.datetime.fromisoformat(obj["timestamp"])
        assert ts.tzinfo is not None
        assert "record_id" not in obj or obj["record_id"] is not None


def test_anomaly_ground_truth_log(spark, case):
    data_dir, recs = case
    exp = []
    for r in recs:
        dq = r["data_quality"]
        if dq is not None and dq != "normal":
            exp.append((r["export_file"], r["line_no"], dq, r["record_id"], None))
        elif all(r[f] is None for f in FIELDS) and r["metadata"] is None:
            exp.append((r["export_file"], r["line_no"], "empty_record", "unknown", None))
    assert_same_rows(exports.anomaly_ground_truth_log(spark, data_dir), exp)


def test_drop_gap_slots(spark, case):
    data_dir, recs = case
    exp = [(r["export_file"], r["line_no"], r["record_id"]) for r in recs if r["line_no"] % 1000 != 0]
    assert_same_rows(exports.drop_gap_slots(spark, data_dir), exp)
    gaps = [(r["export_file"], r["line_no"], "data_gap", None, None) for r in recs if r["line_no"] % 1000 == 0]
    assert_same_rows(exports.gap_log(spark, data_dir), gaps)


def _last_normal(recs):
    per_file = defaultdict(list)
    for r in recs:
        per_file[r["export_file"]].append(r)
    exp = []
    for f, rows in per_file.items():
        last = None
        for r in sorted(rows, key=lambda r: r["line_no"]):
            exp.append((f, r["line_no"], None if last is None else last[0], None if last is None else last[1]))
            if r["data_quality"] == "normal":
                last = (r["line_no"], r["record_id"])
    return exp


def test_last_normal_lookup(spark, case):
    data_dir, recs = case
    assert_same_rows(exports.last_normal_lookup(spark, data_dir), _last_normal(recs))


def test_validate_export_requests(spark, case):
    data_dir, _ = case
    exp = []
    for r in table_rows(data_dir, "export_requests"):
        count = 1000 if r["record_count"] is None else r["record_count"]
        fmt = "json" if r["format"] is None else r["format"]
        rate = r["anomaly_rate"]
        if count > 100000:
            st, reason = 400, "count above 100000"
        elif rate is not None and (math.isnan(rate) or rate < 0 or rate > 1):
            st, reason = 400, "rate outside [0, 1]"
        else:
            st, reason = 200, None
        exp.append((r["request_id"], st, reason, max(count, 0) if st == 200 else None,
                    fmt if st == 200 and fmt in ("json", "jsonl", "csv") else None))
    assert_same_rows(exports.validate_export_requests(spark, data_dir), exp)


def test_profile_from_rate(spark, case):
    data_dir, _ = case
    kinds = ["normal", "missing_fields", "extra_quotes", "negative_price", "huge_price", "future_timestamp",
             "malformed_json", "duplicate", "null_values", "sql_injection", "binary_garbage", "encoding_problem",
             "empty_record"]
    valid = {r["request_id"] for r in exports.validate_export_requests(spark, data_dir).collect() if r["status"] == 200}
    exp = []
    for r in table_rows(data_dir, "export_requests"):
        if r["request_id"] not in valid or r["anomaly_rate"] is None:
            continue
        rate = r["anomaly_rate"]
        total = 0.0
        for i, k in enumerate(kinds):
            p = 1 - rate if i == 0 else rate / 12
            total += p
            exp.append((r["request_id"], i, k, p, 1.0 if i == 12 else total))
    assert_same_rows(exports.profile_from_rate(spark, data_dir), exp)


def test_profile_thresholds(spark, case):
    data_dir, _ = case
    known = {"normal", "missing_fields", "extra_quotes", "negative_price", "huge_price", "future_timestamp",
             "malformed_json", "duplicate", "null_values", "sql_injection", "binary_garbage", "encoding_problem",
             "empty_record"}
    profiles = defaultdict(list)
    for r in table_rows(data_dir, "anomaly_profiles"):
        profiles[r["profile_name"]].append(r)
    exp = []
    for name, rows in profiles.items():
        rows = sorted(rows, key=lambda r: r["position"])
        probs = [r["probability"] for r in rows]
        valid = (all(r["kind"] in known for r in rows) and len({r["kind"] for r in rows}) == len(rows)
                 and all(p is not None and p >= 0 for p in probs) and sum(probs) <= 1 + 1e-9)
        total, has_null = 0.0, False
        for r in rows:
            has_null = has_null or r["probability"] is None
            total += r["probability"] or 0.0
            exp.append((name, r["position"], r["kind"], r["probability"], None if has_null else total, valid))
    assert_same_rows(exports.profile_thresholds(spark, data_dir), exp)


def test_exports_replace_what_the_target_held(spark, case, tmp_dir):
    data_dir, recs = case
    for _ in range(2):
        exports.parquet_export(spark, data_dir, tmp_dir + "/parquet")
        exports.anomaly_log_export(spark, data_dir, tmp_dir + "/log")
    assert spark.read.parquet(tmp_dir + "/parquet").count() == len(recs)
    assert spark.read.text(tmp_dir + "/log").count() == spark.read.parquet(f"{data_dir}/anomaly_log.parquet").count()


def test_branches_are_separate_outputs(spark, data_root, tmp_dir):
    from bazaarflow.plans import consumer
    routed = consumer.route_by_label(spark, f"{data_root}/sf0.01", tmp_dir + "/branches")
    for branch in ("normal", "anomaly", "unlabelled"):
        stored = spark.read.parquet(f"{tmp_dir}/branches/branch={branch}")
        assert 0 < stored.count() == routed.filter(routed.branch == branch).count()
