"""Invariants of the labelled corruption operators and of kind assignment."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaarflow.functions.draws import uniform
from bazaarflow.operators import inject
from bazaarflow.plans import exports
from bazaarflow.schemas import INJECTION_SUFFIXES, MALFORMED_JSON_TEXTS

KEY = ["export_file", "line_no"]
BUSINESS = ["product_id", "product_name", "category", "price_rub", "stock", "seller_rating", "timestamp",
            "marketplace", "session_id", "user_region"]


@pytest.fixture(scope="module")
def recs(spark, data_root):
    return exports.event_records(spark, f"{data_root}/sf0.01").cache()


@pytest.fixture(scope="module")
def original(recs):
    return {(r["export_file"], r["line_no"]): r.asDict(recursive=True) for r in recs.collect()}


def _rows(df):
    return {(r["export_file"], r["line_no"]): r.asDict(recursive=True) for r in df.collect()}


def _within(hits, n, rate):
    return abs(hits / n - rate) <= 4 * math.sqrt(rate * (1 - rate) / n)


def _same_under_repartition(op, recs):
    a = _rows(op(recs.repartition(3)))
    b = _rows(op(recs.repartition(7, "line_no")))
    return a == b


@pytest.mark.parametrize(
    "op,rate",
    [
        (inject.inject_missing_fields, 0.03),
        (inject.inject_extra_quotes, 0.02),
        (inject.inject_negative_price, 0.01),
        (inject.inject_huge_price, 0.005),
        (inject.inject_future_timestamp, 0.01),
        (inject.inject_malformed_json, 0.015),
        (inject.inject_null_values, 0.01),
        (inject.inject_sql_injection, 0.005),
        (inject.inject_binary_garbage, 0.003),
        (inject.inject_encoding_problem, 0.01),
        (inject.inject_empty_record, 0.005),
    ],
)
def test_rate_and_repeatability(recs, op, rate):
    out = op(recs)
    n = out.count()
    hits = out.filter("hit").count()
    assert n == recs.count()
    assert _within(hits, n, rate)
    assert _same_under_repartition(op, recs)
    other_seed = _rows(op(recs, seed=7).select(*KEY, "hit"))
    assert other_seed != _rows(out.select(*KEY, "hit")) or hits == 0


def test_rate_on_a_large_table(spark):
    # a table of made-up records, big enough for tight bounds on the hit share
    big = spark.range(200_000).select(F.lit("f").alias("export_file"), F.col("id").cast("int").alias("line_no"),
                                      F.lit(100).cast("long").alias("price_rub"), F.lit("normal").alias("data_quality"))
    out = inject.inject_negative_price(big, rate=0.01)
    assert _within(out.filter("hit").count(), 200_000, 0.01)


def test_missing_fields(recs, original):
    for k, r in _rows(inject.inject_missing_fields(recs, rate=0.3)).items():
        o = original[k]
        if r["hit"]:
            assert len(set(r["absent"])) == 3 and set(r["absent"]) <= set(BUSINESS)
            for f in BUSINESS:
                assert r[f] == (None if f in r["absent"] else o[f])
            assert r["data_quality"] == "missing_fields"
            assert (r["record_id"], r["metadata"]) == (o["record_id"], o["metadata"])
        else:
            assert r["absent"] == [] and all(r[f] == o[f] for f in BUSINESS + ["data_quality"])


def test_extra_quotes(recs, original):
    for k, r in _rows(inject.inject_extra_quotes(recs, rate=0.3)).items():
        o = original[k]
        for f in ["product_name", "category", "user_region"]:
            if r["hit"] and o[f]:
                assert r[f] in ('"' + o[f] + '"', o[f] + '""')
            else:
                assert r[f] == o[f]
        assert r["data_quality"] == ("extra_quotes" if r["hit"] else o["data_quality"])


def test_negative_and_huge_price(recs, original):
    for k, r in _rows(inject.inject_negative_price(recs, rate=0.3)).items():
        p = original[k]["price_rub"]
        assert r["price_rub"] == ((None if p is None else -abs(p)) if r["hit"] else p)
    for k, r in _rows(inject.inject_huge_price(recs, rate=0.3)).items():
        p = original[k]["price_rub"]
        if r["hit"]:
            assert 100 <= r["factor"] <= 10000
            assert r["price_rub"] == (None if p is None else p * r["factor"])
        else:
            assert r["factor"] is None and r["price_rub"] == p


def test_future_timestamp(recs, original):
    import datetime as dt
    for k, r in _rows(inject.inject_future_timestamp(recs, rate=0.3)).items():
        o = original[k]
        if not r["hit"]:
            assert r["days"] is None and r["timestamp"] == o["timestamp"]
            continue
        assert 1 <= r["days"] <= 3650
        clock = (o["metadata"] or {}).get("generation_time")
        try:
            c = dt.datetime.fromisoformat(clock) if clock else None
        except ValueError:
            c = None
        if c is None:
            assert r["timestamp"] is None
        else:
            assert dt.datetime.fromisoformat(r["timestamp"]) == c + dt.timedelta(days=r["days"])


def test_payload_replacements(recs, original):
    for k, r in _rows(inject.inject_malformed_json(recs, rate=0.3)).items():
        if r["hit"]:
            text = bytes(r["raw"]).decode("utf-8")
            assert text in MALFORMED_JSON_TEXTS and r["kind"] == "malformed_json"
            with pytest.raises(ValueError):
                json.loads(text)
        else:
            assert r["raw"] is None and r["kind"] == original[k]["data_quality"]
    seen = set()
    for k, r in _rows(inject.inject_binary_garbage(recs, rate=0.3)).items():
        if r["hit"]:
            assert len(r["raw"]) == 50 and bytes(r["raw"]) not in seen
            seen.add(bytes(r["raw"]))
    counts = Counter(b for raw in seen for b in raw)
    assert len(counts) > 200
    for r in _rows(inject.inject_empty_record(recs, rate=0.3)).values():
        assert (bytes(r["raw"]) == b"{}") if r["hit"] else r["raw"] is None


def test_null_values(recs, original):
    for k, r in _rows(inject.inject_null_values(recs, rate=0.3)).items():
        o = original[k]
        if r["hit"]:
            assert r["absent"] == ["session_id"]
            assert all(r[f] is None for f in ["product_id", "product_name", "category", "price_rub", "stock",
                                              "seller_rating", "marketplace", "user_region", "session_id"])
            assert (r["record_id"], r["timestamp"]) == (o["record_id"], o["timestamp"])
        else:
            assert r["absent"] == []


def test_sql_injection(recs, original):
    fields = ["product_id", "product_name", "category", "timestamp", "marketplace", "session_id", "user_region"]
    used = Counter()
    for k, r in _rows(inject.inject_sql_injection(recs, rate=0.5)).items():
        o = original[k]
        if not r["hit"]:
            assert r["field"] is None and r["new_value"] is None
            continue
        candidates = [f for f in fields if o[f] is not None]
        if not candidates:
            assert r["field"] is None
            continue
        assert r["field"] in candidates and r["suffix"] in INJECTION_SUFFIXES
        assert r["new_value"] == o[r["field"]] + r["suffix"] == r[r["field"]]
        used[r["field"]] += 1
    assert len(used) == len(fields)


def test_encoding_problem(recs):
    for r in _rows(inject.inject_encoding_problem(recs, rate=0.3)).values():
        if not r["hit"]:
            assert r["name_bytes"] is None
            continue
        b = bytes(r["name_bytes"])
        prefix = "Товар".encode("utf-8")
        assert b.startswith(prefix)
        rest, chars = b[len(prefix):], 0
        while rest:
            if rest[0] == 0xED:
                assert 0xA0 <= rest[1] <= 0xBF and 0x80 <= rest[2] <= 0xBF
                rest = rest[3:]
            else:
                assert rest[0] <= 0x1F
                rest = rest[1:]
            chars += 1
        assert chars == 5
        assert r["data_quality"] == "encoding_problem"


def test_duplicates_against_sequential_rule(spark, recs, original):
    rate = 0.2
    out = _rows(inject.inject_duplicates(recs, rate=rate))
    drawn = {(r[0], r[1]) for r in recs.select(*KEY, (uniform(42, "duplicate:hit", KEY) < rate).alias("d"))
             .filter("d").collect()}
    per_file = defaultdict(list)
    for k, o in original.items():
        per_file[k[0]].append(o)
    for f, rows in per_file.items():
        last = None
        for o in sorted(rows, key=lambda r: r["line_no"]):
            k = (f, o["line_no"])
            r = out[k]
            if k in drawn and last is not None:
                assert r["hit"] and r["source_line"] == last["line_no"]
                assert r["record_id"] == last["record_id"] + "_dup" and r["data_quality"] == "duplicate"
            else:
                assert not r["hit"] and r["record_id"] == o["record_id"]
                if o["data_quality"] == "normal":
                    last = o
    assert _same_under_repartition(lambda d: inject.inject_duplicates(d, rate=rate), recs)


def test_assign_anomaly_kinds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    df = exports.assign_anomaly_kinds(spark, data_dir)
    rows = df.collect()
    n = len(rows)
    c = Counter(r["kind"] for r in rows)
    profile = {"missing_fields": 0.03, "extra_quotes": 0.02, "negative_price": 0.01, "huge_price": 0.005,
               "future_timestamp": 0.01, "malformed_json": 0.015, "duplicate": 0.02, "null_values": 0.01,
               "sql_injection": 0.005, "binary_garbage": 0.003, "encoding_problem": 0.01, "empty_record": 0.005}
    profile["normal"] = 1 - sum(profile.values())
    for k, p in profile.items():
        assert _within(c.get(k, 0), n, p), k
    again = {(r[0], r[1]): r[2] for r in exports.assign_anomaly_kinds(spark, data_dir).collect()}
    assert again == {(r[0], r[1]): r[2] for r in rows}
    other = {(r[0], r[1]): r[2] for r in exports.assign_anomaly_kinds(spark, data_dir, seed=1).collect()}
    assert other != again
