"""Each query with a plain-SQL statement of its result matches DuckDB running that SQL."""

import duckdb
import pytest

from bazaarflow.plans import audit, exports
from bazaarflow.plans.sql_statements import sql_statements
from tests.plain_model import normalise

TABLES = ["topic_messages", "send_attempts", "anomaly_log", "event_records", "product_catalog", "anomaly_profiles",
          "export_requests"]

QUERIES = {
    "delivery_stats": audit.delivery_stats,
    "send_failures_by_hour": audit.send_failures_by_hour,
    "receipt_topic_match": audit.receipt_topic_match,
    "partition_key_skew": audit.partition_key_skew,
    "validate_export_requests": exports.validate_export_requests,
    "profile_from_rate": exports.profile_from_rate,
    "profile_thresholds": exports.profile_thresholds,
    "routing_key": exports.routing_key,
    "drop_gap_slots": exports.drop_gap_slots,
    "last_normal_lookup": exports.last_normal_lookup,
    "anomaly_ground_truth_log": exports.anomaly_ground_truth_log,
    "character_whitelist": exports.character_whitelist,
    "csv_export": exports.csv_export,
}


def _duckdb(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_every_statement_has_a_query():
    assert set(sql_statements()) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = _duckdb(data_dir)
    expected = con.execute(sql_statements()[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, data_dir).collect()]
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e)
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:3]
