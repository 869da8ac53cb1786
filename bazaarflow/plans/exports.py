"""Batch jobs over exported event records and export requests: encodings, lineage, profiles and
labelled corruption."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import inject, lineage, profiles, records
from bazaarflow.operators.conform import whitelist_text_columns
from bazaarflow.session import scratch_path, use_utc
from bazaarflow.sources import files
from bazaarflow.sources.tables import RECORD_KEY, distinct_records, read_table

DEFAULT_SEED = 42
TEXT_FIELDS = [
    "record_id",
    "product_id",
    "product_name",
    "category",
    "timestamp",
    "marketplace",
    "session_id",
    "user_region",
    "data_quality",
]


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return distinct_records(read_table(spark, data_dir, "event_records"))


def character_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of exported records with every non-whitelisted character removed."""
    recs = event_records(spark, data_dir).select(*RECORD_KEY, *TEXT_FIELDS)
    return whitelist_text_columns(recs, TEXT_FIELDS)


def routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's message key: marketplace, else product id, else none."""
    return records.with_routing_key(event_records(spark, data_dir)).select(*RECORD_KEY, "routing_key")


def publish_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as keyed JSON wire frames, published to files (the offline topic sink)."""
    frames = records.keyed_messages(event_records(spark, data_dir))
    target = scratch_path(spark, "published-frames")
    counts = files.publish_frames(frames, target)
    logging.getLogger(__name__).info("published %(sent)d messages, %(failed)d failed", counts)
    return spark.read.parquet(target).select(*RECORD_KEY, "key", "value")


def jsonl_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records as JSON Lines, written as UTF-8 text files."""
    lines = records.jsonl_lines(event_records(spark, data_dir))
    files.write_lines(lines.select("line"), target or scratch_path(spark, "jsonl-export"))
    return lines


def csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records as header-first CSV lines in the fixed column order."""
    recs = event_records(spark, data_dir)
    files.write_csv(records.csv_values(recs), target or scratch_path(spark, "csv-export"))
    return records.csv_lines(recs)


def parquet_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records written to Parquet, replacing what ``target`` held, and read back unchanged."""
    target = target or scratch_path(spark, "parquet-export")
    files.write_parquet(event_records(spark, data_dir), target)
    return spark.read.parquet(target)


def json_batch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's records packed into JSON documents of at most 100,000 records."""
    return records.json_batch_documents(event_records(spark, data_dir))


def anomaly_log_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The anomaly log as UTF-8 JSON Lines; an earlier export at ``target`` is replaced."""
    use_utc(spark)
    lines = records.anomaly_log_lines(read_table(spark, data_dir, "anomaly_log"))
    files.write_lines(lines.select("line"), target or scratch_path(spark, "anomaly-log-export"))
    return lines


def anomaly_ground_truth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth anomaly log derived from labelled records, also written as JSON Lines."""
    log = lineage.ground_truth_log(event_records(spark, data_dir))
    files.write_lines(
        log.select(F.to_json(F.struct(*log.columns)).alias("line")), scratch_path(spark, "ground-truth-log")
    )
    return log


def drop_gap_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after dropping every 1000th counter slot of each file."""
    kept, _gaps = lineage.drop_gap_slots(event_records(spark, data_dir))
    return kept.select(*RECORD_KEY, "record_id")


def gap_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data_gap log line per dropped slot."""
    _kept, gaps = lineage.drop_gap_slots(event_records(spark, data_dir))
    return gaps


def last_normal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record, the latest earlier normal record of its file."""
    recs = event_records(spark, data_dir).select(*RECORD_KEY, "record_id", "data_quality")
    return lineage.last_normal_lookup(recs)


def validate_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, reason, effective count and output format of each export request."""
    reqs = read_table(spark, data_dir, "export_requests")
    return profiles.validate_export_requests(reqs).select(
        "request_id", "status", "reason", "effective_count", "output_format"
    )


def profile_from_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full kind profile derived from each valid request's single anomaly rate."""
    reqs = profiles.validate_export_requests(read_table(spark, data_dir, "export_requests"))
    return profiles.profile_from_rate(reqs)


def profile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative draw bounds and validity of the stored anomaly profiles."""
    return profiles.profile_thresholds(read_table(spark, data_dir, "anomaly_profiles"))


def assign_anomaly_kinds(spark: SparkSession, data_dir: str, profile: str = "default", seed: int = DEFAULT_SEED):
    """One drawn anomaly kind per record from a stored profile, repeatable by seed."""
    thresholds = profiles.load_profile(read_table(spark, data_dir, "anomaly_profiles"), profile)
    recs = event_records(spark, data_dir).select(*RECORD_KEY)
    return recs.select(*RECORD_KEY, profiles.assign_kinds(recs, thresholds, seed, RECORD_KEY).alias("kind"))


def _inject(spark, data_dir, op, columns, **kw) -> DataFrame:
    return op(event_records(spark, data_dir), seed=kw.pop("seed", DEFAULT_SEED), **kw).select(*RECORD_KEY, *columns)


def inject_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_missing_fields, ["hit", "absent", "data_quality"])


def inject_extra_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(
        spark, data_dir, inject.inject_extra_quotes, ["hit", "product_name", "category", "user_region", "data_quality"]
    )


def inject_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_negative_price, ["hit", "price_rub", "data_quality"])


def inject_huge_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_huge_price, ["hit", "factor", "price_rub", "data_quality"])


def inject_future_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_future_timestamp, ["hit", "days", "timestamp", "data_quality"])


def inject_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_malformed_json, ["hit", "raw", "kind"])


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(
        spark, data_dir, inject.inject_duplicates, ["hit", "source_line", "record_id", "data_quality"]
    )


def inject_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_null_values, ["hit", "absent", "data_quality"])


def inject_sql_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(
        spark, data_dir, inject.inject_sql_injection, ["hit", "field", "suffix", "new_value", "data_quality"]
    )


def inject_binary_garbage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_binary_garbage, ["hit", "raw", "kind"])


def inject_encoding_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_encoding_problem, ["hit", "name_bytes", "data_quality"])


def inject_empty_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, inject.inject_empty_record, ["hit", "raw", "kind"])

