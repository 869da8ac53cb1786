-- Thirteen kind probabilities and cumulative bounds for each valid request with a rate.
WITH r AS (
    SELECT request_id, coalesce(record_count, 1000) AS cnt, anomaly_rate AS rate FROM export_requests
), valid AS (
    SELECT request_id, rate FROM r
    WHERE cnt <= 100000 AND rate IS NOT NULL AND NOT isnan(rate) AND rate >= 0 AND rate <= 1
), positions AS (
    SELECT request_id, rate, unnest(range(13)) AS position FROM valid
)
SELECT request_id,
       position::INTEGER AS position,
       ['normal', 'missing_fields', 'extra_quotes', 'negative_price', 'huge_price', 'future_timestamp',
        'malformed_json', 'duplicate', 'null_values', 'sql_injection', 'binary_garbage', 'encoding_problem',
        'empty_record'][position + 1] AS kind,
       CASE WHEN position = 0 THEN 1.0 - rate ELSE rate / 12.0 END AS probability,
       CASE WHEN position = 12 THEN 1.0 ELSE 1.0 - rate + position * rate / 12.0 END AS upper_bound
FROM positions
