-- Status, reason, effective count and output format of each export request.
WITH r AS (
    SELECT request_id,
           coalesce(record_count, 1000) AS cnt,
           coalesce(format, 'json') AS fmt,
           anomaly_rate AS rate
    FROM export_requests
), judged AS (
    SELECT *,
           CASE WHEN cnt > 100000 THEN 'count above 100000'
                WHEN rate IS NOT NULL AND (isnan(rate) OR rate < 0 OR rate > 1) THEN 'rate outside [0, 1]'
           END AS reason
    FROM r
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS status,
       reason,
       CASE WHEN reason IS NULL THEN greatest(cnt, 0) END::BIGINT AS effective_count,
       CASE WHEN reason IS NULL AND fmt IN ('json', 'jsonl', 'csv') THEN fmt END AS output_format
FROM judged
