-- Producer delivery totals and throughput over all send attempts.
WITH per_counter AS (
    SELECT counter,
           count(*) AS n_attempts,
           bool_or(outcome = 'delivered') AS ok,
           min(sent_at) AS first_sent,
           max(sent_at) AS last_sent
    FROM send_attempts
    GROUP BY counter
), totals AS (
    SELECT count(*) AS records,
           count(*) FILTER (WHERE ok) AS delivered_records,
           sum(n_attempts) AS attempts,
           min(first_sent) AS first_sent,
           max(last_sent) AS last_sent
    FROM per_counter
), spans AS (
    SELECT *, (epoch_us(last_sent) - epoch_us(first_sent)) / 1e6 AS elapsed_seconds FROM totals
)
SELECT records::BIGINT AS records,
       delivered_records::BIGINT AS delivered_records,
       (records - delivered_records)::BIGINT AS failed_records,
       attempts::BIGINT AS attempts,
       first_sent AT TIME ZONE 'UTC' AS first_sent,
       last_sent AT TIME ZONE 'UTC' AS last_sent,
       elapsed_seconds,
       CASE WHEN elapsed_seconds <> 0 THEN delivered_records / elapsed_seconds END AS records_per_second,
       delivered_records / greatest(elapsed_seconds / 60, 1) AS records_per_minute
FROM spans
