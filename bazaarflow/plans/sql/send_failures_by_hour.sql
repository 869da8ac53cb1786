-- Failed and timed-out send attempts per UTC hour, outcome and error text.
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour,
       outcome,
       error,
       count(*) AS attempts,
       count(DISTINCT counter) AS counters
FROM send_attempts
WHERE outcome IS DISTINCT FROM 'delivered'
GROUP BY ALL
