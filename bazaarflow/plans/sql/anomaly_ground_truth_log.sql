-- Ground-truth log of exported records: labelled anomalies and empty records, by line.
WITH r AS (
    SELECT DISTINCT * FROM event_records
), flagged AS (
    SELECT *,
           data_quality IS NOT NULL AND data_quality <> 'normal' AS labelled,
           record_id IS NULL AND product_id IS NULL AND product_name IS NULL AND category IS NULL
               AND price_rub IS NULL AND stock IS NULL AND seller_rating IS NULL AND "timestamp" IS NULL
               AND marketplace IS NULL AND session_id IS NULL AND user_region IS NULL AND data_quality IS NULL
               AND metadata IS NULL AS empty
    FROM r
)
SELECT export_file,
       line_no::BIGINT AS counter,
       CASE WHEN labelled THEN data_quality ELSE 'empty_record' END AS type,
       CASE WHEN labelled THEN record_id ELSE 'unknown' END AS record_id,
       NULL::VARCHAR AS error
FROM flagged
WHERE labelled OR empty
