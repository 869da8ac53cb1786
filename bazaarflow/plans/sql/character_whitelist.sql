-- Text fields of exported records keeping only whitespace controls, printable ASCII and the Russian alphabet.
WITH r AS (
    SELECT DISTINCT export_file, line_no, record_id, product_id, product_name, category, "timestamp", marketplace,
                    session_id, user_region, data_quality
    FROM event_records
)
SELECT export_file, line_no,
       regexp_replace(record_id, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS record_id,
       regexp_replace(product_id, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS product_id,
       regexp_replace(product_name, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS product_name,
       regexp_replace(category, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS category,
       regexp_replace("timestamp", '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS "timestamp",
       regexp_replace(marketplace, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS marketplace,
       regexp_replace(session_id, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS session_id,
       regexp_replace(user_region, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS user_region,
       regexp_replace(data_quality, '[^\x{09}-\x{0D}\x{20}-\x{7E}а-яА-ЯёЁ]', '', 'g') AS data_quality
FROM r
