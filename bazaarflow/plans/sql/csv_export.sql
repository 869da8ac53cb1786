-- Header-first CSV lines of exported records: fixed column order, ',' to ';', line feed to space, no quoting.
WITH r AS (SELECT DISTINCT * FROM event_records)
SELECT export_file, line_no,
       concat_ws(',',
           coalesce(translate(record_id, ',' || chr(10), '; '), ''),
           coalesce(translate(product_id, ',' || chr(10), '; '), ''),
           coalesce(translate(product_name, ',' || chr(10), '; '), ''),
           coalesce(translate(category, ',' || chr(10), '; '), ''),
           coalesce(CAST(price_rub AS VARCHAR), ''),
           coalesce(CAST(stock AS VARCHAR), ''),
           coalesce(CAST(seller_rating AS VARCHAR), ''),
           coalesce(translate("timestamp", ',' || chr(10), '; '), ''),
           coalesce(translate(marketplace, ',' || chr(10), '; '), ''),
           coalesce(translate(session_id, ',' || chr(10), '; '), ''),
           coalesce(translate(user_region, ',' || chr(10), '; '), ''),
           coalesce(translate(data_quality, ',' || chr(10), '; '), '')) AS line
FROM r
