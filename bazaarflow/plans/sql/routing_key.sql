-- Message key of each exported record: marketplace, else product id, else none.
SELECT export_file, line_no, coalesce(nullif(marketplace, ''), nullif(product_id, '')) AS routing_key
FROM (SELECT DISTINCT export_file, line_no, marketplace, product_id FROM event_records)
