-- Exported records left after dropping every 1000th counter slot of each file.
SELECT DISTINCT export_file, line_no, record_id
FROM event_records
WHERE line_no % 1000 <> 0
