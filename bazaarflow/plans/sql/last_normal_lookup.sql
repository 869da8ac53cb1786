-- For each record, the latest earlier record of the same file labelled exactly 'normal'.
WITH r AS (
    SELECT DISTINCT export_file, line_no, record_id, data_quality FROM event_records
), src AS (
    SELECT export_file, line_no,
           max(CASE WHEN data_quality = 'normal' THEN line_no END)
               OVER (PARTITION BY export_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS source_line
    FROM r
)
SELECT s.export_file, s.line_no, s.source_line, n.record_id AS source_record_id
FROM src s LEFT JOIN r n ON n.export_file = s.export_file AND n.line_no = s.source_line
