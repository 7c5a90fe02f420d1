-- Uploads repeating an earlier upload's file exactly.
-- DuckDB SQL over the tables registered as views under their names.
WITH f AS (
    SELECT upload_id, any_value(file_name) AS file_name, any_value(target_table) AS target_table,
           any_value(received_at) AS received_at, count(*) AS lines,
           string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM uploads GROUP BY upload_id
),
r AS (
    SELECT upload_id, first_value(upload_id) OVER (PARTITION BY file_name, target_table, lines, content
                                                   ORDER BY received_at, upload_id) AS first_upload_id
    FROM f
)
SELECT upload_id, first_upload_id FROM r WHERE upload_id <> first_upload_id
