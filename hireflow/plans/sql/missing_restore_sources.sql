-- For each restore call, the latest earlier successful backup of that name.
-- DuckDB SQL over the tables registered as views under their names.
WITH b AS (
    SELECT name_file, requested_at, table_arg FROM requests WHERE route = 'backup' AND NOT (name_file IS NULL OR name_file = '' OR contains(name_file, '/') OR contains(name_file, '\') OR contains(name_file, '..')) AND coalesce(table_arg IN ('hired_employees', 'departments', 'jobs'), false)
),
r AS (SELECT request_id, name_file, requested_at, table_arg FROM requests WHERE route = 'restore'),
m AS (
    SELECT r.request_id, arg_max(b.table_arg, b.requested_at) AS source_table
    FROM r JOIN b ON b.name_file = r.name_file AND b.requested_at < r.requested_at GROUP BY r.request_id
)
SELECT r.request_id, r.name_file, m.source_table IS NOT NULL AS found, m.source_table,
       (m.source_table IS NOT NULL AND m.source_table IS DISTINCT FROM r.table_arg) AS other_table
FROM r LEFT JOIN m USING (request_id)
