-- Each effective restore with its source backup and the restore that backup's table came from.
-- DuckDB SQL over the tables registered as views under their names.
WITH b AS (
    SELECT request_id, name_file, table_arg FROM requests WHERE route = 'backup' AND NOT (name_file IS NULL OR name_file = '' OR contains(name_file, '/') OR contains(name_file, '\') OR contains(name_file, '..')) AND coalesce(table_arg IN ('hired_employees', 'departments', 'jobs'), false)
),
r AS (SELECT request_id, name_file, table_arg FROM requests WHERE route = 'restore' AND NOT (name_file IS NULL OR name_file = '' OR contains(name_file, '/') OR contains(name_file, '\') OR contains(name_file, '..')) AND coalesce(table_arg IN ('hired_employees', 'departments', 'jobs'), false)),
eff AS (
    SELECT r.request_id, r.table_arg AS tbl, max(b.request_id) AS b_id
    FROM r JOIN b ON b.name_file = r.name_file AND b.request_id < r.request_id GROUP BY 1, 2
),
effb AS (SELECT eff.*, b.table_arg AS src FROM eff JOIN b ON b.request_id = eff.b_id)
SELECT e.request_id, e.tbl AS "table", e.b_id AS backup_request_id, e.src AS backup_table,
       (SELECT max(o.request_id) FROM eff o WHERE o.tbl = e.src AND o.request_id < e.b_id) AS origin_restore_id
FROM effb e
