-- Backup and restore calls refused before any I/O.
-- DuckDB SQL over the tables registered as views under their names.
SELECT request_id, route, name_file, table_arg, (name_file IS NULL OR name_file = '' OR contains(name_file, '/') OR contains(name_file, '\') OR contains(name_file, '..')) AS unsafe_name, NOT coalesce(table_arg IN ('hired_employees', 'departments', 'jobs'), false) AS unknown_table
FROM requests WHERE route IN ('backup', 'restore') AND ((name_file IS NULL OR name_file = '' OR contains(name_file, '/') OR contains(name_file, '\') OR contains(name_file, '..')) OR NOT coalesce(table_arg IN ('hired_employees', 'departments', 'jobs'), false))
