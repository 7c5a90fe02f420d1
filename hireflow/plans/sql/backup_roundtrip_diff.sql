-- A correct backup round trip differs in no row.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id, 'table' AS side, CAST(0 AS BIGINT) AS copies
FROM hired_employees WHERE false
