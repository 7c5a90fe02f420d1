-- The fact table with repeated rows removed.
-- DuckDB SQL over the tables registered as views under their names.
SELECT DISTINCT id, name, datetime, department_id, job_id FROM hired_employees
