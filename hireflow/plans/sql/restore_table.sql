-- After backup, append and restore, the fact table holds its original rows.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id FROM hired_employees
