-- A backup holds every row of the fact table.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id FROM hired_employees
