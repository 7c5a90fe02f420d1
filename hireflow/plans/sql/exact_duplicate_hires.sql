-- Distinct fact rows occurring two or more times.
-- DuckDB SQL over the tables registered as views under their names.
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees GROUP BY ALL HAVING count(*) >= 2
