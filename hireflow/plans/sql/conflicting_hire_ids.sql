-- Employee ids carried by two or more distinct rows.
-- DuckDB SQL over the tables registered as views under their names.
WITH r AS (SELECT id, name, datetime, department_id, job_id, count(*) AS c FROM hired_employees WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions FROM r GROUP BY id HAVING count(*) >= 2
