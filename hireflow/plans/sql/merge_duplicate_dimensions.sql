-- All hires, with ids of repeated departments and jobs replaced by the smallest one.
-- DuckDB SQL over the tables registered as views under their names.
WITH RECURSIVE d AS (SELECT DISTINCT id, lower(trim(regexp_replace(department, '\s+', ' ', 'g'))) AS n FROM departments WHERE id IS NOT NULL AND lower(trim(regexp_replace(department, '\s+', ' ', 'g'))) <> ''),
dr AS (
    SELECT id, id AS other FROM d
    UNION
    SELECT r.id, b.id FROM dr r JOIN d a ON a.id = r.other JOIN d b ON b.n = a.n
),
dm AS (SELECT id, min(other) AS remains FROM dr GROUP BY id),
j AS (SELECT DISTINCT id, lower(trim(regexp_replace(job, '\s+', ' ', 'g'))) AS n FROM jobs WHERE id IS NOT NULL AND lower(trim(regexp_replace(job, '\s+', ' ', 'g'))) <> ''),
jr AS (
    SELECT id, id AS other FROM j
    UNION
    SELECT r.id, b.id FROM jr r JOIN j a ON a.id = r.other JOIN j b ON b.n = a.n
),
jm AS (SELECT id, min(other) AS remains FROM jr GROUP BY id)
SELECT h.id, h.name, h.datetime, coalesce(dm.remains, h.department_id) AS department_id, coalesce(jm.remains, h.job_id) AS job_id
FROM hired_employees h LEFT JOIN dm ON dm.id = h.department_id LEFT JOIN jm ON jm.id = h.job_id
