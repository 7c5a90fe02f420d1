-- Normalised dimension names shared by several exact names.
-- DuckDB SQL over the tables registered as views under their names.
WITH lab AS (
    SELECT 'departments' AS table_name, id, department AS label FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs
),
t AS (SELECT *, CASE WHEN trim(regexp_replace(label, '\s+', ' ', 'g')) <> '' THEN lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) END AS normalised FROM lab)
SELECT table_name, normalised, count(DISTINCT label) AS variants, count(DISTINCT id) AS ids
FROM t WHERE normalised IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT label) >= 2
