-- Dimension names held by two or more distinct ids.
-- DuckDB SQL over the tables registered as views under their names.
WITH lab AS (
    SELECT 'departments' AS table_name, id, department AS label FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs
)
SELECT table_name, label AS name, count(DISTINCT id) AS ids FROM lab WHERE id IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
