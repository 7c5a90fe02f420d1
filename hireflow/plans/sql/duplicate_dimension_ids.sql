-- Dimension ids on two or more rows.
-- DuckDB SQL over the tables registered as views under their names.
WITH lab AS (
    SELECT 'departments' AS table_name, id, department AS label FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs
)
SELECT table_name, id, count(*) AS rows, count(DISTINCT label) AS names FROM lab WHERE id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
