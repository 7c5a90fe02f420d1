-- Hires per year, quarter and month with subtotals and a total.
-- DuckDB SQL over the tables registered as views under their names.
WITH h AS (
    SELECT *, CASE WHEN regexp_full_match(datetime,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN try_cast(substr(datetime, 1, 19) AS TIMESTAMP)
              - to_minutes(CASE WHEN substr(datetime, 20, 1) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(datetime, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(datetime, 21, 2) AS INT) * 60 + CAST(substr(datetime, 24, 2) AS INT))
                           END)
    END AS hire_ts
    FROM hired_employees
),
hd AS (
    SELECT h.*, d.department FROM h JOIN departments d ON h.department_id = d.id WHERE h.hire_ts IS NOT NULL
),
hdj AS (
    SELECT hd.*, j.job FROM hd JOIN jobs j ON hd.job_id = j.id
),
y AS (SELECT CAST(year(hire_ts) AS INT) AS yr, CAST(quarter(hire_ts) AS INT) AS q, CAST(month(hire_ts) AS INT) AS m FROM hdj)
SELECT 3 AS level, yr AS year, q AS quarter, m AS month, count(*) AS hires FROM y GROUP BY 2, 3, 4
UNION ALL SELECT 2, yr, q, NULL, count(*) FROM y GROUP BY 2, 3
UNION ALL SELECT 1, yr, NULL, NULL, count(*) FROM y GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM y HAVING count(*) > 0
