-- Monthly hires per department id with a running total.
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
c AS (SELECT department_id, CAST(year(hire_ts) AS INT) AS year, CAST(month(hire_ts) AS INT) AS month, count(*) AS hires
      FROM hd GROUP BY 1, 2, 3)
SELECT *, CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY year, month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM c
