-- Longest gap in days between consecutive hire dates per department id; earliest start on ties.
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
d AS (SELECT DISTINCT department_id, CAST(hire_ts AS DATE) AS day FROM h WHERE hire_ts IS NOT NULL AND department_id IS NOT NULL),
g AS (SELECT department_id, lag(day) OVER (PARTITION BY department_id ORDER BY day) AS prev, day FROM d)
SELECT department_id, CAST(max(day - prev) AS INT) AS gap_days, arg_min(prev, (-(day - prev), prev)) AS gap_start
FROM g WHERE prev IS NOT NULL GROUP BY 1
