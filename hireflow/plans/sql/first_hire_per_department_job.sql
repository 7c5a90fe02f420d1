-- Earliest hire instant per department and job id, and rows at it.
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
t AS (SELECT * FROM h WHERE hire_ts IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL),
f AS (SELECT department_id, job_id, min(hire_ts) AS first_hire FROM t GROUP BY 1, 2)
SELECT f.department_id, f.job_id, f.first_hire, count(*) AS at_first
FROM f JOIN t ON t.department_id = f.department_id AND t.job_id = f.job_id AND t.hire_ts = f.first_hire
GROUP BY 1, 2, 3
