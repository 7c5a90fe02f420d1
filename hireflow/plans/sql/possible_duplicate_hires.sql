-- Groups of normalised name, department and hire date with several ids.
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
t AS (SELECT *, CASE WHEN trim(regexp_replace(name, '\s+', ' ', 'g')) <> '' THEN lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) END AS normalised, CAST(hire_ts AS DATE) AS hire_date FROM h)
SELECT normalised, department_id, hire_date, count(DISTINCT id) AS ids, count(*) AS rows
FROM t WHERE normalised IS NOT NULL AND hire_date IS NOT NULL AND department_id IS NOT NULL AND id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT id) >= 2
