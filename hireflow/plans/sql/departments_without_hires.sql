-- Distinct department rows with no hire timed in 2021.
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
)
SELECT DISTINCT id, department FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.department_id = d.id AND year(h.hire_ts) = 2021)
