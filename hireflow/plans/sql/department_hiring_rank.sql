-- Dense rank of departments by hires within each year.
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
tot AS (
    SELECT CAST(year(hire_ts) AS INT) AS year, department_id, department, count(*) AS hires
    FROM hd GROUP BY 1, 2, 3
),
means AS (
    SELECT year, sum(hires) AS total_hires, count(DISTINCT department) AS departments,
           CASE WHEN count(DISTINCT department) > 0 THEN sum(hires) / count(DISTINCT department) END AS mean
    FROM tot GROUP BY year
)
SELECT year, department_id, department, CAST(hires AS BIGINT) AS hires,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY hires DESC) AS INT) AS rank
FROM tot
