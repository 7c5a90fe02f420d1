-- Per department: 2021 hires, job pairs, top share and Herfindahl index.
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
pairs AS (SELECT department, job, count(*) AS hires FROM hdj WHERE year(hire_ts) = 2021 GROUP BY 1, 2)
SELECT department, CAST(sum(hires) AS BIGINT) AS hires, count(*) AS jobs,
       CAST(max(hires) AS DOUBLE) / sum(hires) AS top_share,
       sum(CAST(hires AS DOUBLE) * hires) / (CAST(sum(hires) AS DOUBLE) * sum(hires)) AS hhi
FROM pairs GROUP BY department
