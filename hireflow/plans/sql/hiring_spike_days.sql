-- 2021 days with hires above the department's daily mean plus three standard deviations.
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
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 DAY) t(d)),
deps AS (SELECT DISTINCT department_id FROM hd WHERE year(hire_ts) = 2021),
cnt AS (SELECT department_id, CAST(hire_ts AS DATE) AS day, count(*) AS n FROM hd WHERE year(hire_ts) = 2021 GROUP BY 1, 2),
daily AS (
    SELECT deps.department_id, days.day, coalesce(cnt.n, 0) AS n
    FROM deps CROSS JOIN days LEFT JOIN cnt ON cnt.department_id = deps.department_id AND cnt.day = days.day
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY n) AS pos FROM daily),
s0 AS (SELECT department_id, CAST(sum(n) AS DOUBLE) / 365.0 AS mean, sum(CAST(n AS DOUBLE) * n) / 365.0 AS m2 FROM daily GROUP BY 1),
s AS (SELECT department_id, mean, sqrt(greatest(m2 - mean * mean, 0.0)) AS sd FROM s0)
SELECT d.department_id, d.day AS hire_date, CAST(d.n AS BIGINT) AS hires, (d.n - s.mean) / s.sd AS z
FROM daily d JOIN s USING (department_id) WHERE d.n > s.mean + 3 * s.sd
